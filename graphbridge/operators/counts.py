"""Exact counts over tables and graphs.

Every count is an ungrouped `count(*)` per input, tagged with a literal name and
stacked with `unionByName`: an empty input still gives its row with 0, which a
`groupBy` after the union would lose.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC, Graph


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias(name))


def stack_counts(
    parts: Iterable[tuple[str, DataFrame]], name_col: str = "name", count_col: str = "n"
) -> DataFrame:
    """One row per (name, DataFrame): the name and the DataFrame's row count."""
    rows = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, df in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def connected_edges(g: Graph, type_: str, source: str, target: str) -> DataFrame:
    """Edges of a type whose source is a `source` node and target a `target` node."""
    edges = g.edge(type_, source, target)
    src = g.node(source).select(F.col(ID).alias(SRC))
    dst = g.node(target).select(F.col(ID).alias(DST))
    return edges.join(src, SRC, "left_semi").join(dst, DST, "left_semi")


def count_nodes(g: Graph, labels: Sequence[str] | None = None, all_scope: str = "all") -> DataFrame:
    """Nodes per label, then of the whole graph, as `scope`, `n`."""
    labels = list(labels if labels is not None else g.nodes)
    per = stack_counts([(lb, g.node(lb)) for lb in labels], "scope", "n")
    total = per.agg(F.sum("n").cast("bigint").alias("n")).select(F.lit(all_scope).alias("scope"), "n")
    return per.unionByName(total)


def count_edges(g: Graph, kinds: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Edges per (type, source label, target label) between existing nodes, as `type`, `n`."""
    return stack_counts([(t, connected_edges(g, t, s, d)) for t, s, d in kinds], "type", "n")


def graph_counts(g: Graph, labels: Sequence[str], kinds: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One count per label and edge type with an `is_empty` flag, as `name`, `n`, `is_empty`."""
    parts = [(lb, g.node(lb)) for lb in labels] + [(t, connected_edges(g, t, s, d)) for t, s, d in kinds]
    return stack_counts(parts).withColumn("is_empty", F.col("n") == 0)
