"""A property graph from relational tables: nodes from rows, relationships from foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.functions.rows import greatest_per_key
from graphbridge.model import DST, ID, SRC, EdgeKind, Graph
from graphbridge.operators.mutate import resolve_endpoints, split_null_keys
from graphbridge.plans.graph_io import save_graph
from graphbridge.sources.warehouse import Warehouse

ROW_COUNT = "row_count"


@dataclass(frozen=True)
class ForeignKey:
    """A relationship type between the two nodes that each row of a table names."""

    type: str
    table: str
    source: str
    source_column: str
    target: str
    target_column: str

    @property
    def kind(self) -> EdgeKind:
        return EdgeKind(self.type, self.source, self.target)


def table_nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one node per value of the first column, rows without such a value).

    The other columns become properties. Of rows that share a key the greatest by these columns counts.
    """
    key = rows.columns[0]
    keyed, unkeyed = split_null_keys(rows, [key])
    return greatest_per_key(keyed, [key]).withColumnRenamed(key, ID), unkeyed


def match_foreign_key(g: Graph, rows: DataFrame, link: ForeignKey) -> tuple[DataFrame, DataFrame]:
    """(one relationship per pair of nodes that rows name, rows that name no pair).

    A relationship's `row_count` says how many rows name it. A row left over is kept whole in the struct
    `row`, with `type` and a `reason`: `source`, `target` or `both`, the ends that are null or unknown. The
    counts and the rows left over add up to all rows.
    """
    ends = {"source_key": link.source_column, "target_key": link.target_column}
    named = rows.select(*[F.col(column).alias(end) for end, column in ends.items()], F.struct(*rows.columns).alias("row"))
    resolved, rejected = resolve_endpoints(g, named, link.source, f"source_key:{ID}", link.target, f"target_key:{ID}")
    edges = resolved.groupBy(SRC, DST).agg(F.count(F.lit(1)).alias(ROW_COUNT))
    return edges, rejected.select(F.lit(link.type).alias("type"), "reason", "row")


def graph_from_tables(
    tables: Mapping[str, DataFrame], labels: Mapping[str, str], links: Iterable[ForeignKey],
    wh: Warehouse, namespace: str, quarantine_namespace: str,
) -> Graph:
    """Store the graph that `tables` describe and return it as stored.

    `labels` gives each node label its table. All nodes are stored before any relationship is matched. Rows that
    make no node or no relationship are stored as `rejected_<label or type>`.
    """
    g = Graph()
    for label, table in labels.items():
        nodes, unkeyed = table_nodes(tables[table])
        wh.replace_table(quarantine_namespace, f"rejected_{label}", unkeyed)
        g = g.with_nodes(label, nodes)
    g = save_graph(g, wh, namespace)
    for link in links:
        edges, rejected = match_foreign_key(g, tables[link.table], link)
        wh.replace_table(quarantine_namespace, f"rejected_{link.type}", rejected)
        g = g.with_edges(link.kind, edges)
    return save_graph(g, wh, namespace, labels=())
