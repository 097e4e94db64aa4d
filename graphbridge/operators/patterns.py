"""Node scans, property filters and one-hop pattern matches over a `Graph`.

A pattern `(a:A)-[r:T]->(b:B)` is the edge DataFrame joined to each endpoint's
node DataFrame on its id. Joins are declared plainly; Spark picks the strategy,
and with adaptive execution it broadcasts a node side only after measuring it,
and splits a skewed edge partition (a hot node) across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping as MappingT

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC, Graph
from graphbridge.operators.mutate import ids_are_keys, unknown_keys


def node_scan(g: Graph, label: str) -> DataFrame:
    """Every node of a label, isolated ones included."""
    return g.node(label)


def all_nodes_scan(g: Graph, label_column: str = "label") -> DataFrame:
    """Every node of every label in one table; a property a label lacks is null."""
    parts = [df.select(F.lit(label).alias(label_column), *df.columns) for label, df in g.nodes.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def project_properties(g: Graph, label: str, columns: MappingT[str, str]) -> DataFrame:
    """Chosen properties of a label as renamed columns ({column: property}); duplicates kept."""
    return g.node(label).select(*[F.col(p).alias(c) for c, p in columns.items()])


def equals_all(values: MappingT[str, object]) -> Column:
    """All given properties equal the given values; a null value matches nothing."""
    cond = F.lit(True)
    for prop, value in values.items():
        cond = cond & (F.col(prop) == F.lit(value)) if value is not None else F.lit(False)
    return cond


def property_filter(g: Graph, label: str, values: MappingT[str, object]) -> DataFrame:
    """Nodes of a label whose properties equal the given values, exactly."""
    return g.node(label).where(equals_all(values))


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def match_edges(
    g: Graph,
    source: str,
    type_: str,
    target: str,
    how: str = "inner",
    source_nodes: DataFrame | None = None,
    target_nodes: DataFrame | None = None,
    only: tuple[str, str] | None = None,
) -> DataFrame:
    """Match `(s:source)-[e:type]->(t:target)`, one row per edge.

    Columns are the edge's own (`_id`, `_src`, `_dst`,
    properties), then each source property as `s_<name>` and each target
    property as `t_<name>`. `how="left"` keeps an edge whose endpoint node is
    missing, with nulls for its properties; `source_nodes` and `target_nodes`
    replace a side with a filtered node set.

    A whole label of sources is looked up by a hash of its nodes, so edges pass through without being sorted. A
    source with a large part of all edges then takes no more memory than any other.

    With `only`, a source and a target property, a left match may leave out the other properties of the nodes. In a graph
    imported by these keys the edges hold them as ids already, so only the ids that no node has are looked up.
    """
    edges = g.edge(type_, source, target)
    if only and how == "left" and all(ids_are_keys(g.node(label), [(ID, key)]) for label, key in zip((source, target), only)):
        for end, label, name in ((SRC, source, f"s_{only[0]}"), (DST, target, f"t_{only[1]}")):
            absent = unknown_keys(edges, [(end, ID)], g.node(label)).withColumn("_absent", F.lit(True))
            edges = edges.join(absent, end, "left").withColumn(name, F.when(F.col("_absent").isNull(), F.col(end))).drop("_absent")
        return edges
    src = _side(source_nodes if source_nodes is not None else g.node(source).hint("shuffle_hash"), "s_")
    dst = _side(target_nodes if target_nodes is not None else g.node(target), "t_")
    joined = edges.join(src, edges[SRC] == src[f"s_{ID}"], how).join(dst, edges[DST] == dst[f"t_{ID}"], how)
    return joined.drop(f"s_{ID}", f"t_{ID}")


def match_endpoints(g: Graph, source: str, type_: str, target: str, how: str = "inner") -> DataFrame:
    """The same pattern with an anonymous edge: endpoint properties only, one row per edge."""
    m = match_edges(g, source, type_, target, how)
    return m.select(*[c for c in m.columns if c.startswith(("s_", "t_"))])


def lookup_edge(
    g: Graph,
    source: str,
    type_: str,
    target: str,
    source_props: MappingT[str, object],
    target_props: MappingT[str, object],
) -> DataFrame:
    """Edges between the nodes fixed by property values on both sides.

    The filters apply to the node sides before the join, so they reach the scans.
    """
    return match_edges(
        g,
        source,
        type_,
        target,
        source_nodes=property_filter(g, source, source_props),
        target_nodes=property_filter(g, target, target_props),
    )
