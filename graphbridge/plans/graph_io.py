"""Whole jobs between a graph and tables: export, import, graph storage.

Export flattens each mapped label and relationship type into a table and
replaces it whole in the warehouse. Import upserts node tables by natural key,
stores the nodes, and only then resolves and merges relationship tables against
the stored nodes, so the node phase is a data dependency of the edge phase and
a restarted import repeats no work it cannot repeat safely.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping as MappingT, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.model import EdgeKind, EdgeTable, Graph, Mapping, NodeTable, parse_key_spec
from graphbridge.operators.counts import stack_counts
from graphbridge.operators.mutate import resolve_endpoints, split_null_keys, unmatched_rows, upsert_edges, upsert_nodes
from graphbridge.operators.patterns import match_edges, project_properties
from graphbridge.sources.warehouse import Warehouse


# -- export -------------------------------------------------------------
def node_table_rows(g: Graph, spec: NodeTable) -> DataFrame:
    """One row per node of the label, with the mapped columns; duplicates kept."""
    return project_properties(g, spec.label, spec.columns)


def edge_table_rows(g: Graph, spec: EdgeTable, keyed: bool = False) -> DataFrame:
    """One row per edge: endpoint keys under their column names, then the properties.

    Every edge gives a row: an endpoint node that is missing gives null keys. `keyed` tells that `g` was imported by
    these keys, so that its edges hold them already.
    """
    sources, targets = parse_key_spec(spec.source_keys), parse_key_spec(spec.target_keys)
    only = (sources[0][1], targets[0][1]) if keyed and len(sources) == len(targets) == 1 else None
    m = match_edges(g, spec.source, spec.type, spec.target, how="left", only=only)
    src = [F.col(f"s_{p}").alias(c) for c, p in sources]
    dst = [F.col(f"t_{p}").alias(c) for c, p in targets]
    return m.select(*src, *dst, *spec.properties)


def export_frames(g: Graph, mapping: Mapping, keyed: bool = False) -> dict[str, DataFrame]:
    """The flattened table of every mapped label and relationship type, by table name; `keyed` as in `edge_table_rows`."""
    frames = {n.table: node_table_rows(g, n) for n in mapping.nodes}
    frames.update({e.table: edge_table_rows(g, e, keyed) for e in mapping.edges})
    return frames


def export_graph(
    g: Graph, mapping: Mapping, wh: Warehouse, namespace: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """Write each mapped table (or the chosen `tables`) into the namespace, replacing it whole.

    Returns `table_name`, `row_count`, counted on the stored tables. Each write
    adds one history entry; a second run on the same graph leaves identical tables.
    """
    wh.create_namespace(namespace)
    chosen = set(tables) if tables is not None else None
    stored = []
    for name, frame in export_frames(g, mapping).items():
        if chosen is None or name in chosen:
            stored.append((name, wh.replace_table(namespace, name, frame)))
    return stack_counts(stored, "table_name", "row_count")


# -- graph storage --------------------------------------------------------
# New edges are numbered in a row. This version of Parquet stores such numbers as differences, in a few bits each.
EDGE_FILES = {"parquet.writer.version": "v2"}


def _node_table(label: str) -> str:
    return f"node_{label}"


def _edge_table(kind: EdgeKind) -> str:
    return f"rel_{kind.type}__{kind.source}__{kind.target}"


def save_graph(g: Graph, wh: Warehouse, namespace: str, labels: Iterable[str] | None = None, kinds=None) -> Graph:
    """Store labels and edge types as tables; returns the graph read back from storage."""
    out = Graph({}, {})
    for label, df in g.nodes.items():
        if labels is None or label in labels:
            out = out.with_nodes(label, wh.replace_table(namespace, _node_table(label), df))
        else:
            out = out.with_nodes(label, df)
    for kind, df in g.edges.items():
        if kinds is None or kind in kinds:
            out = out.with_edges(kind, wh.replace_table(namespace, _edge_table(kind), df, options=EDGE_FILES))
        else:
            out = out.with_edges(kind, df)
    return out


def load_stored_graph(wh: Warehouse, namespace: str) -> Graph:
    """The graph stored in a namespace by `save_graph`; empty if nothing is stored."""
    g = Graph({}, {})
    for name in wh.stored_tables(namespace):
        if name.startswith("node_"):
            g = g.with_nodes(name[len("node_"):], wh.table(namespace, name))
        elif name.startswith("rel_"):
            type_, source, target = name[len("rel_"):].split("__")
            g = g.with_edges(EdgeKind(type_, source, target), wh.table(namespace, name))
    return g


# -- import -------------------------------------------------------------
def _as_properties(df: DataFrame, columns: MappingT[str, str], extra: Sequence[str]) -> DataFrame:
    keep = [F.col(c).alias(p) for c, p in columns.items()]
    return df.select(*keep, *[c for c in extra if c not in columns])


def import_graph(
    tables: MappingT[str, DataFrame],
    mapping: Mapping,
    wh: Warehouse,
    namespace: str,
    order_by: Sequence[str] = ("loaded_at",),
    phases: Sequence[str] = ("nodes", "edges"),
    quarantine_namespace: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Rebuild a graph from tables into the stored graph of `namespace`; report what it holds.

    Node tables are upserted by key (latest `order_by` wins, then the greatest
    other columns); rows with a null key are rejected. The nodes are stored
    before any edge is resolved. Edge rows resolve to existing nodes by key and
    merge one per node pair; rows with a null or unknown endpoint are rejected.
    With `quarantine_namespace`, rejected rows are written there with their reason
    as `rejected_<table>`. With `replace`, the nodes and relationships that the tables no longer
    name are gone afterwards; else they stay.
    Running it again, or again after stopping between phases, leaves the same
    graph. Returns `element`, `written` (count stored afterwards) and `rejected`.
    """
    g = load_stored_graph(wh, namespace)
    if replace:
        nodes = {} if "nodes" in phases else g.nodes
        g = Graph(nodes, {} if "edges" in phases else g.edges)
    wh.create_namespace(namespace)
    rejected: list[tuple[str, DataFrame]] = []
    if "nodes" in phases:
        for spec in mapping.nodes:
            rows = tables[spec.table]
            batch = _as_properties(rows, spec.columns, [c for c in rows.columns if c in order_by])
            ok, bad = split_null_keys(batch, spec.keys)
            g = upsert_nodes(g, spec.label, ok, spec.keys, order_by=[c for c in order_by if c in batch.columns])
            if quarantine_namespace:
                bad = wh.replace_table(quarantine_namespace, f"rejected_{spec.table}", bad.withColumn("reason", F.lit("key")))
            rejected.append((spec.label, bad))
        g = save_graph(g, wh, namespace, labels={n.label for n in mapping.nodes}, kinds=set())
    if "edges" in phases:
        for spec in mapping.edges:
            rows = tables[spec.table]
            resolved, bad = resolve_endpoints(g, rows, spec.source, spec.source_keys, spec.target, spec.target_keys, by_target=True)
            order = [c for c in order_by if c in rows.columns]
            found_by = [c for c, _ in parse_key_spec(spec.target_keys)]
            g = upsert_edges(g, spec.kind, resolved, order_by=order, properties=list(spec.properties), target_keys=found_by)
            if quarantine_namespace:
                bad = unmatched_rows(g, rows, spec.source, spec.source_keys, spec.target, spec.target_keys)
                bad = wh.replace_table(quarantine_namespace, f"rejected_{spec.table}", bad)
            rejected.append((spec.type, bad))
        g = save_graph(g, wh, namespace, labels=set(), kinds={e.kind for e in mapping.edges})
    written = stack_counts(
        [(n.label, g.nodes[n.label]) for n in mapping.nodes if n.label in g.nodes]
        + [(e.type, g.edges[e.kind]) for e in mapping.edges if e.kind in g.edges],
        "element",
        "written",
    )
    refused = stack_counts(rejected, "element", "rejected") if rejected else None
    if refused is None:
        return written.withColumn("rejected", F.lit(None).cast("bigint"))
    return written.join(refused, "element", "left")


def import_frames(wh: Warehouse, namespace: str, mapping: Mapping) -> dict[str, DataFrame]:
    """The mapped tables as stored in a namespace, for `import_graph`."""
    return {name: wh.table(namespace, name) for name in mapping.tables()}


# -- round trip -------------------------------------------------------------
def round_trip(
    g: Graph,
    mapping: Mapping,
    wh: Warehouse,
    export_namespace: str,
    copy_namespace: str,
    label_suffix: str = "RT",
    type_suffix: str = "_RT",
) -> tuple[DataFrame, Graph]:
    """Export `g`, import the tables back under suffixed labels, and compare counts.

    Returns (report, copy): the report has one row per mapped table, `name`,
    `left_n` (nodes or edges in `g`), `right_n` (in the copy) and `matches`.
    Counts shrink only through null or shared keys and parallel edges.
    """
    from graphbridge.plans.verify import reconcile_counts

    export_graph(g, mapping, wh, export_namespace)
    copy_mapping = mapping.relabel(label_suffix, type_suffix)
    import_graph(import_frames(wh, export_namespace, mapping), copy_mapping, wh, copy_namespace, order_by=())
    copy = load_stored_graph(wh, copy_namespace)
    left = stack_counts([(n.table, g.node(n.label)) for n in mapping.nodes]
                        + [(e.table, g.edges[e.kind]) for e in mapping.edges])
    right = stack_counts([(n.table, copy.node(c.label)) for n, c in zip(mapping.nodes, copy_mapping.nodes)]
                         + [(e.table, copy.edges[c.kind]) for e, c in zip(mapping.edges, copy_mapping.edges)])
    return reconcile_counts(left, right), copy
