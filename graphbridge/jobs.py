"""Ready-to-run jobs over the movie graph's stored tables.

Each job takes a session and the folder holding the tables (`person_nodes`,
`movie_nodes`, `acted_in_rels`, `directed_rels`, the import tables `person_rows`,
`movie_rows`, `acted_in_rows`, `directed_rows`, and the change feed
`graph_changes`, one Parquet file or folder each) and returns a DataFrame. Jobs
that store tables write them under a new folder inside the cluster's shared
checkpoint folder, so their lazy results stay readable after they return.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphbridge.functions.rows import numbered_top
from graphbridge.model import DST, ID, SRC, EdgeTable, Graph, Mapping, NodeTable
from graphbridge.operators import algorithms, analytics, approx, counts, mutate, patterns, quality, tables
from graphbridge.plans import graph_io, inspect, verify
from graphbridge.session import fresh_path
from graphbridge.sources.movies import (
    ACTED,
    ACTED_IN,
    DIRECTED,
    DIRECTS,
    MOVIE,
    MOVIE_MAPPING,
    PERSON,
    SCHEMAS,
    movie_graph,
    movie_table,
)
from graphbridge.sources.readers import read_source
from graphbridge.sources.warehouse import Warehouse
from graphbridge.streaming import changes as feed_sync
from graphbridge.streaming import loads as load_sync

EXPORT_NS = "graph_export"
COPY_NS = "graph_copy"
GRAPH_NS = "graph_store"
QUARANTINE_NS = "quarantine"
KINDS = [(ACTED_IN, PERSON, MOVIE), (DIRECTED, PERSON, MOVIE)]

# The import tables, keyed by natural key; load time orders repeated keys.
IMPORT_MAPPING = Mapping(
    nodes=(
        NodeTable("person_rows", PERSON, ("name",), {"name": "name", "born": "born", "country": "country"}),
        NodeTable("movie_rows", MOVIE, ("title",), {"title": "title", "released": "released", "tagline": "tagline"}),
    ),
    edges=(
        EdgeTable("acted_in_rows", ACTED_IN, PERSON, ("person:name",), MOVIE, ("movie:title",), ("roles",)),
        EdgeTable("directed_rows", DIRECTED, PERSON, ("person:name",), MOVIE, ("movie:title",), ()),
    ),
)
COPY_ELEMENTS = ["PersonRT", "MovieRT", "ACTED_IN_RT", "DIRECTED_RT"]


def _wh(spark: SparkSession, tag: str) -> Warehouse:
    return Warehouse(spark, fresh_path(spark, tag))


def _spec(name: str):
    return {**{n.table: n for n in MOVIE_MAPPING.nodes}, **{e.table: e for e in MOVIE_MAPPING.edges}}[name]


def _export(spark: SparkSession, sf_dir: str, tag: str = "export") -> tuple[Warehouse, DataFrame]:
    wh = _wh(spark, tag)
    report = graph_io.export_graph(movie_graph(spark, sf_dir), MOVIE_MAPPING, wh, EXPORT_NS)
    return wh, report


# ---------------------------------------------------------------- export
def export_person_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Person nodes flattened to (name, born) and stored as table `person`."""
    rows = graph_io.node_table_rows(movie_graph(spark, sf_dir), _spec("person"))
    return _wh(spark, "export").replace_table(EXPORT_NS, "person", rows)


def export_movie_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie nodes flattened to (title, released, tagline) and stored as table `movie`."""
    rows = graph_io.node_table_rows(movie_graph(spark, sf_dir), _spec("movie"))
    return _wh(spark, "export").replace_table(EXPORT_NS, "movie", rows)


def export_acted_in_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ACTED_IN relationships flattened to (person name, movie title, roles), stored as `acted_in`."""
    rows = graph_io.edge_table_rows(movie_graph(spark, sf_dir), _spec("acted_in"))
    return _wh(spark, "export").replace_table(EXPORT_NS, "acted_in", rows)


def export_directed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """DIRECTED relationships flattened to (person name, movie title), stored as `directed`."""
    rows = graph_io.edge_table_rows(movie_graph(spark, sf_dir), _spec("directed"))
    return _wh(spark, "export").replace_table(EXPORT_NS, "directed", rows)


def export_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four tables exported into `graph_export`; rows per stored table."""
    return _export(spark, sf_dir)[1]


def export_graph_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export an older graph, then a full export stopped after the node tables, then a full one.

    After the third run every table describes the full graph; `versions` counts
    the completed writes recorded per table.
    """
    g = movie_graph(spark, sf_dir)
    wh = _wh(spark, "export")
    graph_io.export_graph(mutate.as_of(g, datetime(2024, 1, 1, tzinfo=timezone.utc)), MOVIE_MAPPING, wh, EXPORT_NS)
    graph_io.export_graph(g, MOVIE_MAPPING, wh, EXPORT_NS, tables=["person", "movie"])
    report = graph_io.export_graph(g, MOVIE_MAPPING, wh, EXPORT_NS)
    versions = counts.stack_counts(
        [(t, wh.history(EXPORT_NS, t)) for t in MOVIE_MAPPING.tables()], "table_name", "versions"
    )
    return report.join(versions, "table_name")


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count per exported table, plus an empty table written with the `directed` schema."""
    wh, _ = _export(spark, sf_dir)
    wh.replace_table(EXPORT_NS, "empty", wh.table(EXPORT_NS, "directed").limit(0))
    return tables.table_counts(wh, EXPORT_NS, MOVIE_MAPPING.tables() + ["empty"])


def sort_movies_by_released(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole exported movie table numbered by released, title, tagline (nulls first)."""
    movies = export_movie_table(spark, sf_dir)
    return tables.sort_rows(movies, ["released"], position="position").select("position", "title", "released", "tagline")


def top_k_acted_in_by_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first ten exported acted_in rows by movie, then person, then roles."""
    rows = export_acted_in_table(spark, sf_dir)
    return tables.top_k(rows, ["movie", "person"], 10).select("position", "person", "movie", "roles")


# ---------------------------------------------------------------- warehouse
def replace_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write `person`, then replace it from its own rows with the names of persons born 1990 or later."""
    wh = _wh(spark, "replace")
    wh.replace_table(EXPORT_NS, "person", graph_io.node_table_rows(movie_graph(spark, sf_dir), _spec("person")))
    narrower = wh.table(EXPORT_NS, "person").where(F.col("born") >= 1990).select("name")
    return wh.replace_table(EXPORT_NS, "person", narrower)


def _replaced(spark: SparkSession, sf_dir: str) -> Warehouse:
    wh = _wh(spark, "replace")
    wh.replace_table(EXPORT_NS, "person", graph_io.node_table_rows(movie_graph(spark, sf_dir), _spec("person")))
    wh.replace_table(EXPORT_NS, "person", wh.table(EXPORT_NS, "person").where(F.col("born") >= 1990).select("name"))
    return wh


def snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per write of `person` after the two writes of `replace_table`."""
    wh = _replaced(spark, sf_dir)
    return wh.history(EXPORT_NS, "person").select("version", "row_count", "committed_at")


def table_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The data files of the current `person` version with the rows each holds."""
    return _replaced(spark, sf_dir).table_files(EXPORT_NS, "person")


def list_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables of `graph_export` after an export."""
    wh, _ = _export(spark, sf_dir)
    return wh.list_tables(EXPORT_NS)


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """`graph_export.acted_in` read by name after an export."""
    wh, _ = _export(spark, sf_dir)
    return wh.table(EXPORT_NS, "acted_in")


def sql_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User SQL over the export: switch namespace, then count persons per birth year."""
    wh, _ = _export(spark, sf_dir)
    return wh.sql([f"USE {EXPORT_NS}", "SELECT born, count(*) AS n FROM person GROUP BY born"])


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns person and movie of the exported acted_in table, every row kept."""
    wh, _ = _export(spark, sf_dir)
    return tables.select_columns(wh.table(EXPORT_NS, "acted_in"), ["person", "movie"])


def count_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the stored acted_in table, read back right after the write."""
    return counts.count_rows(export_acted_in_table(spark, sf_dir))


def inspect_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canned inspection after an export: namespaces, tables, counts, movies by year, a sample.

    Rows are (section, position, item, detail), all text but position.
    """
    wh, _ = _export(spark, sf_dir)
    return inspect.inspect_report(
        wh, EXPORT_NS, ("movie", ["released", "title", "tagline"], "title", "released"),
        ("acted_in", ["movie", "person", "roles"], "person", "movie", 10), sorted_section="movie")


# ---------------------------------------------------------------- loading and scanning
def read_graph_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four graph tables read through the Parquet format with declared, checked schemas."""
    parts = []
    for name in ["person_nodes", "movie_nodes", "acted_in_rels", "directed_rels"]:
        df = read_source(spark, "parquet", f"{sf_dir.rstrip('/')}/{name}.parquet", schema=SCHEMAS[name], table=name)
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(first).isNull(), 1)).alias("null_ids"))
            .select(F.lit(name).alias("table_name"), "row_count", "null_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load nodes, then relationships; fail on a dangling endpoint or an empty element; store the graph."""
    g = mutate.create_nodes(Graph(), PERSON, movie_table(spark, sf_dir, "person_nodes"), "node_id")
    g = mutate.create_nodes(g, MOVIE, movie_table(spark, sf_dir, "movie_nodes"), "node_id")
    acted = movie_table(spark, sf_dir, "acted_in_rels").withColumnRenamed("rel_id", ID)
    directed = movie_table(spark, sf_dir, "directed_rels").withColumnRenamed("rel_id", ID)
    g = mutate.create_edges(g, ACTED, acted, "person_id", "movie_id")
    g = mutate.create_edges(g, DIRECTS, directed, "person_id", "movie_id")
    for kind in (ACTED, DIRECTS):
        if not mutate.dangling_edges(g, kind).isEmpty():
            raise ValueError(f"{kind.type} names a node id that was not loaded as {kind.source} or {kind.target}")
    stored = graph_io.save_graph(g, _wh(spark, "graph"), GRAPH_NS)
    report = counts.graph_counts(stored, [PERSON, MOVIE], KINDS).withColumnRenamed("name", "element")
    empty = [r["element"] for r in report.where("is_empty").collect()]
    if empty:
        raise ValueError(f"load left {', '.join(empty)} empty")
    return report


def wipe_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the graph, delete every node with its relationships, and confirm nothing is left."""
    wh = _wh(spark, "graph")
    g = graph_io.save_graph(movie_graph(spark, sf_dir), wh, GRAPH_NS)
    before = counts.graph_counts(g, [PERSON, MOVIE], KINDS).select(F.col("name").alias("element"), F.col("n").alias("before"))
    before = spark.createDataFrame(before.collect(), before.schema)  # four counts, taken before the wipe
    wiped = graph_io.save_graph(mutate.detach_delete(g), wh, GRAPH_NS)
    after = counts.graph_counts(wiped, [PERSON, MOVIE], KINDS).select(F.col("name").alias("element"), F.col("n").alias("after"))
    left = after.where(F.col("after") != 0).count()
    if left:
        raise RuntimeError("wipe left nodes or relationships behind")
    return before.join(after, "element")


def count_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nodes per label and in the whole graph."""
    return counts.count_nodes(movie_graph(spark, sf_dir), [PERSON, MOVIE])


def count_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relationships per type between existing Person and Movie nodes."""
    return counts.count_edges(movie_graph(spark, sf_dir), KINDS)


def graph_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count per label and relationship type with an emptiness flag."""
    return counts.graph_counts(movie_graph(spark, sf_dir), [PERSON, MOVIE], KINDS)


def node_scan_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Person node with its properties."""
    return patterns.node_scan(movie_graph(spark, sf_dir), PERSON).select(F.col(ID).alias("node_id"), "name", "born")


def all_nodes_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every node of every label in one table; properties a label lacks are null."""
    g = movie_graph(spark, sf_dir)
    nodes = patterns.all_nodes_scan(g)
    return nodes.select("label", F.col(ID).alias("node_id"), "name", "born", "title", "released", "tagline")


def property_filter_born(spark: SparkSession, sf_dir: str, year: int | None = 1964) -> DataFrame:
    """Person nodes whose born equals `year`."""
    g = movie_graph(spark, sf_dir)
    return patterns.property_filter(g, PERSON, {"born": year}).select(F.col(ID).alias("node_id"), "name", "born")


def project_movie_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie title and released as columns film and year; duplicates kept."""
    return patterns.project_properties(movie_graph(spark, sf_dir), MOVIE, {"film": "title", "year": "released"})


def match_acted_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(p:Person)-[r:ACTED_IN]->(m:Movie) with ids and properties, one row per relationship."""
    m = patterns.match_edges(movie_graph(spark, sf_dir), PERSON, ACTED_IN, MOVIE)
    return m.select(
        F.col(ID).alias("rel_id"), F.col(SRC).alias("person_id"), F.col("s_name").alias("name"),
        F.col("s_born").alias("born"), F.col(DST).alias("movie_id"), F.col("t_title").alias("title"),
        F.col("t_released").alias("released"), "roles",
    )


def match_directed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(p:Person)-[:DIRECTED]->(m:Movie) with the endpoints' properties only, one row per relationship."""
    m = patterns.match_endpoints(movie_graph(spark, sf_dir), PERSON, DIRECTED, MOVIE)
    return m.select(F.col("s_name").alias("person"), F.col("t_title").alias("movie"))


def lookup_edge(
    spark: SparkSession, sf_dir: str, person: str | None = "Uncredited Ensemble", movie: str | None = "Ghost Lantern"
) -> DataFrame:
    """Roles of the ACTED_IN relationships between persons named `person` and movies titled `movie`."""
    g = movie_graph(spark, sf_dir)
    m = patterns.lookup_edge(g, PERSON, ACTED_IN, MOVIE, {"name": person}, {"title": movie})
    return m.select(F.col(ID).alias("rel_id"), "roles")


def detach_delete_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete persons born before 1950 with their relationships; store and list what remains."""
    g = movie_graph(spark, sf_dir)
    kept = mutate.detach_delete(g, PERSON, where=F.col("born") < 1950)
    stored = graph_io.save_graph(kept, _wh(spark, "graph"), GRAPH_NS)
    parts = [
        stored.edges[k].select(F.lit(k.type).alias("type"), F.col(ID).alias("rel_id"),
                               F.col(SRC).alias("person_id"), F.col(DST).alias("movie_id"))
        for k in (ACTED, DIRECTS)
    ]
    return parts[0].unionByName(parts[1])


def movies_without_director(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie nodes that no DIRECTED relationship reaches."""
    g = movie_graph(spark, sf_dir)
    directed = g.edges[DIRECTS].select(F.col(DST).alias(ID))
    return g.node(MOVIE).join(directed, ID, "left_anti").select(F.col(ID).alias("node_id"), "title", "released")


def isolated_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Person nodes with no relationship of any type."""
    g = movie_graph(spark, sf_dir)
    persons = g.node(PERSON)
    for kind in (ACTED, DIRECTS):
        persons = persons.join(g.edges[kind].select(F.col(SRC).alias(ID)), ID, "left_anti")
    return persons.select(F.col(ID).alias("node_id"), "name", "born")


# ---------------------------------------------------------------- import
def _import_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {t: movie_table(spark, sf_dir, t) for t in IMPORT_MAPPING.tables()}


def map_edge_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """acted_in_rows split by key specs person:name and movie:title into keys and properties."""
    mapped = mutate.map_edge_columns(movie_table(spark, sf_dir, "acted_in_rows"), "person:name", "movie:title")
    return mapped.select(F.col("source.name").alias("source_name"), F.col("target.title").alias("target_title"),
                         "roles", "loaded_at")


def import_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the graph from the four import tables under RT labels; counts written and rejected."""
    wh = _wh(spark, "import")
    mapping = IMPORT_MAPPING.relabel("RT", "_RT")
    return graph_io.import_graph(_import_tables(spark, sf_dir), mapping, wh, COPY_NS, quarantine_namespace=QUARANTINE_NS)


def import_graph_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import twice into one graph, and resume an import stopped after its node phase."""
    mapping = IMPORT_MAPPING.relabel("RT", "_RT")
    tables = _import_tables(spark, sf_dir)
    twice = _wh(spark, "import")
    graph_io.import_graph(tables, mapping, twice, COPY_NS)
    a = graph_io.import_graph(tables, mapping, twice, COPY_NS)
    resumed = _wh(spark, "import")
    graph_io.import_graph(tables, mapping, resumed, COPY_NS, phases=("nodes",))
    b = graph_io.import_graph(tables, mapping, resumed, COPY_NS)
    return (
        a.select(F.lit("twice").alias("scenario"), "element", F.col("written").alias("n"))
        .unionByName(b.select(F.lit("resumed").alias("scenario"), "element", F.col("written").alias("n")))
    )


def _upsert_node_job(spark: SparkSession, sf_dir: str, label: str, table: str, key: str, columns: list[str]) -> DataFrame:
    wh = _wh(spark, "graph")
    g = movie_graph(spark, sf_dir)
    ok, bad = mutate.split_null_keys(movie_table(spark, sf_dir, table), [key])
    wh.replace_table(GRAPH_NS, f"skipped_{table}", counts.count_rows(bad, "rows"))
    merged = mutate.upsert_nodes(g, label, ok, [key], order_by=["loaded_at"], existed_flag=True)
    stored = graph_io.save_graph(merged, wh, GRAPH_NS, labels={label}, kinds=set())
    return stored.node(label).select(*columns, "existed")


def upsert_person_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """person_rows merged into Person nodes by exact name; latest load wins; stored back."""
    return _upsert_node_job(spark, sf_dir, PERSON, "person_rows", "name", ["name", "born", "country"])


def upsert_movie_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """movie_rows merged into Movie nodes by exact title; latest load wins; stored back."""
    return _upsert_node_job(spark, sf_dir, MOVIE, "movie_rows", "title", ["title", "released", "tagline"])


def _resolve(spark: SparkSession, sf_dir: str, table: str):
    g = movie_graph(spark, sf_dir)
    rows = movie_table(spark, sf_dir, table)
    resolved, rejected = mutate.resolve_endpoints(g, rows, PERSON, "person:name", MOVIE, "movie:title")
    reason = F.when(F.col("reason") == "source", "person").when(F.col("reason") == "target", "movie").otherwise("both")
    return g, resolved, rejected.withColumn("reason", reason)


def resolve_acted_in_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each acted_in_rows row with the ids of every Person and Movie its names denote."""
    _, resolved, _ = _resolve(spark, sf_dir, "acted_in_rows")
    return resolved.withColumnRenamed(SRC, "person_id").withColumnRenamed(DST, "movie_id")


def rejected_edge_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """acted_in_rows rows whose person or movie is null or unknown, with the reason; quarantined."""
    _, _, rejected = _resolve(spark, sf_dir, "acted_in_rows")
    return _wh(spark, "quarantine").replace_table(QUARANTINE_NS, "rejected_acted_in_rows", rejected)


def _upsert_edge_job(spark: SparkSession, sf_dir: str, table: str, kind, props: list[str]) -> DataFrame:
    g, _, rejected = _resolve(spark, sf_dir, table)
    wh = _wh(spark, "graph")
    wh.replace_table(QUARANTINE_NS, f"rejected_{table}", rejected)
    merged = mutate.merge_edge_rows(
        g, kind, movie_table(spark, sf_dir, table), "person:name", "movie:title",
        order_by=["loaded_at"], properties=props, update_existing=bool(props), existed_flag=True,
    )
    stored = graph_io.save_graph(merged, wh, GRAPH_NS, labels=set(), kinds={kind})
    return stored.edges[kind].select(F.col(SRC).alias("person_id"), F.col(DST).alias("movie_id"), *props, "existed")


def upsert_acted_in_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """acted_in_rows merged into ACTED_IN: one merge per node pair, the latest row's roles winning."""
    return _upsert_edge_job(spark, sf_dir, "acted_in_rows", ACTED, ["roles"])


def upsert_directed_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """directed_rows merged into DIRECTED: one new relationship per newly named pair."""
    return _upsert_edge_job(spark, sf_dir, "directed_rows", DIRECTS, [])


def validate_import_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key profile of the four import tables."""
    keys = {"person_rows": ["name"], "movie_rows": ["title"], "acted_in_rows": ["person", "movie"],
            "directed_rows": ["person", "movie"]}
    parts = [quality.key_profile(movie_table(spark, sf_dir, t), t, k) for t, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relabel_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """person_rows imported as PersonRT beside the untouched Person nodes; nodes per label."""
    g = movie_graph(spark, sf_dir)
    spec = IMPORT_MAPPING.relabel("RT", "_RT").nodes[0]
    ok, _ = mutate.split_null_keys(movie_table(spark, sf_dir, "person_rows"), list(spec.keys))
    copy = mutate.upsert_nodes(g, spec.label, ok, list(spec.keys), order_by=["loaded_at"])
    return counts.stack_counts([(PERSON, copy.node(PERSON)), (spec.label, copy.node(spec.label))], "label", "n")


def ambiguous_endpoint_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import rows whose person or movie matches several nodes, with both match counts."""
    g = movie_graph(spark, sf_dir)
    rows = movie_table(spark, sf_dir, "acted_in_rows")
    rows = quality.key_match_counts(rows, g.node(PERSON), "person", "name", "person_matches")
    rows = quality.key_match_counts(rows, g.node(MOVIE), "movie", "title", "movie_matches")
    hit = (F.col("person_matches") >= 1) & (F.col("movie_matches") >= 1)
    many = (F.col("person_matches") >= 2) | (F.col("movie_matches") >= 2)
    return rows.where(hit & many).select("person", "movie", "loaded_at", "person_matches", "movie_matches")


def key_variant_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch names equal to a graph name only after trimming and lower-casing."""
    return quality.key_variants(movie_table(spark, sf_dir, "person_rows"), movie_table(spark, sf_dir, "person_nodes"), "name")


def duplicate_node_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names and titles held by several nodes, and the null key, per label."""
    g = movie_graph(spark, sf_dir)
    p = quality.shared_keys(g.node(PERSON), "name").select(F.lit(PERSON).alias("label"), "key", "nodes")
    m = quality.shared_keys(g.node(MOVIE), "title").select(F.lit(MOVIE).alias("label"), "key", "nodes")
    return p.unionByName(m)


def parallel_edges_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Node pairs joined by several relationships of one type, with distinct roles values."""
    g = movie_graph(spark, sf_dir)
    a = quality.parallel_groups(g.edges[ACTED], SRC, DST, "roles").select(
        F.lit(ACTED_IN).alias("type"), F.col(SRC).alias("person_id"), F.col(DST).alias("movie_id"), "rels",
        F.col("distinct_values").alias("distinct_roles"))
    d = quality.parallel_groups(g.edges[DIRECTS], SRC, DST).select(
        F.lit(DIRECTED).alias("type"), F.col(SRC).alias("person_id"), F.col(DST).alias("movie_id"), "rels",
        F.col("distinct_values").alias("distinct_roles"))
    return a.unionByName(d)


# ---------------------------------------------------------------- round trip and reconciliation
def _round_trip(spark: SparkSession, sf_dir: str):
    """Export the graph, import the export under RT labels; returns (warehouse, report, copy graph)."""
    wh = _wh(spark, "roundtrip")
    report, copy = graph_io.round_trip(movie_graph(spark, sf_dir), MOVIE_MAPPING, wh, EXPORT_NS, COPY_NS)
    return wh, report, copy


def _copy_acted_in(copy) -> DataFrame:
    m = patterns.match_edges(copy, "PersonRT", "ACTED_IN_RT", "MovieRT")
    return m.select(F.col("s_name").alias("person"), F.col("t_title").alias("movie"), "roles")


def round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export, import back under RT labels, and compare each element's count with the original's.

    The roles of relationships present on both sides are compared too; the
    differences are stored as `graph_copy.roles_differences`.
    """
    wh, report, copy = _round_trip(spark, sf_dir)
    diffs = verify.compare_property(
        wh.table(EXPORT_NS, "acted_in").where(F.col("person").isNotNull() & F.col("movie").isNotNull()),
        _copy_acted_in(copy), ["person", "movie"], "roles", "left_roles", "right_roles")
    wh.replace_table(COPY_NS, "roles_differences", diffs)
    return report.withColumnRenamed("name", "element")


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Graph table counts against import table counts; the import side has no directed entry."""
    left = counts.stack_counts([(n, movie_table(spark, sf_dir, t)) for n, t in
                                [("person", "person_nodes"), ("movie", "movie_nodes"), ("acted_in", "acted_in_rels"),
                                 ("directed", "directed_rels")]])
    right = counts.stack_counts([(n, movie_table(spark, sf_dir, t)) for n, t in
                                 [("person", "person_rows"), ("movie", "movie_rows"), ("acted_in", "acted_in_rows")]])
    return verify.reconcile_counts(left, right)


def compare_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ACTED_IN relationships whose roles differ between the original and the round-trip copy."""
    wh, _, copy = _round_trip(spark, sf_dir)
    left = wh.table(EXPORT_NS, "acted_in").where(F.col("person").isNotNull() & F.col("movie").isNotNull())
    return verify.compare_property(left, _copy_acted_in(copy), ["person", "movie"], "roles", "left_roles", "right_roles")


def reconcile_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row multiset diff of the exported acted_in table against the round-trip copy."""
    wh, _, copy = _round_trip(spark, sf_dir)
    return verify.diff_rows(wh.table(EXPORT_NS, "acted_in"), _copy_acted_in(copy), ["person", "movie", "roles"])


def reconcile_graph_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each node property that the round-trip copy changed or lost, with both values."""
    _, _, copy = _round_trip(spark, sf_dir)
    g = movie_graph(spark, sf_dir)
    persons = verify.compare_nodes(g.node(PERSON), copy.node("PersonRT"), PERSON, "name", ["born"])
    movies = verify.compare_nodes(g.node(MOVIE), copy.node("MovieRT"), MOVIE, "title", ["released", "tagline"])
    return persons.unionByName(movies).withColumnRenamed(ID, "node_id")


# ---------------------------------------------------------------- analytics
def cast_size_per_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per movie: distinct actors and acting credits, zeros for movies without cast."""
    g = movie_graph(spark, sf_dir)
    out = analytics.in_out_counts(g.node(MOVIE), g.edges[ACTED], DST, "actors", "credits")
    return out.select(F.col(ID).alias("movie_id"), "title", "actors", "credits")


def filmography_per_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per person: distinct movies acted in and directed, and all credits."""
    g = movie_graph(spark, sf_dir)
    typed = g.edges[ACTED].select(SRC, DST, F.lit(1).alias("_a")).unionByName(
        g.edges[DIRECTS].select(SRC, DST, F.lit(0).alias("_a")))
    pairs = typed.groupBy(SRC, DST, "_a").agg(F.count(F.lit(1)).alias("_n"))
    per = pairs.groupBy(SRC).agg(
        F.sum("_a").alias("acted"), F.sum(1 - F.col("_a")).alias("directed"), F.sum("_n").alias("credits"))
    out = g.node(PERSON).join(per, g.node(PERSON)[ID] == per[SRC], "left")
    return out.select(F.col(ID).alias("person_id"), "name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["acted", "directed", "credits"]])


def top_actors_by_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty persons with the most distinct movies acted in, ties by node id."""
    g = movie_graph(spark, sf_dir)
    per = analytics.distinct_pairs(g.edges[ACTED]).groupBy(SRC).agg(F.count(F.lit(1)).alias("movies"))
    per = per.join(g.node(PERSON).select(F.col(ID).alias(SRC), "name"), SRC)
    top = numbered_top(per, [F.col("movies").desc(), F.col(SRC).asc()], 20, "rank")
    return top.select("rank", F.col(SRC).alias("person_id"), "name", "movies")


def movies_per_release_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie nodes per release year, the unknown year included."""
    return movie_graph(spark, sf_dir).node(MOVIE).groupBy("released").agg(F.count(F.lit(1)).alias("movies"))


def role_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of each role name over all roles lists."""
    roles = movie_table(spark, sf_dir, "acted_in_rels").select(F.explode("roles").alias("role"))
    return roles.groupBy("role").agg(F.count(F.lit(1)).alias("occurrences"))


def multi_role_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ACTED_IN relationships with two or more roles, with person and movie."""
    g = movie_graph(spark, sf_dir)
    many = g.edges[ACTED].where(F.size("roles") >= 2)
    m = patterns.match_edges(g.with_edges(ACTED, many), PERSON, ACTED_IN, MOVIE, how="left")
    return m.select(F.col(ID).alias("rel_id"), F.col("s_name").alias("person"), F.col("t_title").alias("movie"),
                    F.size("roles").alias("n_roles"), "roles")


def career_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per actor: first and last release year among dated movies acted in."""
    g = movie_graph(spark, sf_dir)
    dated = g.node(MOVIE).where(F.col("released").isNotNull()).select(F.col(ID).alias(DST), "released")
    per = g.edges[ACTED].select(SRC, DST).join(dated, DST).groupBy(SRC).agg(
        F.min("released").alias("first_year"), F.max("released").alias("last_year"))
    out = per.join(g.node(PERSON).select(F.col(ID).alias(SRC), "name"), SRC)
    return out.select(F.col(SRC).alias("person_id"), "name", "first_year", "last_year",
                      (F.col("last_year") - F.col("first_year")).alias("span"))


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many Person nodes have each number of relationships, 0 included."""
    g = movie_graph(spark, sf_dir)
    deg = analytics.node_degrees(g.node(PERSON), [g.edges[ACTED], g.edges[DIRECTS]])
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("persons"))


def co_actor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of persons sharing a movie, with the number of shared movies."""
    pairs = analytics.co_occurrence_pairs(movie_graph(spark, sf_dir).edges[ACTED])
    return pairs.select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), "shared")


def similar_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every movie the ten others whose casts are most like its own, with the persons they share."""
    g = movie_graph(spark, sf_dir)
    titles = g.node(MOVIE).select(F.col(ID).alias(DST), "title")
    found = analytics.most_similar(g.edges[ACTED].join(titles, DST, "left_semi"))
    others = titles.select(F.col(DST).alias("similar"), F.col("title").alias("similar_title"))
    return found.join(titles, DST).join(others, "similar").select(
        F.col(DST).alias("movie_id"), "title", "place", F.col("similar").alias("similar_id"), "similar_title", "shared", "similarity")


def actor_director_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actor and different director of the same movie, with the number of such movies."""
    g = movie_graph(spark, sf_dir)
    pairs = analytics.cross_type_pairs(g.edges[ACTED], g.edges[DIRECTS])
    return pairs.select(F.col("a").alias("actor_id"), F.col("b").alias("director_id"), F.col("shared").alias("movies"))


def actors_who_direct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persons who acted in and directed the same movie, with the number of such movies."""
    g = movie_graph(spark, sf_dir)
    per = analytics.shared_targets(g.edges[ACTED], g.edges[DIRECTS])
    out = per.join(g.node(PERSON).select(F.col(ID).alias(SRC), "name"), SRC)
    return out.select(F.col(SRC).alias("person_id"), "name", F.col("shared").alias("movies"))


def two_hop_movies(spark: SparkSession, sf_dir: str, person_id: int = 2) -> DataFrame:
    """Movies of the co-actors of `person_id` that the person did not act in, with how many co-actors."""
    g = movie_graph(spark, sf_dir)
    reached = analytics.two_hop_targets(g.edges[ACTED], person_id)
    out = reached.join(g.node(MOVIE).select(F.col(ID).alias(DST), "title"), DST)
    return out.select(F.col(DST).alias("movie_id"), "title", "via")


def collaboration_distance(spark: SparkSession, sf_dir: str, person_id: int = 2) -> DataFrame:
    """Fewest co-acting steps from `person_id` to every reachable person."""
    acted = movie_table(spark, sf_dir, "acted_in_rels").select(F.col("person_id").alias(SRC), F.col("movie_id").alias(DST))
    return algorithms.bipartite_distances(acted, person_id).select(F.col(SRC).alias("person_id"), "distance")


def _all_node_ids(g) -> DataFrame:
    return g.node(PERSON).select(ID).unionByName(g.node(MOVIE).select(ID))


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each node with the smallest node id of its component, relationships taken both ways."""
    g = movie_graph(spark, sf_dir)
    edges = g.edges[ACTED].select(SRC, DST).unionByName(g.edges[DIRECTS].select(SRC, DST))
    comp = algorithms.connected_components(_all_node_ids(g), edges)
    return comp.select(F.col(ID).alias("node_id"), "component")


def node_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PageRank of every node over ACTED_IN and DIRECTED links in both directions."""
    g = movie_graph(spark, sf_dir)
    one_way = g.edges[ACTED].select(SRC, DST).unionByName(g.edges[DIRECTS].select(SRC, DST))
    links = one_way.unionByName(one_way.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))
    nodes = g.node(PERSON).select(ID, F.lit(True).alias("person")).unionByName(g.node(MOVIE).select(ID, F.lit(False).alias("person")))
    return algorithms.pagerank(nodes, links, between="person").select(F.col(ID).alias("node_id"), "score")


# ---------------------------------------------------------------- approximate
def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct natural keys per node and import table, within 2%."""
    plan = [("person_nodes", ["name"]), ("movie_nodes", ["title"]), ("person_rows", ["name"]),
            ("movie_rows", ["title"]), ("acted_in_rows", ["person", "movie"])]
    parts = [
        movie_table(spark, sf_dir, t).agg(approx.approx_distinct(k).cast("double").alias("estimate")).select(
            F.lit(t).alias("table_name"), F.lit(",".join(k)).alias("key_columns"), "estimate")
        for t, k in plan
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_degree_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of acting credits per person who acted."""
    acted = movie_table(spark, sf_dir, "acted_in_rels")
    degrees = acted.groupBy("person_id").agg(F.count(F.lit(1)).alias("degree"))
    return approx.approx_quantiles(degrees, "degree", [0.5, 0.9, 0.99, 0.999])


def sample_acted_in(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """A one-percent Bernoulli sample of ACTED_IN relationships."""
    acted = movie_table(spark, sf_dir, "acted_in_rels").select("rel_id", "person_id", "movie_id", "roles")
    return approx.bernoulli_sample(acted, 0.01, seed, "rel_id")


def approx_top_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roles above half a percent of all role occurrences, found from bounded summaries."""
    roles = movie_table(spark, sf_dir, "acted_in_rels").select(F.explode("roles").alias("role"))
    hits = approx.heavy_hitters(roles, "role", 0.005)
    return hits.select("role", F.col("count").cast("double").alias("estimate"))


def approx_co_actor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct co-actors per actor, from per-movie sketches, with no pair formed."""
    acted = movie_table(spark, sf_dir, "acted_in_rels").select(F.col("person_id").alias(SRC), F.col("movie_id").alias(DST))
    return approx.approx_neighbour_counts(acted).select(F.col(SRC).alias("person_id"), "estimate")


# ---------------------------------------------------------------- change feed
def _feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_sync.table_stream(spark, sf_dir, "graph_changes", feed_sync.FEED_SCHEMA)


def _change_log(spark: SparkSession, sf_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = _wh(spark, "changes")
    return wh, feed_sync.sync_change_log(_feed(spark, sf_dir), wh, "changes", f"{wh.root}/_stream/log")


def base_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Person and Movie nodes in the layout of the change log."""
    nodes = patterns.all_nodes_scan(movie_graph(spark, sf_dir))
    return nodes.select(F.col(ID).alias("node_id"), *feed_sync.NODE_COLUMNS[1:])


def base_acted_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    return movie_table(spark, sf_dir, "acted_in_rels").select(*feed_sync.REL_COLUMNS)


def sync_nodes_from(spark: SparkSession, sf_dir: str, feed: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Apply a streamed feed to the base nodes and store the result; can be called again to resume."""
    log = feed_sync.sync_change_log(feed, wh, "changes", checkpoint)
    nodes = feed_sync.current_nodes(log, base_nodes(spark, sf_dir)).select(*feed_sync.NODE_COLUMNS)
    return wh.replace_table("changes", "nodes", nodes)


def apply_node_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current Person and Movie nodes after applying the change feed as a stream."""
    wh = _wh(spark, "changes")
    return sync_nodes_from(spark, sf_dir, _feed(spark, sf_dir), wh, f"{wh.root}/_stream/nodes")


def apply_acted_in_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current ACTED_IN relationships whose endpoints are present after the feed, as stored."""
    wh, log = _change_log(spark, sf_dir)
    nodes, rels = feed_sync.store_current(log, base_nodes(spark, sf_dir), base_acted_in(spark, sf_dir), wh, "changes")
    return wh.replace_table("changes", "acted_in", feed_sync.present_rels(nodes, rels))


def sync_export_from_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported acted_in table kept current from the feed by writing only affected rows."""
    wh, _ = _change_log(spark, sf_dir)
    rows = feed_sync.refresh_export(wh, "changes", base_nodes(spark, sf_dir), base_acted_in(spark, sf_dir))
    return rows.select("person", "movie", "roles")


def dedup_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per change with its first arrival and number of deliveries."""
    _, log = _change_log(spark, sf_dir)
    return log.select("change_id", "tx_id", "committed_at", "op", "kind", "label", "first_received_at", "deliveries")


def late_change_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes first received more than an hour after commit, with the delay; quarantined."""
    wh, log = _change_log(spark, sf_dir)
    late = feed_sync.late_changes(log).select(
        "change_id", "label", "op", "committed_at", F.col("first_received_at").alias("received_at"), "delay_seconds")
    return wh.replace_table(QUARANTINE_NS, "late_changes", late)


def change_counts_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On-time changes per commit hour, label and op; late ones go to the quarantine table."""
    wh, log = _change_log(spark, sf_dir)
    wh.replace_table(QUARANTINE_NS, "late_changes", feed_sync.late_changes(log))
    return feed_sync.hourly_counts(log)


def transaction_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per transaction: commit time, change counts and when it had fully arrived."""
    _, log = _change_log(spark, sf_dir)
    return feed_sync.transaction_summary(log)


def stream_person_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """person_rows streamed into the Person nodes; an older load arriving late never wins."""
    wh = _wh(spark, "loads")
    loads = feed_sync.table_stream(spark, sf_dir, "person_rows", SCHEMAS["person_rows"])
    rows = load_sync.take_in_loads(loads, ["name"], ["loaded_at"], wh, "loads", "person_rows", f"{wh.root}/_stream/persons")
    merged = mutate.upsert_nodes(movie_graph(spark, sf_dir), PERSON, rows, ["name"], order_by=["loaded_at"], existed_flag=True)
    stored = graph_io.save_graph(merged, wh, GRAPH_NS, labels={PERSON}, kinds=set())
    return stored.node(PERSON).select("name", "born", "country", "existed")
