"""Ready-to-run jobs on stored exports and imported copies of the movie graph.

They go on where `jobs` stops: exports read by a process that didn't write them, versions of an
export compared and published, copies refreshed and proved equal, and loads merged as streams. Each takes
a session and the folder of tables, as described in `jobs`, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphbridge import jobs
from graphbridge.jobs import COPY_NS, EXPORT_NS, GRAPH_NS, IMPORT_MAPPING, QUARANTINE_NS
from graphbridge.model import DST, ID, SRC, Graph
from graphbridge.operators import clean, mutate, patterns
from graphbridge.plans import graph_io, inspect, two_way, verify
from graphbridge.sources.movies import ACTED, DIRECTS, MOVIE, MOVIE_MAPPING, PERSON, SCHEMAS, movie_graph, movie_table
from graphbridge.sources.warehouse import Warehouse
from graphbridge.streaming import changes as feed_sync
from graphbridge.streaming import loads as load_sync

RT_MAPPING = MOVIE_MAPPING.relabel("RT", "_RT")
KEYS = {"person": ["name"], "movie": ["title"], "acted_in": ["person", "movie"], "directed": ["person", "movie"]}


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _reader(wh: Warehouse) -> Warehouse:
    """The same storage location as another process finds it: nothing about the tables is known yet."""
    return Warehouse(wh.spark.newSession(), wh.root)


# ---------------------------------------------------------------- exports in another process
def import_stored_export(spark: SparkSession, location: str, copy: Warehouse) -> DataFrame:
    """Import the export at a storage location under RT labels; nodes and relationships written."""
    tables = graph_io.import_frames(Warehouse(spark, location), EXPORT_NS, MOVIE_MAPPING)
    return graph_io.import_graph(tables, RT_MAPPING, copy, COPY_NS, order_by=(), quarantine_namespace=QUARANTINE_NS)


def copied_relationships(copy: Warehouse) -> DataFrame:
    """Every relationship of a stored RT copy with the properties of its ends."""
    g, parts = graph_io.load_stored_graph(copy, COPY_NS), []
    for spec in RT_MAPPING.edges:
        m = patterns.match_edges(g, spec.source, spec.type, spec.target)
        properties = {c: F.col(c) if c in m.columns else F.lit(None) for c in ("s_country", "roles")}
        parts.append(m.select(
            F.lit(spec.type).alias("type"), F.col("s_name").alias("person"), F.col("s_born").alias("born"),
            properties["s_country"].cast("string").alias("country"), F.col("t_title").alias("movie"), F.col("t_released").alias("released"),
            F.col("t_tagline").alias("tagline"), properties["roles"].cast("array<string>").alias("roles")))
    return _stack(parts)


def import_exported_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relationships of a graph rebuilt from a stored export that is known by its location alone."""
    written, _ = jobs._export(spark, sf_dir)
    reader = _reader(written)
    copy = Warehouse(spark, jobs.fresh_path(spark, "copy"))
    report = import_stored_export(reader.spark, written.root, copy)
    copy.replace_table("reports", "import", report)
    return copied_relationships(copy).drop("country")


def describe_exported_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns of every table found at the storage location of an export, with rows and nulls."""
    written, _ = jobs._export(spark, sf_dir)
    return inspect.describe_tables(_reader(written))


# ---------------------------------------------------------------- versions of an export
def graph_after_feed(spark: SparkSession, sf_dir: str) -> Graph:
    """The movie graph with the whole change feed applied; relationships without both ends are gone."""
    wh, log = jobs._change_log(spark, sf_dir)
    nodes, acted = feed_sync.store_current(log, jobs.base_nodes(spark, sf_dir), jobs.base_acted_in(spark, sf_dir), wh, "changes")
    acted = feed_sync.present_rels(nodes, acted)
    directed = feed_sync.present_rels(nodes, movie_table(spark, sf_dir, "directed_rels"))
    ends = {"rel_id": ID, "person_id": SRC, "movie_id": DST}
    labels = {label: nodes.where(F.col("label") == label).select(F.col("node_id").alias(ID), *own) for label, own in feed_sync.NODE_LABELS.items()}
    return Graph(labels, {ACTED: acted.withColumnsRenamed(ends), DIRECTS: directed.withColumnsRenamed(ends)})


def diff_export_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each exported key whose rows differ between the export before the change feed and the one after it."""
    wh, _ = jobs._export(spark, sf_dir)
    graph_io.export_graph(graph_after_feed(spark, sf_dir), MOVIE_MAPPING, wh, EXPORT_NS)
    parts = []
    for table, keys in KEYS.items():
        found = verify.compare_keys(wh.table(EXPORT_NS, table, 1), wh.table(EXPORT_NS, table, 2), keys, keys[-1]).where("change <> 'unchanged'")
        person, movie = (F.col(k) if k else F.lit(None).cast("string") for k in {"person": ("name", None), "movie": (None, "title")}.get(table, keys))
        parts.append(found.select(F.lit(table).alias("table_name"), person.alias("person"), movie.alias("movie"), "change"))
    return _stack(parts)


def refresh_copy(tables: Mapping[str, DataFrame], copy: Warehouse) -> DataFrame:
    """Make the stored RT copy equal an import of `tables` alone; per element how many keys that changed.

    What the tables no longer name is removed. Columns `element`, `added`, `removed`, `updated`, `unchanged`.
    """
    before = graph_io.load_stored_graph(copy, COPY_NS)
    graph_io.import_graph(tables, RT_MAPPING, copy, COPY_NS, order_by=(), replace=True)
    after, parts = graph_io.load_stored_graph(copy, COPY_NS), []
    compared = [(n.label, before.node(n.label), after.node(n.label), [ID]) for n in RT_MAPPING.nodes]
    compared += [(e.type, before.edges[e.kind], after.edges[e.kind], [SRC, DST]) for e in RT_MAPPING.edges]
    for element, old, new, keys in compared:
        counted = {name: F.count_if(F.col("change") == change) for name, change in
                   {"added": "added", "removed": "removed", "updated": "changed", "unchanged": "unchanged"}.items()}
        found = verify.compare_keys(old, new, keys, keys[-1])
        parts.append(found.agg(*[c.alias(n) for n, c in counted.items()]).select(F.lit(element).alias("element"), *counted))
    return _stack(parts)


def refresh_graph_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An imported copy brought up to date after the change feed altered the graph; changed keys per element."""
    wh, _ = jobs._export(spark, sf_dir)
    copy = Warehouse(spark, jobs.fresh_path(spark, "copy"))
    import_stored_export(spark, wh.root, copy)
    graph_io.export_graph(graph_after_feed(spark, sf_dir), MOVIE_MAPPING, wh, EXPORT_NS)
    return refresh_copy(graph_io.import_frames(wh, EXPORT_NS, MOVIE_MAPPING), copy)


def publish_export(g: Graph, wh: Warehouse) -> DataFrame:
    """Export `g` so that readers get all four tables at once, or keep the earlier ones if a new one is empty.

    Columns `table_name`, `staged_rows`, `published` and `visible_rows` (null where nothing is published yet).
    """
    wh.create_namespace(EXPORT_NS)
    staged = [wh.stage(EXPORT_NS, name, rows) for name, rows in graph_io.export_frames(g, MOVIE_MAPPING).items()]
    passed = all(wh.read_staged(s).head(1) for s in staged)
    if passed:
        wh.commit(EXPORT_NS, staged)
    seen = wh.stored_tables(EXPORT_NS)
    rows = [(s["table_name"], s["row_count"], passed, wh.table(EXPORT_NS, s["table_name"]).count() if s["table_name"] in seen else None) for s in staged]
    return wh.spark.createDataFrame(rows, "table_name string, staged_rows bigint, published boolean, visible_rows bigint")


def publish_checked_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three exports to the same tables; the second lost its movies and is held back."""
    wh, g = jobs._wh(spark, "publish"), movie_graph(spark, sf_dir)
    runs = [g, mutate.detach_delete(g, MOVIE), graph_after_feed(spark, sf_dir)]
    return _stack([publish_export(run, wh).select(F.lit(k).cast("bigint").alias("run"), "*") for k, run in enumerate(runs, 1)])


def export_partitioned_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four exported tables partitioned by decade, and the rows of each decade.

    The decade is that of a person's birth or a movie's release; relationships go with their movie.
    """
    g, wh = movie_graph(spark, sf_dir), jobs._wh(spark, "decades")
    dated = g
    for kind in (ACTED, DIRECTS):
        movies = g.node(MOVIE).select(F.col(ID).alias(DST), F.col("released").alias("_year"))
        dated = dated.with_edges(kind, g.edges[kind].join(movies, DST, "left"))
    parts = []
    for spec in (*MOVIE_MAPPING.nodes, *MOVIE_MAPPING.edges):
        if spec in MOVIE_MAPPING.nodes:
            year, rows = "born" if spec.label == PERSON else "released", graph_io.node_table_rows(g, spec)
        else:
            year, rows = "_year", graph_io.edge_table_rows(dated, replace(spec, properties=(*spec.properties, "_year")))
        rows = rows.withColumn("decade", F.col(year) - F.pmod(F.col(year), F.lit(10))).drop("_year")
        # A decade's rows come together, in several files where they are many.
        stored = wh.replace_table(EXPORT_NS, spec.table, rows.hint("rebalance", "decade"), partition_by=["decade"])
        parts.append(stored.groupBy("decade").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(spec.table).alias("table_name"), "decade", "row_count"))
    return _stack(parts)


# ---------------------------------------------------------------- documents
def movie_documents(g: Graph) -> DataFrame:
    """One document per movie with its cast and directors, each in the order of their relationships."""
    persons = g.node(PERSON).select(F.col(ID).alias(SRC), "name")
    docs = g.node(MOVIE).select(F.col(ID).alias("movie_id"), "title", "released", "tagline")
    for kind, name, fields in ((ACTED, "actors", ["person_id", "name", "roles"]), (DIRECTS, "directors", ["person_id", "name"])):
        credits = g.edges[kind].join(persons, SRC, "left").withColumnRenamed(SRC, "person_id")
        lists = credits.groupBy(F.col(DST).alias("movie_id")).agg(F.array_sort(F.collect_list(F.struct(ID, F.struct(*fields).alias("credit")))).alias(name))
        docs = docs.join(lists.select("movie_id", F.col(f"{name}.credit").alias(name)), "movie_id", "left")
        docs = docs.withColumn(name, F.coalesce(name, F.array().cast(docs.schema[name].dataType)))
    return docs


def export_movie_documents(spark: SparkSession, sf_dir: str, format: str = "json", options: Mapping[str, str] | None = None) -> DataFrame:
    """Movie documents written in a file format with the given options, as read back from the files."""
    return jobs._wh(spark, "documents").replace_table("documents", "movies", movie_documents(movie_graph(spark, sf_dir)), format, options)


# ---------------------------------------------------------------- cleaning and repairing
def prove_copy(clean_graph: Graph, copy: Graph) -> DataFrame:
    """Per exported table how far `copy` (under RT labels) equals a clean graph: `clean_n`, `copy_n`, `differing`, `matches`."""
    original, copied, parts = graph_io.export_frames(clean_graph, MOVIE_MAPPING), graph_io.export_frames(copy, RT_MAPPING, keyed=True), []
    for table, keys in KEYS.items():
        found = verify.compare_keys(original[table], copied[table], keys, keys[-1])
        counted = found.agg(F.count_if(F.col("change") != "added").alias("clean_n"), F.count_if(F.col("change") != "removed").alias("copy_n"),
                            F.count_if(F.col("change").isin("removed", "changed")).alias("differing"))
        matches = (F.col("clean_n") == F.col("copy_n")) & (F.col("differing") == 0)
        parts.append(counted.select(F.lit(table).alias("element"), "*", matches.alias("matches")))
    return _stack(parts)


def clean_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the graph, export it, import the export, and prove the copy equal in counts and every property."""
    g, wh = movie_graph(spark, sf_dir), jobs._wh(spark, "clean")
    cleaned, removed = clean.merge_shared_keys(g, {PERSON: "name", MOVIE: "title"})
    wh.replace_table(QUARANTINE_NS, "cleaned", removed)
    cleaned = graph_io.save_graph(cleaned, wh, GRAPH_NS)
    _, copy = graph_io.round_trip(cleaned, MOVIE_MAPPING, wh, EXPORT_NS, COPY_NS)
    sizes = [(n.table, g.node(n.label)) for n in MOVIE_MAPPING.nodes] + [(e.table, g.edges[e.kind]) for e in MOVIE_MAPPING.edges]
    original = graph_io.stack_counts(sizes, "element", "original_n")
    return original.join(prove_copy(cleaned, copy), "element")


def repair_rejected_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected acted_in rows matched regardless of letter case and outer white space; the repaired ones are merged."""
    g, _, rejected = jobs._resolve(spark, sf_dir, "acted_in_rows")
    rows = clean.match_by_name(rejected.drop("reason"), g.node(PERSON), "person", "name", "person_id")
    rows = clean.match_by_name(rows, g.node(MOVIE), "movie", "title", "movie_id")
    fewest, most = F.least("person_id_matches", "movie_id_matches"), F.greatest("person_id_matches", "movie_id_matches")
    outcome = F.when(fewest == 0, "unmatched").when(most > 1, "ambiguous").otherwise("repaired")
    wh = jobs._wh(spark, "repair")
    tried = wh.replace_table(QUARANTINE_NS, "tried", rows.withColumn("outcome", outcome).drop("person_id_matches", "movie_id_matches"))
    wh.replace_table(QUARANTINE_NS, "rejected_acted_in_rows", tried.where("outcome <> 'repaired'"))
    repaired = tried.where("outcome = 'repaired'").withColumnsRenamed({"person_id": SRC, "movie_id": DST})
    merged = mutate.upsert_edges(g, ACTED, repaired, order_by=["loaded_at"], properties=["roles"])
    graph_io.save_graph(merged, wh, GRAPH_NS, labels=set(), kinds={ACTED})
    return tried


# ---------------------------------------------------------------- changes on both sides
def merge_two_way_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nodes changed by the feed merged with the import tables, the later change winning; conflicts are flagged.

    Stores the merged nodes as a graph and as exported tables, and each conflict with the values of both sides.
    """
    wh, log = jobs._change_log(spark, sf_dir)
    base = jobs.base_nodes(spark, sf_dir)
    nodes = wh.replace_table("changes", "nodes", feed_sync.current_nodes(log, base))
    versions = wh.replace_table("changes", "node_history", feed_sync.node_history(log, base))
    merged = []
    for spec in IMPORT_MAPPING.nodes:
        own = nodes.where(F.col("label") == spec.label).select("node_id", "changed_at", *feed_sync.NODE_LABELS[spec.label])
        past = versions.where(F.col("label") == spec.label)
        merged.append(two_way.merge_label(own, movie_table(spark, sf_dir, spec.table), past, spec.keys[0]).withColumn("label", F.lit(spec.label)))
    both = merged[0].unionByName(merged[1], allowMissingColumns=True)
    # A new node gets a number that no node ever had.
    fresh = mutate.fresh_numbers([versions.select(F.col("node_id").alias(ID))], nodes.schema["node_id"].dataType)
    both = wh.replace_table("changes", "merged", both.withColumn(ID, F.coalesce("node_id", fresh)))
    wh.replace_table(QUARANTINE_NS, "conflicts", both.where("conflict"))
    g = Graph({n.label: both.where(F.col("label") == n.label).select(ID, *n.columns.values()) for n in IMPORT_MAPPING.nodes})
    stored = graph_io.save_graph(g, wh, GRAPH_NS)
    for exported, loaded in zip(MOVIE_MAPPING.nodes, IMPORT_MAPPING.nodes):  # with all columns that the loads have
        wh.replace_table(EXPORT_NS, exported.table, graph_io.node_table_rows(stored, loaded))
    return both.select("node_id", "label", "name", "born", "country", "title", "released", "tagline", "source", "conflict")


# ---------------------------------------------------------------- streamed loads
def _take_in(spark: SparkSession, sf_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """The rows of an import table that decide so far, streamed into the warehouse; later calls go on where this one ended."""
    keys = ["person", "movie"] if "person" in SCHEMAS[table].names else SCHEMAS[table].names[:1]
    stream = feed_sync.table_stream(spark, sf_dir, table, SCHEMAS[table])
    return load_sync.take_in_loads(stream, keys, ["loaded_at"], wh, "loads", table, f"{wh.root}/_stream/{table}")


def stream_acted_in_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """acted_in_rows streamed into the ACTED_IN relationships; an older load arriving late never wins."""
    wh, g = jobs._wh(spark, "loads"), movie_graph(spark, sf_dir)
    rows = _take_in(spark, sf_dir, wh, "acted_in_rows")
    _, rejected = mutate.resolve_endpoints(g, rows, PERSON, "person:name", MOVIE, "movie:title")
    wh.replace_table(QUARANTINE_NS, "rejected_acted_in_rows", rejected)
    merged = mutate.merge_edge_rows(
        g, ACTED, rows, "person:name", "movie:title", order_by=["loaded_at"], properties=["roles"], existed_flag=True)
    stored = graph_io.save_graph(merged, wh, GRAPH_NS, labels=set(), kinds={ACTED})
    return stored.edges[ACTED].select(F.col(SRC).alias("person_id"), F.col(DST).alias("movie_id"), "roles", "existed")


def stream_graph_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four import tables streamed into one graph; a relationship waits until both its ends have arrived.

    Rows still waiting are listed in `quarantine.rejected_acted_in_rows` and `rejected_directed_rows`.
    """
    wh = jobs._wh(spark, "loads")
    tables = {t: _take_in(spark, sf_dir, wh, t) for t in IMPORT_MAPPING.tables()}
    graph_io.import_graph(tables, IMPORT_MAPPING.relabel("RT", "_RT"), wh, COPY_NS, quarantine_namespace=QUARANTINE_NS)
    return copied_relationships(wh)


def node_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every node, from the base tables and the change feed, with the time it held."""
    wh, log = jobs._change_log(spark, sf_dir)
    return wh.replace_table("changes", "node_history", feed_sync.node_history(log, jobs.base_nodes(spark, sf_dir)))
