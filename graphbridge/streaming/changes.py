"""Keeping a graph and its exported tables current from a change feed, with Structured Streaming.

The feed is read with `readStream`. Each micro-batch is appended to a log with one row for
each change it names, and the query's checkpoint records what was consumed, so a stopped
sync resumes where it left off. Delivery is at least once, late and out of order, so nothing is decided
while streaming and the stream keeps no state of its own: reading the log reduces the copies of a change to the one received
first, and the changes of a node or relationship to the one with the greatest
(committed_at, change_id). The order of arrival therefore doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphbridge.operators.mutate import unknown_keys
from graphbridge.plans.verify import compare_keys
from graphbridge.session import stored as stored_rows
from graphbridge.sources.movies import SCHEMAS
from graphbridge.sources.warehouse import Warehouse
from graphbridge.streaming.epochs import EPOCH, EpochLog, take_in

FEED_SCHEMA = SCHEMAS["graph_changes"]
_COPY_FIELDS = [c for c in FEED_SCHEMA.names if c not in ("change_id", "received_at")]
NODE_COLUMNS = ["node_id", "label", "name", "born", "title", "released", "tagline"]
NODE_LABELS = {"Person": ["name", "born"], "Movie": ["title", "released", "tagline"]}
REL_COLUMNS = ["rel_id", "person_id", "movie_id", "roles"]


def read_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream; `file_glob` limits it to matching file names.

    `max_files_per_trigger` bounds each micro-batch, so a large backlog is taken
    in steps whose size the cluster can hold.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table `<folder>/<name>.parquet` as a stream, be it one file or a folder of files.

    Spark streams folders only, so a single file is read from its parent by name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return read_stream(spark, f"{folder}/{name}.parquet", schema, None, max_files_per_trigger)
    return read_stream(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


# -- the change log -----------------------------------------------------------
def _first_copies(feed: DataFrame) -> DataFrame:
    """One row per change of a batch: its first copy and how many copies there are.

    Of copies received at once the greatest by the other columns counts, nulls lowest. Time
    runs backwards in `copy`, so that its greatest value is the copy that decides.
    """
    copy = F.struct((-F.unix_micros("received_at")).alias("earliness"), *_COPY_FIELDS)
    return feed.groupBy("change_id").agg(F.max(copy).alias("copy"), F.count(F.lit(1)).alias("deliveries"))


def _log(wh: Warehouse, namespace: str) -> EpochLog:
    return EpochLog(wh.spark, f"{wh.root}/{namespace}/change_log")


def _merged(copies: DataFrame) -> DataFrame:
    """Rows of the log reduced to one per change, with the columns of its first copy."""
    one = copies
    if copies.select(EPOCH).distinct().count() > 1:  # a single micro-batch has one row for each change already
        one = copies.groupBy("change_id").agg(F.max("copy").alias("copy"), F.sum("deliveries").alias("deliveries"))
    fields = [F.col(f"copy.{c}").alias(c) for c in _COPY_FIELDS]
    return one.select("change_id", *fields, F.timestamp_micros(-F.col("copy.earliness")).alias("first_received_at"), "deliveries")


def change_log(wh: Warehouse, namespace: str) -> DataFrame:
    """One row per change taken in so far: its first copy's columns, first arrival and deliveries."""
    return _merged(_log(wh, namespace).read())


def sync_change_log(feed: DataFrame, wh: Warehouse, namespace: str, checkpoint: str) -> DataFrame:
    """Take in what the feed stream has to offer and return the whole `change_log`."""
    wh.create_namespace(namespace)
    take_in(feed, _log(wh, namespace), _first_copies, checkpoint)
    return change_log(wh, namespace)


def late_changes(log: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Changes whose first copy arrived more than `limit_seconds` after the commit."""
    delay = F.floor((F.unix_micros("first_received_at") - F.unix_micros("committed_at")) / F.lit(1_000_000))
    return log.withColumn("delay_seconds", delay.cast("bigint")).where(
        F.unix_micros("first_received_at") - F.unix_micros("committed_at") > F.lit(limit_seconds * 1_000_000)
    )


def hourly_counts(log: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """On-time changes per UTC hour of commit, label and op: `window_start`, `label`, `op`, `n`."""
    late = F.unix_micros("first_received_at") - F.unix_micros("committed_at") > F.lit(limit_seconds * 1_000_000)
    on_time = log.where(~F.coalesce(late, F.lit(False)))
    return on_time.groupBy(F.window("committed_at", "1 hour").start.alias("window_start"), "label", "op").agg(
        F.count(F.lit(1)).alias("n")
    )


def transaction_summary(log: DataFrame) -> DataFrame:
    """Per transaction: commit time, change counts by kind and deletes, and when it had fully arrived."""
    return log.groupBy("tx_id").agg(
        F.max("committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("kind") == "node", 1)).alias("node_changes"),
        F.count(F.when(F.col("kind") == "relationship", 1)).alias("rel_changes"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.max("first_received_at").alias("last_received_at"),
    )


# -- the graph after the changes ----------------------------------------------
def _node_changes(log: DataFrame) -> DataFrame:
    """Changes that name a node; one without an id names nothing."""
    return log.where((F.col("kind") == "node") & F.col("node_id").isNotNull())


def _rel_changes(log: DataFrame, label: str) -> DataFrame:
    return log.where((F.col("kind") == "relationship") & (F.col("label") == label) & F.col("rel_id").isNotNull())


def _properties() -> list:
    """The properties in `props` that the node's label has; the others are null."""
    return [F.when(F.col("label") == label, F.col(f"props.{p}")).alias(p) for label, own in NODE_LABELS.items() for p in own]


def current_nodes(log: DataFrame, base: DataFrame) -> DataFrame:
    """The nodes of `base` with the changes of `log` applied, and `changed_at`, null for untouched ones.

    Per node the latest change decides: a delete removes it, a create or update sets its label
    and all its properties.
    """
    last = _node_changes(log).groupBy("node_id").agg(F.max(F.struct("committed_at", "change_id", "op", "label", "props")).alias("w"))
    last = last.select("node_id", "w.*")
    kept = base.select(*NODE_COLUMNS).join(last.select("node_id"), "node_id", "left_anti")
    changed = last.where("op <> 'delete'").select("node_id", "label", *_properties(), F.col("committed_at").alias("changed_at"))
    return kept.unionByName(changed, allowMissingColumns=True)


def current_rels(log: DataFrame, base: DataFrame, label: str = "ACTED_IN") -> DataFrame:
    """The relationships of `base` with the changes of `log` applied as in `current_nodes`."""
    last = _rel_changes(log, label).groupBy("rel_id").agg(F.max(F.struct("committed_at", "change_id", "op", "start_id", "end_id", "props")).alias("w"))
    kept = base.select(*REL_COLUMNS).join(last.select("rel_id"), "rel_id", "left_anti")
    changed = last.where("w.op <> 'delete'").select(
        "rel_id", F.col("w.start_id").alias("person_id"), F.col("w.end_id").alias("movie_id"), F.col("w.props.roles").alias("roles"))
    return kept.unionByName(changed)


def store_current(log: DataFrame, base_nodes: DataFrame, base_rels: DataFrame, wh: Warehouse, namespace: str) -> tuple[DataFrame, DataFrame]:
    """`current_nodes` and `current_rels`, stored so that all that follows from them applies the changes once."""
    nodes = wh.replace_table(namespace, "nodes", current_nodes(log, base_nodes))
    return nodes, wh.replace_table(namespace, "relationships", current_rels(log, base_rels))


def present_rels(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """Relationships whose person is a present Person node and movie a present Movie node.

    The ids that no node has are looked up first. Where they are few, as is usual, Spark sends them
    to the relationships and shuffles none of these.
    """
    kept = rels
    for end, label in (("person_id", "Person"), ("movie_id", "Movie")):
        absent = unknown_keys(rels, [(end, "node_id")], nodes.where(F.col("label") == label))
        kept = kept.where(F.col(end).isNotNull()).join(absent, end, "left_anti")
    return kept.select(*rels.columns)


def node_history(log: DataFrame, base: DataFrame) -> DataFrame:
    """Every version that a node ever had: `NODE_COLUMNS`, `valid_from` and `valid_to`.

    A base node holds from before all changes (`valid_from` null) and each create or update from
    its commit, both until the node's next change (`valid_to` null: it still holds). A delete
    ends a version and starts none. Of a node's changes committed at once only the
    last by change_id counts.
    """
    changes = _node_changes(log).groupBy("node_id", "committed_at").agg(F.max(F.struct("change_id", "op", "label", "props")).alias("w"))
    versions = changes.select("node_id", F.col("committed_at").alias("valid_from"), "w.op", "w.label", "w.props")
    versions = versions.select("node_id", "valid_from", "op", "label", *_properties())
    versions = base.select(*NODE_COLUMNS).unionByName(versions, allowMissingColumns=True)
    following = F.lead("valid_from").over(Window.partitionBy("node_id").orderBy(F.col("valid_from").asc_nulls_first()))
    held = versions.withColumn("valid_to", following).where("op is null or op <> 'delete'")
    return held.select(*NODE_COLUMNS, "valid_from", "valid_to")


# -- an exported table that follows the feed ------------------------------------
def acted_in_export(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """The exported acted_in row of each relationship: its id, person name, movie title, roles, and whether it is `present`.

    A relationship is not present, and its row has no use but its id, while one of its ends names no node.
    """
    there = F.lit(True)
    persons = nodes.where(F.col("label") == "Person").select(F.col("node_id").alias("person_id"), F.col("name").alias("person"), there.alias("_p"))
    movies = nodes.where(F.col("label") == "Movie").select(F.col("node_id").alias("movie_id"), F.col("title").alias("movie"), there.alias("_m"))
    out = rels.join(persons, "person_id", "left").join(movies, "movie_id", "left")
    return out.select("rel_id", "person", "movie", "roles", (F.col("_p").isNotNull() & F.col("_m").isNotNull()).alias("present"))


def refresh_export(wh: Warehouse, namespace: str, base_nodes: DataFrame, base_rels: DataFrame) -> DataFrame:
    """Bring the stored acted_in export up to date with the change log and return its rows.

    The export holds one folder of rows for each refresh. A refresh looks only at changes taken in since
    the last one: it finds the relationships they name, and those whose person or movie they
    add, remove or rename, and writes these rows anew, with `present` false for those that are gone. A node's other
    properties aren't exported, so changing them alone leaves its rows as they are. The latest row of
    a relationship counts. A refresh that stopped midway is repeated whole.
    """
    log, stored = _log(wh, namespace), EpochLog(wh.spark, f"{wh.root}/{namespace}/acted_in_export")
    if not stored.exists():
        stored.write(acted_in_export(base_nodes, base_rels).where("present"), -1)
    newest = log.read().agg(F.max(EPOCH)).first()[0]
    done = stored.read().agg(F.max(EPOCH)).first()[0]
    done = -1 if done is None else done
    if newest is not None and newest > done:
        news = log.read(after=done).select("change_id").distinct()
        # Every copy counts here: one that no longer decides may have named another node.
        named = log.read().join(news, "change_id", "left_semi").select("copy.*")
        current, rels = store_current(change_log(wh, namespace), base_nodes, base_rels, wh, namespace)
        before = current_nodes(_merged(log.read().where(F.col(EPOCH) <= done)), base_nodes)  # as the last refresh saw them
        exported = ["node_id", "label", "name", "title"]
        renamed = compare_keys(before.select(*exported), current.select(*exported), ["node_id"]).where("change <> 'unchanged'")
        nodes = stored_rows(renamed.select("node_id")).hint("shuffle_hash")  # they grow with the feed, so they are never broadcast
        touched = _rel_changes(named, "ACTED_IN").select("rel_id")
        for end in ("person_id", "movie_id"):
            touched = touched.unionByName(rels.join(nodes.withColumnRenamed("node_id", end), end, "left_semi").select("rel_id"))
        # A relationship that was deleted has no ends, so its row isn't present.
        stored.write(acted_in_export(current, touched.distinct().join(rels, "rel_id", "left")), newest)
        done = newest
    rows = stored.read()
    # Nothing replaces the rows of the last refresh, so only earlier ones are looked up among the later.
    later = rows.where(F.col(EPOCH) > -1).select("rel_id", F.col(EPOCH).alias("_later"))
    earlier = rows.where("present").where(F.col(EPOCH) < done)
    earlier = earlier.join(later, (earlier["rel_id"] == later["rel_id"]) & (F.col(EPOCH) < F.col("_later")), "left_anti")
    return earlier.unionByName(rows.where("present").where(F.col(EPOCH) == done)).select("rel_id", "person", "movie", "roles")
