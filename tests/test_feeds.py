"""Feeds stored as folders, and syncs that stop between two of their writes."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from graphbridge import jobs
from graphbridge.operators import approx, mutate
from graphbridge.session import fresh_path
from graphbridge.sources.warehouse import Warehouse
from graphbridge.streaming import changes
from graphbridge.streaming.epochs import EpochLog
from tests.rows import bag, diff, spark_rows


@pytest.fixture(scope="module")
def folders(spark, sf_small, tmp_path_factory):
    """The small tables, with both feeds as folders of several files."""
    root = tmp_path_factory.mktemp("folders")
    for name in os.listdir(sf_small):
        if name in ("graph_changes.parquet", "person_rows.parquet"):
            spark.read.parquet(f"{sf_small}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{sf_small}/{name}", root / name)
    return str(root)


@pytest.mark.parametrize("job", [jobs.dedup_change_feed, jobs.apply_node_changes, jobs.stream_person_loads])
def test_folder_equals_file(spark, sf_small, folders, job):
    one, many = bag(spark_rows(job(spark, sf_small))), bag(spark_rows(job(spark, folders)))
    assert one == many, diff(one, many)


@pytest.mark.parametrize("job", [jobs.apply_node_changes, jobs.sync_export_from_changes])
@pytest.mark.parametrize("stop", [2, 3, 5])
def test_sync_loses_nothing_when_stopped(spark, folders, monkeypatch, job, stop):
    """Stopped after one of its writes, then started again on the same folders."""
    want = bag(spark_rows(job(spark, folders)))
    wh, calls, real = Warehouse(spark, fresh_path(spark, "stopped")), [], EpochLog.write
    monkeypatch.setattr(jobs, "_wh", lambda *_: Warehouse(spark, wh.root))
    monkeypatch.setattr(jobs, "_feed", lambda s, d: changes.table_stream(s, d, "graph_changes", changes.FEED_SCHEMA, 1))

    def failing(self, rows, epoch):
        real(self, rows, epoch)
        calls.append(epoch)
        if len(calls) == stop:
            raise OSError("stopped for the test")

    monkeypatch.setattr(EpochLog, "write", failing)
    try:
        job(spark, folders)
    except (StreamingQueryException, OSError):
        assert len(calls) == stop
    again = bag(spark_rows(job(spark, folders)))
    assert again == want, diff(again, want)
    assert bag(spark_rows(job(spark, folders))) == want  # nothing new: nothing changes


def test_a_batch_reads_nothing_that_came_before(spark, folders, monkeypatch):
    wh = Warehouse(spark, fresh_path(spark, "batches"))
    feed = changes.table_stream(spark, folders, "graph_changes", changes.FEED_SCHEMA, 1)
    monkeypatch.setattr(changes, "change_log", lambda *_: None)
    monkeypatch.setattr(EpochLog, "read", lambda *_: pytest.fail("a batch read the log"))
    changes.sync_change_log(feed, wh, "changes", f"{wh.root}/_stream/log")
    monkeypatch.undo()
    log = EpochLog(spark, f"{wh.root}/changes/change_log")
    assert {r[0] for r in log.read().select("epoch").distinct().collect()} == {0, 1, 2}
    assert "PartitionFilters: [isnotnull(epoch" in log.read(after=1)._jdf.queryExecution().toString()


def change(change_id, committed, received, op="update", node_id=1, name="n", tx_id=1, label="Person"):
    """A made-up change of a person; times are hours of one day."""
    at = [datetime(2024, 1, 1, h, tzinfo=timezone.utc) for h in (committed, received)]
    return (change_id, tx_id, *at, op, "node", label, node_id, None, None, None, None if op == "delete" else (name, 1900, None, None, None, None))


def log_of(spark, *batches):
    """The log after made-up micro-batches."""
    wh = Warehouse(spark, fresh_path(spark, "made-up"))
    log = EpochLog(spark, f"{wh.root}/changes/change_log")
    for epoch, rows in enumerate(batches):
        log.write(changes._first_copies(spark.createDataFrame(rows, changes.FEED_SCHEMA)), epoch)
    return changes.change_log(wh, "changes")


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame([(1, "Person", "old", 1900, None, None, None), (9, "Movie", None, None, "t", 2000, None)],
                                 "node_id long, label string, name string, born long, title string, released long, tagline string")


def test_copies_received_at_once_are_chosen_by_their_other_columns(spark, base):
    first = [change(5, 2, 3, name="b", tx_id=7), change(5, 4, 3, name="z", tx_id=6), change(5, 1, 9, name="zz", tx_id=9)]
    second = [change(5, 1, 3, name="c", tx_id=7), change(5, 2, 3, name="b", tx_id=7)]
    for batches in ([first, second], [second, first], [first + second]):
        log = log_of(spark, *batches)
        (row,) = log.collect()
        assert (row["tx_id"], row["committed_at"].hour, row["props"]["name"], row["deliveries"]) == (7, 2, "b", 5)
        nodes = {r["node_id"]: r["name"] for r in changes.current_nodes(log, base).collect()}
        assert nodes == {1: "b", 9: None}


def test_history_has_no_gap_and_no_overlap(spark, base):
    rows = [change(1, 5, 6, name="b"), change(2, 8, 8, "delete"), change(3, 10, 11, "create", name="c"), change(4, 10, 10, name="d"),
            change(5, 3, 20, name="a"), change(6, 1, 1, "delete", node_id=None), change(7, 2, 2, "create", node_id=3, name="new")]
    log = log_of(spark, rows[:3], rows[3:])
    got = sorted(((r["node_id"], r["valid_from"] and r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["name"]) for r in changes.node_history(log, base).collect()), key=str)
    assert got == sorted([(1, None, 3, "old"), (1, 3, 5, "a"), (1, 5, 8, "b"), (1, 10, None, "d"), (3, 2, None, "new"), (9, None, None, None)], key=str)


def test_warehouses_that_share_a_namespace_keep_their_own_rows(spark):
    one, two = (Warehouse(spark, fresh_path(spark, "shared")) for _ in range(2))
    one.replace_table("same", "t", spark.range(3))
    two.replace_table("same", "t", spark.range(9))
    assert one.table("same", "t").count() == 3
    assert Warehouse(spark, one.root).table("same", "t").count() == 3


def test_sample_does_not_depend_on_the_splits(spark):
    rows = spark.range(20_000)
    one, many = (approx.bernoulli_sample(rows.repartition(n), 0.05, 42, "id") for n in (1, 7))
    assert bag(spark_rows(one)) == bag(spark_rows(many)) and 850 < one.count() < 1150


def test_merging_again_into_the_result_changes_nothing(spark):
    nodes = spark.createDataFrame([(1, "a", 1900), (2, "b", None)], "_id long, name string, born long")
    batch = spark.createDataFrame([("a", 1901), ("c", 1950)], "name string, born long")
    once = mutate.upsert_nodes(mutate.Graph({"P": nodes}, {}), "P", batch, ["name"], existed_flag=True)
    twice = mutate.upsert_nodes(once, "P", batch, ["name"], existed_flag=True).node("P")
    assert bag(spark_rows(twice.select("name", "born"))) == bag(spark_rows(once.node("P").select("name", "born")))
