"""Merge, resolve, compare and count rules on small graphs built here.

All names and rows below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC, EdgeKind, EdgeTable, Graph, Mapping, NodeTable
from graphbridge.operators import counts, mutate, patterns
from graphbridge.functions.rows import numbered_top
from graphbridge.plans import graph_io, verify
from graphbridge.session import fresh_path
from graphbridge.sources.warehouse import Warehouse

ACTED = EdgeKind("ACTED_IN", "Person", "Movie")
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 2, 1, tzinfo=timezone.utc)


@pytest.fixture()
def g(spark):
    persons = spark.createDataFrame(
        [(1, "Ann", 1960), (2, "Bob", 1970), (3, "Cy", 1980), (4, "Ann", 1990), (5, None, 1950)],
        "_id bigint, name string, born bigint")
    movies = spark.createDataFrame([(10, "Alpha", 1999), (11, "Beta", 2003)], "_id bigint, title string, released bigint")
    acted = spark.createDataFrame(
        [(100, 1, 10, ["x"]), (101, 2, 10, ["b", "a", "a"]), (102, 2, 10, []), (103, 3, 11, None),
         (104, 1, 11, ["a", None])],
        "_id bigint, _src bigint, _dst bigint, roles array<string>")
    return Graph({"Person": persons, "Movie": movies}, {ACTED: acted})


MAPPING = Mapping(
    (NodeTable("person", "Person", ("name",), {"name": "name", "born": "born"}),
     NodeTable("movie", "Movie", ("title",), {"title": "title", "released": "released"})),
    (EdgeTable("acted_in", "ACTED_IN", "Person", ("person:name",), "Movie", ("movie:title",), ("roles",)),),
)


def test_export_keeps_namesakes_nulls_and_lists(spark, g):
    wh = Warehouse(spark, fresh_path(spark, "t"))
    report = {r["table_name"]: r["row_count"] for r in graph_io.export_graph(g, MAPPING, wh, "ns").collect()}
    assert report == {"person": 5, "movie": 2, "acted_in": 5}
    roles = sorted((r["person"], r["movie"], r["roles"]) for r in wh.table("ns", "acted_in").collect()
                   if r["person"] == "Bob")
    assert roles == [("Bob", "Alpha", []), ("Bob", "Alpha", ["b", "a", "a"])]
    again = graph_io.export_graph(g, MAPPING, wh, "ns")
    assert {r["table_name"]: r["row_count"] for r in again.collect()} == report
    assert [r["version"] for r in wh.history("ns", "person").orderBy("version").collect()] == [1, 2]


def test_upsert_updates_all_namesakes_and_null_replaces(spark, g):
    batch = spark.createDataFrame(
        [("Ann", None, "SE", T0), ("Ann", 1999, "NO", T0), ("Ann", 1, "DK", T1), ("Dee", 2000, None, T0)],
        "name string, born bigint, country string, loaded_at timestamp")
    out = mutate.upsert_nodes(g, "Person", batch, ["name"], order_by=["loaded_at"], existed_flag=True)
    rows = sorted((r["name"] or "", r["born"], r["country"], r["existed"]) for r in out.node("Person").collect())
    assert rows == [("", 1950, None, True), ("Ann", 1, "DK", True), ("Ann", 1, "DK", True),
                    ("Bob", 1970, None, True), ("Cy", 1980, None, True), ("Dee", 2000, None, False)]
    twice = mutate.upsert_nodes(out, "Person", batch, ["name"], order_by=["loaded_at"])
    assert twice.node("Person").count() == 6


def test_upsert_batch_without_a_column_keeps_it(spark, g):
    batch = spark.createDataFrame([("Bob", "US")], "name string, country string")
    out = mutate.upsert_nodes(g, "Person", batch, ["name"]).node("Person")
    bob = out.where("name = 'Bob'").first()
    assert (bob["born"], bob["country"]) == (1970, "US")
    assert out.where("country IS NULL").count() == 4


def test_same_batch_gives_same_node_under_any_partitioning(spark, g):
    batch = spark.createDataFrame([("Eve", 1, T0), ("Eve", 2, T0), ("Eve", 3, T0)], "name string, born bigint, loaded_at timestamp")
    for parts in (1, 3, 7):
        out = mutate.upsert_nodes(g, "Person", batch.repartition(parts), ["name"], order_by=["loaded_at"])
        assert [r["born"] for r in out.node("Person").where("name = 'Eve'").collect()] == [3]


def test_resolve_rejects_each_unmatched_row_once(spark, g):
    rows = spark.createDataFrame(
        [("Ann", "Alpha"), ("Zed", "Alpha"), ("Bob", "Gamma"), ("Zed", "Gamma"), (None, "Alpha"), ("Ann ", "Alpha")],
        "person string, movie string")
    resolved, rejected = mutate.resolve_endpoints(g, rows, "Person", "person:name", "Movie", "movie:title")
    assert sorted((r[SRC], r[DST]) for r in resolved.collect()) == [(1, 10), (4, 10)]
    assert sorted((r["person"] or "", r["movie"], r["reason"]) for r in rejected.collect()) == [
        ("", "Alpha", "source"), ("Ann ", "Alpha", "source"), ("Bob", "Gamma", "target"),
        ("Zed", "Alpha", "source"), ("Zed", "Gamma", "both")]


def test_upsert_edges_collapses_parallel_edges_and_creates_no_node(spark, g):
    rows = spark.createDataFrame([("Bob", "Alpha", ["z"], T1), ("Cy", "Alpha", ["n"], T0)],
                                 "person string, movie string, roles array<string>, loaded_at timestamp")
    resolved, _ = mutate.resolve_endpoints(g, rows, "Person", "person:name", "Movie", "movie:title")
    out = mutate.upsert_edges(g, ACTED, resolved, order_by=["loaded_at"], properties=["roles"])
    edges = sorted((r[SRC], r[DST], tuple(r["roles"] or ())) for r in out.edges[ACTED].collect())
    assert edges.count((2, 10, ("z",))) == 2 and (3, 10, ("n",)) in edges and len(edges) == 6
    assert out.node("Person").count() == 5


def test_merging_into_the_stored_result_changes_nothing(spark, g):
    wh = Warehouse(spark, fresh_path(spark, "t"))
    people = spark.createDataFrame([("Ann", 1961, T0), ("Dee", 2000, T1)], "name string, born bigint, loaded_at timestamp")
    credits = spark.createDataFrame([("Cy", "Alpha", ["n"]), ("Dee", "Beta", None)], "person string, movie string, roles array<string>")
    rows = []
    for _ in range(2):
        g = mutate.upsert_nodes(g, "Person", people, ["name"], order_by=["loaded_at"], existed_flag=True)
        g = graph_io.save_graph(g, wh, "ns")
        resolved, _ = mutate.resolve_endpoints(g, credits, "Person", "person:name", "Movie", "movie:title")
        g = mutate.upsert_edges(g, ACTED, resolved, properties=["roles"], existed_flag=True)
        g = graph_io.save_graph(g, wh, "ns")
        rows.append([sorted(map(repr, t.drop("existed").collect())) for t in (g.node("Person"), g.edges[ACTED])])
    assert rows[0] == rows[1]
    nodes = [r[ID] for label in ("Person", "Movie") for r in g.node(label).collect()]
    edges = [r[ID] for r in g.edges[ACTED].collect()]
    assert None not in edges and len(set(edges)) == len(edges) == 7
    assert len(set(nodes)) == len(nodes) == 8


def test_import_stores_every_rejected_row_with_its_reason(spark):
    wh = Warehouse(spark, fresh_path(spark, "t"))
    frames = {
        "person": spark.createDataFrame([("Ann", 1960), (None, 1970), (None, None)], "name string, born bigint"),
        "movie": spark.createDataFrame([("Alpha", 1999), (None, 2000)], "title string, released bigint"),
        "acted_in": spark.createDataFrame([("Ann", "Alpha", ["x"]), ("Zed", "Alpha", [])], "person string, movie string, roles array<string>"),
    }
    report = graph_io.import_graph(frames, MAPPING, wh, "ns", order_by=(), quarantine_namespace="bad")
    assert {r["element"]: r["rejected"] for r in report.collect()} == {"Person": 2, "Movie": 1, "ACTED_IN": 1}
    stored = {t: [r["reason"] for r in wh.table("bad", f"rejected_{t}").collect()] for t in frames}
    assert stored == {"person": ["key", "key"], "movie": ["key"], "acted_in": ["source"]}


def test_copy_of_a_clean_graph_equals_it_and_damage_is_named(spark, g):
    clean = mutate.detach_delete(g, "Person", where=F.col("name").isNull() | (F.col(ID) == 4))
    clean = clean.with_edges(ACTED, clean.edges[ACTED].where(f"{ID} <> 102"))
    report, copy = graph_io.round_trip(clean, MAPPING, Warehouse(spark, fresh_path(spark, "t")), "ns", "copy")
    assert {(r["name"], r["left_n"], r["matches"]) for r in report.collect()} == {("person", 3, True), ("movie", 2, True), ("acted_in", 4, True)}
    renamed = MAPPING.relabel("RT", "_RT")
    pairs = zip(graph_io.export_frames(clean, MAPPING).values(), graph_io.export_frames(copy, renamed).values())
    assert [verify.diff_rows(a, b, a.columns).count() for a, b in pairs] == [0, 0, 0]
    people = copy.node("PersonRT")
    assert verify.compare_nodes(clean.node("Person"), people, "Person", "name", ["born"]).count() == 0
    damaged = people.withColumn("born", F.when(F.col("name") != "Bob", F.col("born")).otherwise(1))
    found = verify.compare_nodes(clean.node("Person"), damaged, "Person", "name", ["born"]).collect()
    assert [tuple(r) for r in found] == [("Person", 2, "Bob", "born", "1970", "1", True)]


def test_list_comparison_is_exact(spark):
    left = spark.createDataFrame([("a", ["b", "a", "a"]), ("b", []), ("c", None), ("d", ["a", None])], "k string, r array<string>")
    right = spark.createDataFrame([("a", ["a", "a", "b"]), ("b", None), ("c", None), ("d", ["a", None])], "k string, r array<string>")
    diffs = verify.compare_property(left, right, ["k"], "r", "l", "rr").collect()
    assert sorted(r["k"] for r in diffs) == ["a", "b"]


def test_top_k_breaks_ties_with_remaining_columns(spark):
    rows = spark.createDataFrame([("b", "m", ["z"]), ("a", "m", ["y"]), ("a", "m", None), (None, "n", [])],
                                 "person string, movie string, roles array<string>")
    top = numbered_top(rows, [F.col(c).asc_nulls_first() for c in ("movie", "person", "roles")], 2).orderBy("position")
    assert [(r["person"], r["roles"]) for r in top.collect()] == [("a", None), ("a", ["y"])]


def test_counts_keep_empty_inputs(spark, g):
    empty = g.with_edges(ACTED, g.edges[ACTED].limit(0))
    rows = {r["name"]: (r["n"], r["is_empty"]) for r in counts.graph_counts(empty, ["Person"], [("ACTED_IN", "Person", "Movie")]).collect()}
    assert rows == {"Person": (5, False), "ACTED_IN": (0, True)}


def test_reconcile_flags_missing_names(spark):
    left = spark.createDataFrame([("a", 1), ("b", 0)], "name string, n bigint")
    right = spark.createDataFrame([("a", 1), ("c", 2)], "name string, n bigint")
    got = {r["name"]: (r["left_n"], r["right_n"], r["matches"]) for r in verify.reconcile_counts(left, right).collect()}
    assert got == {"a": (1, 1, True), "b": (0, None, False), "c": (None, 2, False)}


def test_detach_delete_removes_edges_of_deleted_nodes(spark, g):
    out = mutate.detach_delete(g, "Person", where=F.col("born") < 1975)
    assert sorted(r[ID] for r in out.node("Person").collect()) == [3, 4]
    assert sorted(r[ID] for r in out.edges[ACTED].collect()) == [103]
    wiped = mutate.detach_delete(g)
    assert wiped.node("Person").count() == 0 and wiped.edges[ACTED].count() == 0


def test_lookup_with_null_parameter_matches_nothing(spark, g):
    assert patterns.lookup_edge(g, "Person", "ACTED_IN", "Movie", {"name": None}, {"title": "Alpha"}).count() == 0
    assert patterns.lookup_edge(g, "Person", "ACTED_IN", "Movie", {"name": "Ann"}, {"title": "Alpha"}).count() == 1


def test_replace_table_from_its_own_rows(spark):
    wh = Warehouse(spark, fresh_path(spark, "t"))
    wh.replace_table("ns", "t", spark.range(10).withColumnRenamed("id", "v"))
    out = wh.replace_table("ns", "t", wh.table("ns", "t").where("v >= 7").selectExpr("v * 2 AS w"))
    assert sorted(r["w"] for r in out.collect()) == [14, 16, 18]
    assert [r["table_name"] for r in wh.list_tables("ns").collect()] == ["t"]
    fresh = Warehouse(spark, wh.root)
    assert [r["row_count"] for r in fresh.history("ns", "t").orderBy("version").collect()] == [10, 3]
