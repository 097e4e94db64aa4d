"""Steps that would shuffle relationships more often than they need, or apply a change feed again and again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC, EdgeKind, Graph
from graphbridge.operators import clean, mutate, patterns
from graphbridge.plans import verify
from graphbridge.session import fresh_path
from graphbridge.sources.warehouse import Warehouse
from graphbridge.streaming import changes

NODE_TYPES = "node_id bigint, label string, name string, born bigint, title string, released bigint, tagline string"
REL_TYPES = "rel_id bigint, person_id bigint, movie_id bigint, roles array<string>"


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _nodes(spark):
    rows = [(1, "Person", "ann", None, None, None, None), (2, "Person", None, None, None, None, None), (11, "Movie", None, None, "x", None, None)]
    return spark.createDataFrame(rows, NODE_TYPES)


def test_versions_are_compared_after_one_shuffle(spark):
    columns = "person string, movie string, roles array<string>"
    old = spark.createDataFrame([("a", "x", ["r"]), ("a", "x", ["r"]), ("b", None, None), (None, None, []), ("c", "y", ["r"])], columns)
    new = spark.createDataFrame([("a", "x", ["r"]), ("b", None, None), (None, None, None), ("d", "y", ["r"])], columns)
    want = {("a", "x"): "changed", ("b", None): "unchanged", (None, None): "changed", ("c", "y"): "removed", ("d", "y"): "added"}
    for together in (None, "movie"):
        found = verify.compare_keys(old, new, ["person", "movie"], together)
        assert _exchanges(found) == 1
        assert {(r["person"], r["movie"]): r["change"] for r in found.collect()} == want


def test_relationships_without_both_ends_go_without_shuffling_the_others(spark):
    rels = spark.createDataFrame([(1, 1, 11, ["r"]), (2, 2, 11, None), (3, 3, 11, []), (4, 1, 12, []), (5, None, 11, []), (6, 11, 1, []), (7, 1, None, [])], REL_TYPES)
    found = changes.present_rels(_nodes(spark), rels)
    assert {r["rel_id"] for r in found.collect()} == {1, 2}
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def _change(number: int, minute: int, op: str, **fields) -> dict:
    at = dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
    kind, label = ("relationship", "ACTED_IN") if "rel_id" in fields else ("node", "Person")
    return {"change_id": number, "tx_id": number, "committed_at": at, "received_at": at, "op": op, "kind": kind, "label": label, **fields}


def test_export_follows_the_feed_over_several_refreshes(spark):
    wh = Warehouse(spark, fresh_path(spark, "refreshes"))
    inbox, nodes = fresh_path(spark, "inbox"), _nodes(spark)
    rels = spark.createDataFrame([(1, 1, 11, ["r"]), (2, 2, 11, None), (3, 9, 11, ["late"]), (4, 1, 11, ["gone"])], REL_TYPES)
    steps = [
        ([], {(1, "ann", "x"), (2, None, "x"), (4, "ann", "x")}),
        ([_change(1, 1, "delete", rel_id=4), _change(2, 1, "create", node_id=9, props={"name": "new"})], {(1, "ann", "x"), (2, None, "x"), (3, "new", "x")}),
        ([_change(3, 2, "delete", node_id=1)], {(2, None, "x"), (3, "new", "x")}),
        ([_change(4, 3, "create", node_id=1, props={"name": "eve"})], {(1, "eve", "x"), (2, None, "x"), (3, "new", "x")}),
    ]
    for news, want in steps:
        spark.createDataFrame([{**dict.fromkeys(changes.FEED_SCHEMA.names), **c} for c in news], changes.FEED_SCHEMA).write.mode("append").parquet(inbox)
        changes.sync_change_log(changes.read_stream(spark, inbox, changes.FEED_SCHEMA), wh, "changes", f"{wh.root}/_stream")
        for _ in range(2):
            got = changes.refresh_export(wh, "changes", nodes, rels)
            assert sorted(map(str, (tuple(r)[:3] for r in got.collect()))) == sorted(map(str, want))


def test_only_rows_whose_names_changed_are_exported_again(spark):
    """Names are made up. Person 1 comes twice, and a change that keeps its name leaves it once."""
    wh, inbox = Warehouse(spark, fresh_path(spark, "renames")), fresh_path(spark, "inbox")
    people = [(n, "Person", name, None, None, None, None) for n, name in ((1, "ann"), (1, "ann"), (2, "bob"), (3, "cy"), (4, None))]
    nodes = spark.createDataFrame([*people, (11, "Movie", None, None, "x", None, None)], NODE_TYPES)
    rels = spark.createDataFrame([(n, n, 11, None) for n in (1, 2, 3, 4)], REL_TYPES)
    steps = [
        ([_change(1, 1, "update", node_id=2, props={"name": "bob", "born": 1970}), _change(2, 1, "update", node_id=3, props={"name": "di"})],
         {3}, ["ann", "ann", "bob", "di", None]),
        ([_change(3, 2, "update", node_id=1, props={"name": "ann"}), _change(4, 2, "update", node_id=3, props={"name": "di", "born": 1980}),
          _change(5, 2, "update", node_id=4, props={"born": 1990})], {1}, ["ann", "bob", "di", None]),
    ]
    for epoch, (news, written, want) in enumerate(steps):
        spark.createDataFrame([{**dict.fromkeys(changes.FEED_SCHEMA.names), **c} for c in news], changes.FEED_SCHEMA).write.mode("append").parquet(inbox)
        changes.sync_change_log(changes.read_stream(spark, inbox, changes.FEED_SCHEMA), wh, "changes", f"{wh.root}/_stream")
        got = changes.refresh_export(wh, "changes", nodes, rels)
        assert sorted((r["person"] for r in got.collect()), key=str) == sorted(want, key=str)
        assert {r["rel_id"] for r in spark.read.parquet(f"{wh.root}/changes/acted_in_export/epoch={epoch}").collect()} == written


def test_rows_that_name_nodes_by_their_ids_are_merged_after_one_shuffle(spark):
    named = {"P": ["ann", "bob"], "F": ["x", "y"]}
    g = Graph({label: spark.createDataFrame([(n, n) for n in names], f"{ID} string, name string") for label, names in named.items()})
    rows = [("ann", "x", "a"), ("ann", "x", "b"), ("bob", "y", None), ("eve", "x", "c"), ("ann", "z", "d"), (None, "x", "e")]
    rows = spark.createDataFrame(rows, "person string, film string, role string")
    resolved, rejected = mutate.resolve_endpoints(g, rows, "P", "person:name", "F", "film:name")
    assert {(r["role"], r["reason"]) for r in rejected.collect()} == {("c", "source"), ("d", "target"), ("e", "source")}
    merged = mutate.upsert_edges(g, EdgeKind("IN", "P", "F"), resolved, properties=["role"], target_keys=["film"]).edges[EdgeKind("IN", "P", "F")]
    assert {tuple(r) for r in merged.select(SRC, DST, F.col("role")).collect()} == {("ann", "x", "b"), ("bob", "y", None)}
    assert merged._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    # Ids of the same type that aren't the keys are still looked up.
    other = g.with_nodes("P", spark.createDataFrame([("1", "ann"), ("2", "ann")], f"{ID} string, name string"))
    resolved, _ = mutate.resolve_endpoints(other, rows, "P", "person:name", "F", "film:name")
    assert sorted(r[SRC] for r in resolved.collect()) == ["1", "1", "2", "2"]


def test_a_cleaned_graph_is_read_from_what_was_found_once(spark):
    """Repeated ids, null names and ends that no node has are cleaned as any others; names are made up."""
    persons = spark.createDataFrame([(1, "ann"), (2, "ann"), (3, None), (4, "bob"), (4, "bob")], f"{ID} bigint, name string")
    films = spark.createDataFrame([(11, "x"), (12, "x")], f"{ID} bigint, name string")
    rows = [(21, 1, 11, "a"), (22, 2, 12, "b"), (23, 3, 11, "c"), (24, 9, 11, "d"), (25, None, 11, "e"), (26, 4, 12, "f"), (27, 1, 11, None), (21, 2, 11, "z")]
    kind = EdgeKind("IN", "P", "F")
    g = Graph({"P": persons, "F": films}, {kind: spark.createDataFrame(rows, f"{ID} bigint, {SRC} bigint, {DST} bigint, role string")})
    cleaned, removed = clean.merge_shared_keys(g, {"P": "name", "F": "name"})
    assert {tuple(r) for r in cleaned.edges[kind].select(ID, SRC, DST, "role").collect()} == {(21, 1, 11, "z"), (26, 4, 11, "f")}
    assert sorted(r[ID] for r in cleaned.node("P").collect()) == [1, 4, 4]
    gone = [("F", 12, "shared key", 11), ("P", 2, "shared key", 1), ("P", 3, "null key", None), ("IN", 22, "parallel", 21), ("IN", 27, "parallel", 21)]
    gone += [("IN", n, "endpoint removed", None) for n in (23, 24, 25)]
    assert sorted(map(str, removed.select("element", "id", "reason", "kept_id").collect())) == sorted(str(Row(element=e, id=i, reason=r, kept_id=k)) for e, i, r, k in gone)
    # No node is looked up again: one shuffle finds the relationships that stay, none the nodes.
    assert _exchanges(cleaned.edges[kind]) == 1 and _exchanges(cleaned.node("P")) == 0


def test_ends_of_keyed_relationships_are_taken_from_their_ids(spark):
    nodes = {label: spark.createDataFrame([(n, n) for n in names], f"{ID} string, name string") for label, names in {"P": "ab", "F": "xy"}.items()}
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", "y"), (None, "x"), ("a", None), ("a", "z")], f"{SRC} string, {DST} string")
    g = Graph(nodes, {EdgeKind("IN", "P", "F"): rows})
    plain, near = (patterns.match_edges(g, "P", "IN", "F", "left", only=only) for only in (None, ("name", "name")))
    ends = [sorted(map(str, m.select("s_name", "t_name").collect())) for m in (plain, near)]
    assert ends[0] == ends[1] and len(ends[0]) == 7
    assert "hashpartitioning" not in near._jdf.queryExecution().executedPlan().toString()
    # A node whose name isn't its id is still looked up.
    renamed = g.with_nodes("P", spark.createDataFrame([("a", "ann")], f"{ID} string, name string"))
    assert {r["s_name"] for r in patterns.match_edges(renamed, "P", "IN", "F", "left", only=("name", "name")).collect()} == {"ann", None}
