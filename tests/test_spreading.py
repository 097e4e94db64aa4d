"""How joins and aggregates move rows: few shuffles, and tasks that stay small however large the result."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC, EdgeKind, Graph
from graphbridge.operators import mutate, patterns
from graphbridge.plans import verify


def _plan(df) -> tuple[str, str]:
    return df._jdf.queryExecution().sparkPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_compared_without_a_join(spark):
    columns = "name string, roles array<string>"
    left = spark.createDataFrame([("a", ["x"]), ("a", ["x"]), ("b", None), (None, []), ("c", ["x", None])], columns)
    right = spark.createDataFrame([("a", ["x"]), ("b", None), (None, None), ("c", ["x", None])], columns)
    found = verify.diff_rows(left, right, ["name", "roles"])
    assert Counter((r[0], None if r[1] is None else tuple(r[1]), r[2], r[3]) for r in found.collect()) == Counter(
        [("a", ("x",), 2, 1), (None, (), 1, 0), (None, None, 0, 1)])
    assert "Join" not in _plan(found)[0]


def _people_and_films(spark) -> tuple[Graph, EdgeKind]:
    persons = spark.createDataFrame([(1, "ann"), (2, "ann"), (3, "bob"), (4, None)], f"{ID} bigint, name string")
    films = spark.createDataFrame([(11, "x"), (12, "y"), (13, "y")], f"{ID} bigint, title string")
    return Graph({"P": persons, "F": films}), EdgeKind("IN", "P", "F")


def test_rejected_rows_are_those_without_both_ends(spark):
    g, _ = _people_and_films(spark)
    rows = [("ann", "x", 1), ("ann", "x", 1), ("bob", "z", 2), ("bob", "z", 2), ("eve", "y", 3), ("eve", "z", 4), (None, "x", 5), (None, None, 6), ("bob", None, 7)]
    rows = spark.createDataFrame(rows, "person string, film string, n int")
    ends = ("P", "person:name", "F", "film:title")
    found = Counter(map(tuple, mutate.unmatched_rows(g, rows, *ends).collect()))
    assert found == Counter(map(tuple, mutate.resolve_endpoints(g, rows, *ends)[1].collect()))
    assert found[("bob", "z", 2, "target")] == 2 and found[(None, "x", 5, "source")] == 1 and sum(found.values()) == 7


def test_resolved_rows_are_merged_where_the_last_join_left_them(spark):
    g, kind = _people_and_films(spark)
    rows = spark.createDataFrame([("ann", "y", 1, "old"), ("ann", "y", 2, "new"), ("bob", "x", 1, None)], "person string, film string, at int, role string")
    resolved, _ = mutate.resolve_endpoints(g, rows, "P", "person:name", "F", "film:title")
    plain = mutate.upsert_edges(g, kind, resolved, ["at"], ["role"]).edges[kind]
    near = mutate.upsert_edges(g, kind, resolved, ["at"], ["role"], target_keys=["film"]).edges[kind]
    want = {(p, f, "new") for p in (1, 2) for f in (12, 13)} | {(3, 11, None)}
    shape = [F.col(SRC), F.col(DST), F.col("role")]
    assert {tuple(r) for r in plain.select(*shape).collect()} == {tuple(r) for r in near.select(*shape).collect()} == want
    assert _plan(near)[1].count("Exchange") < _plan(plain)[1].count("Exchange")


def test_a_source_with_many_edges_is_matched_without_sorting_them(spark):
    g, kind = _people_and_films(spark)
    edges = spark.createDataFrame([(1, 11)] * 50 + [(4, 12), (9, 13), (None, 13), (3, 99)], f"{SRC} bigint, {DST} bigint")
    g = g.with_edges(kind, edges)
    for how, want in (("inner", {("ann", "x"): 50, (None, "y"): 1}), ("left", {("ann", "x"): 50, (None, "y"): 3, ("bob", None): 1})):
        found = patterns.match_edges(g, "P", "IN", "F", how)
        assert Counter((r["s_name"], r["t_title"]) for r in found.collect()) == want
        by_source = [line for line in _plan(found)[0].splitlines() if "Join [" in line and SRC in line]
        assert len(by_source) == 1 and "ShuffledHashJoin" in by_source[0]


def test_rows_that_hold_their_ends_are_dealt_by_target_before_they_are_merged(spark):
    nodes = {label: spark.createDataFrame([(n, n) for n in names], f"{ID} string, name string") for label, names in {"P": "ab", "F": "xy"}.items()}
    rows = spark.createDataFrame([("a", "x", "old"), ("a", "x", "new"), ("b", "x", None), ("b", "y", "new"), ("c", "y", "new")], "person string, film string, role string")
    resolved, _ = mutate.resolve_endpoints(Graph(nodes, {}), rows, "P", "person:name", "F", "film:name", by_target=True)
    kind = EdgeKind("IN", "P", "F")
    merged = mutate.upsert_edges(Graph(nodes, {}), kind, resolved, properties=["role"], target_keys=["film"]).edges[kind]
    plan = _plan(merged)[1]
    # Read from the bottom up: the rows are dealt first, and both steps of the aggregate follow without another shuffle.
    assert plan.count("hashpartitioning") == 1 and plan.rindex("SortAggregate") < plan.index("hashpartitioning")
    assert {(r[SRC], r[DST], r["role"]) for r in merged.collect()} == {("a", "x", "old"), ("b", "x", None), ("b", "y", "new")}
