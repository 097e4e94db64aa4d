"""Exports read elsewhere, published versions, refreshed copies, and proofs that a copy is equal.

All names and rows built below are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from graphbridge import copy_jobs, jobs
from graphbridge.model import DST, ID, SRC, Graph
from graphbridge.operators import clean, mutate
from graphbridge.plans import graph_io, inspect, verify
from graphbridge.session import fresh_path
from graphbridge.sources.movies import ACTED, DIRECTS, MOVIE, MOVIE_MAPPING, PERSON
from graphbridge.sources.readers import SchemaMismatch, read_source
from graphbridge.sources.warehouse import Warehouse
from tests.rows import bag, spark_rows


@pytest.fixture()
def g(spark):
    persons = [(1, "Ann", 1960), (2, "Bob", 1970), (3, "ann ", 1980), (4, "Ann", 1990), (5, None, 1950)]
    movies = [(10, "Alpha", 1999, None), (11, "Beta", -1, "b"), (12, "Beta", 2003, None), (13, "None", None, None)]
    acted = [(100, 1, 10, ["x"]), (101, 2, 10, [None, "a"]), (102, 4, 10, []), (103, 3, 12, None), (104, 5, 11, ["y"]), (105, 3, 11, ["z"])]
    return Graph(
        {PERSON: spark.createDataFrame(persons, "_id long, name string, born long"),
         MOVIE: spark.createDataFrame(movies, "_id long, title string, released long, tagline string")},
        {ACTED: spark.createDataFrame(acted, "_id long, _src long, _dst long, roles array<string>"),
         DIRECTS: spark.createDataFrame([(200, 2, 10), (201, 2, 10)], "_id long, _src long, _dst long")})


ELSEWHERE = """
import sys
from graphbridge.copy_jobs import import_stored_export
from graphbridge.session import build_session
from graphbridge.sources.warehouse import Warehouse

spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[2]})
found = Warehouse(spark, sys.argv[1])
assert [r[0] for r in found.list_namespaces().collect()] == ["default", "graph_export"]
assert [r[0] for r in found.list_tables("graph_export").collect()] == ["acted_in", "directed", "movie", "person"]
assert found.sql(["USE graph_export", "SELECT count(*) FROM person WHERE name = 'Ann'"]).first()[0] == 2
for _ in range(2):
    report = import_stored_export(spark, sys.argv[1], Warehouse(spark, sys.argv[2]))
    assert {r["element"]: r["written"] for r in report.collect()} == {"PersonRT": 3, "MovieRT": 3, "ACTED_IN_RT": 3, "DIRECTED_RT": 1}
"""


def test_another_process_reads_and_imports_an_export(spark, g, tmp_path):
    wh = Warehouse(spark, fresh_path(spark, "export"))
    graph_io.export_graph(g, MOVIE_MAPPING, wh, "graph_export")
    Warehouse(spark, fresh_path(spark, "other")).replace_table("graph_export", "person", spark.range(1))  # must not show
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", ELSEWHERE, wh.root, str(tmp_path)], env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    rows = {(r["type"], r["person"], r["movie"]): (r["born"], r["roles"]) for r in copy_jobs.copied_relationships(Warehouse(spark, str(tmp_path))).collect()}
    # Of the two Anns and the two credits the greatest counts.
    assert rows[("ACTED_IN_RT", "Ann", "Alpha")] == (1990, ["x"]) and rows[("DIRECTED_RT", "Bob", "Alpha")] == (1970, None)
    described = {(r["table_name"], r["column_name"]): (r["type"], r["row_count"], r["null_count"]) for r in inspect.describe_tables(Warehouse(spark, wh.root)).collect()}
    assert described[("acted_in", "roles")] == ("array<string>", 6, 1) and described[("person", "name")] == ("string", 5, 1)


def test_readers_get_all_tables_of_an_export_or_none(spark, g, monkeypatch):
    wh = Warehouse(spark, fresh_path(spark, "publish"))
    lost = mutate.detach_delete(g, MOVIE)
    assert {(r["published"], r["visible_rows"]) for r in copy_jobs.publish_export(lost, wh).collect()} == {(False, None)}
    copy_jobs.publish_export(g, wh)
    assert {(r["table_name"], r["visible_rows"]) for r in copy_jobs.publish_export(lost, wh).collect()} == {("person", 5), ("movie", 4), ("acted_in", 6), ("directed", 2)}
    monkeypatch.setattr(Warehouse, "_put", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
    fewer = mutate.detach_delete(g, PERSON, F.col("name") == "Bob")
    with pytest.raises(OSError):
        copy_jobs.publish_export(fewer.with_edges(DIRECTS, g.edges[DIRECTS]), wh)
    monkeypatch.undo()
    again = Warehouse(spark, wh.root)
    assert again.table("graph_export", "person").count() == 5 and again.sql(["SELECT * FROM graph_export.acted_in"]).count() == 6
    assert [r["version"] for r in again.history("graph_export", "movie").collect()] == [1]


def test_two_writers_cannot_both_make_the_next_version(spark):
    one = Warehouse(spark, fresh_path(spark, "writers"))
    one.replace_table("n", "t", spark.range(1))
    two = Warehouse(spark, one.root)
    late = two.stage("n", "t", spark.range(2))
    before = two._current("n")
    one.replace_table("n", "t", spark.range(3))
    two._current = lambda _: before
    with pytest.raises(Exception, match="exist"):
        two.commit("n", [late])
    assert Warehouse(spark, one.root).table("n", "t").count() == 3 and one.table("n", "t", 1).count() == 1


def test_a_refreshed_copy_equals_a_new_import(spark, g):
    wh, copy = Warehouse(spark, fresh_path(spark, "export")), Warehouse(spark, fresh_path(spark, "copy"))
    frames = graph_io.export_frames(g, MOVIE_MAPPING)
    graph_io.import_graph(frames, copy_jobs.RT_MAPPING, copy, "graph_copy", order_by=())
    changed = mutate.detach_delete(g, PERSON, F.col("name") == "Bob")
    changed = changed.with_nodes(MOVIE, changed.node(MOVIE).withColumn("released", F.when(F.col("title") == "Alpha", 2000).otherwise(F.col("released"))))
    graph_io.export_graph(changed, MOVIE_MAPPING, wh, "graph_export")
    new = graph_io.import_frames(wh, "graph_export", MOVIE_MAPPING)
    got = {r["element"]: tuple(r)[1:] for r in copy_jobs.refresh_copy(new, copy).collect()}
    assert got == {"PersonRT": (0, 1, 0, 2), "MovieRT": (0, 0, 1, 2), "ACTED_IN_RT": (0, 1, 0, 2), "DIRECTED_RT": (0, 1, 0, 0)}
    assert all(tuple(r)[1:4] == (0, 0, 0) for r in copy_jobs.refresh_copy(new, copy).collect())
    empty = Warehouse(spark, fresh_path(spark, "empty"))
    graph_io.import_graph(new, copy_jobs.RT_MAPPING, empty, "graph_copy", order_by=())
    assert bag(spark_rows(copy_jobs.copied_relationships(copy))) == bag(spark_rows(copy_jobs.copied_relationships(empty)))


def test_versions_differ_by_key_with_the_number_of_rows(spark):
    old = spark.createDataFrame([("a", ["x"]), ("a", ["x"]), ("b", None), (None, []), ("c", [None]), ("d", ["1", "2"])], "k string, v array<string>")
    new = spark.createDataFrame([("a", ["x"]), ("b", None), (None, None), ("e", []), ("c", [None]), ("d", ["2", "1"])], "k string, v array<string>")
    got = {r["k"]: r["change"] for r in verify.compare_keys(old, new, ["k"]).collect()}
    assert got == {"a": "changed", "b": "unchanged", None: "changed", "c": "unchanged", "d": "changed", "e": "added"}


def test_cleaning_names_everything_it_removes(spark, g):
    cleaned, removed = clean.merge_shared_keys(g, {PERSON: "name", MOVIE: "title"})
    assert {(r["element"], r["id"], r["reason"], r["kept_id"]) for r in removed.collect()} == {
        (PERSON, 5, "null key", None), (PERSON, 4, "shared key", 1), (MOVIE, 12, "shared key", 11), ("ACTED_IN", 104, "endpoint removed", None),
        ("ACTED_IN", 102, "parallel", 100), ("ACTED_IN", 105, "parallel", 103), ("DIRECTED", 201, "parallel", 200)}
    assert {(r[ID], r[SRC], r[DST]) for r in cleaned.edges[ACTED].collect()} == {(100, 1, 10), (101, 2, 10), (103, 3, 11)}


def test_one_damaged_value_is_one_difference(spark, g):
    wh = Warehouse(spark, fresh_path(spark, "proof"))
    cleaned, _ = clean.merge_shared_keys(g, {PERSON: "name", MOVIE: "title"})
    _, copy = graph_io.round_trip(cleaned, MOVIE_MAPPING, wh, "graph_export", "graph_copy")
    assert all(r["matches"] and r["differing"] == 0 for r in copy_jobs.prove_copy(cleaned, copy).collect())
    kind = copy_jobs.RT_MAPPING.edges[0].kind
    damages = {
        "person": copy.with_nodes("PersonRT", copy.node("PersonRT").withColumn("born", F.when(F.col("name") != "Bob", F.col("born")))),
        "movie": copy.with_nodes("MovieRT", copy.node("MovieRT").withColumn("tagline", F.when(F.col("title") == "Alpha", "").otherwise(F.col("tagline")))),
        "acted_in": copy.with_edges(kind, copy.edges[kind].withColumn("roles", F.when(F.size("roles") == 2, F.reverse("roles")).otherwise(F.col("roles")))),
    }
    for element, damaged in damages.items():
        got = {r["element"]: (r["differing"], r["matches"]) for r in copy_jobs.prove_copy(cleaned, damaged).collect()}
        assert got == {e: (1, False) if e == element else (0, True) for e in got}


def test_one_decade_opens_its_own_files_only(spark, sf_small, monkeypatch):
    wh = Warehouse(spark, fresh_path(spark, "decades"))
    monkeypatch.setattr(jobs, "_wh", lambda *_: wh)
    counts = {(r["table_name"], r["decade"]): r["row_count"] for r in copy_jobs.export_partitioned_by_label(spark, sf_small).collect()}
    for table, decade in (("person", 1970), ("acted_in", 1990), ("movie", None)):
        stored = wh.table("graph_export", table)
        one = stored.where(F.col("decade").eqNullSafe(F.lit(decade)))
        opened = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
        assert one.count() == counts[table, decade] and all(f"decade={decade or '__HIVE_DEFAULT_PARTITION__'}/" in f for f in opened)
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "decade" in plan.split("PartitionFilters: [")[1].split("]")[0]


@pytest.mark.parametrize("format, options", [("json", {"compression": "gzip"}), ("parquet", {}), ("orc", {"compression": "none"})])
def test_documents_are_the_same_in_every_format(spark, g, monkeypatch, format, options):
    monkeypatch.setattr(copy_jobs, "movie_graph", lambda *_: g)
    docs = {r["movie_id"]: r for r in copy_jobs.export_movie_documents(spark, "", format, options).collect()}
    assert [tuple(a) for a in docs[10]["actors"]] == [(1, "Ann", ["x"]), (2, "Bob", [None, "a"]), (4, "Ann", [])]
    assert docs[13]["actors"] == docs[13]["directors"] == [] and len(docs) == 4
    assert [tuple(d) for d in docs[10]["directors"]] == [(2, "Bob"), (2, "Bob")] and docs[12]["actors"][0]["roles"] is None


def test_a_name_in_other_case_repairs_a_row_only_if_one_node_has_it(spark, g):
    rows = spark.createDataFrame([("BOB",), ("Ann",), ("ANN",), ("ann ",), (None,), ("Cy",)], "person string")
    got = {r["person"]: (r["p"], r["p_matches"]) for r in clean.match_by_name(rows, g.node(PERSON), "person", "name", "p").collect()}
    assert got == {"BOB": (2, 1), "Ann": (None, 2), "ANN": (None, 3), "ann ": (3, 1), None: (None, 0), "Cy": (None, 0)}


def test_wrong_columns_and_missing_ends_are_refused(spark, g, tmp_path, monkeypatch, sf_small):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    for declared, told in (("id string", "id has type bigint"), ("id long, name string", "name is missing")):
        with pytest.raises(SchemaMismatch, match=told):
            read_source(spark, "parquet", f"{tmp_path}/t.parquet", schema=spark.createDataFrame([], declared).schema, table="t")
    real = jobs.movie_table
    monkeypatch.setattr(jobs, "movie_table", lambda s, d, t: real(s, d, t).where("node_id <> 1") if t == "person_nodes" else real(s, d, t))
    with pytest.raises(ValueError, match="ACTED_IN names a node id"):
        jobs.load_graph(spark, sf_small)
