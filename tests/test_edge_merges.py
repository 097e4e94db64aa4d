"""Merging edge rows whose keys many nodes share. All names and rows below are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from graphbridge import copy_jobs, jobs
from graphbridge.model import DST, ID, SRC, Graph
from graphbridge.operators import mutate
from graphbridge.plans import graph_io
from graphbridge.session import fresh_path
from graphbridge.sources.movies import ACTED, DIRECTS, MOVIE, PERSON
from graphbridge.sources.warehouse import Warehouse

T0, T1 = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2))


def shuffled_after_pairing(edges) -> bool:
    """Whether the plan moves new node pairs between tasks once it has formed them."""
    lines = edges.where("not existed")._jdf.queryExecution().executedPlan().toString().splitlines()
    pairing = next((n for n, line in enumerate(lines) if "array_contains" in line), len(lines))
    return any("Exchange" in line for line in lines[:pairing])


def test_rows_merge_by_key_as_they_do_by_node_pair(spark):
    persons = spark.createDataFrame([(1, "Ann"), (2, "Ann"), (3, "Bob"), (4, None)], "_id bigint, name string")
    movies = spark.createDataFrame([(10, "Echo"), (11, "Echo"), (12, "Quill"), (13, None)], "_id bigint, title string")
    acted = spark.createDataFrame(
        [(100, 1, 10, ["x"]), (101, 1, 10, ["y"]), (102, 3, 12, ["z"]), (103, 4, 13, None), (104, 9, 10, ["lost end"])],
        "_id bigint, _src bigint, _dst bigint, roles array<string>")
    g = Graph({PERSON: persons, MOVIE: movies}, {ACTED: acted})
    rows = spark.createDataFrame(
        [("Ann", "Echo", ["old"], T0), ("Ann", "Echo", None, T1), ("Bob", "Echo", ["b"], T0), ("Bob", "Echo", ["b"], T0), (None, "Echo", ["n"], T1),
         ("Zed", "Quill", ["u"], T1)], "person string, movie string, roles array<string>, loaded_at timestamp")
    resolved, _ = mutate.resolve_endpoints(g, rows, PERSON, "person:name", MOVIE, "movie:title")
    for update in (True, False):
        options = {"order_by": ["loaded_at"], "properties": ["roles"], "update_existing": update, "existed_flag": True}
        merged = mutate.merge_edge_rows(g, ACTED, rows, "person:name", "movie:title", **options).edges[ACTED]
        by_pair = mutate.upsert_edges(g, ACTED, resolved, **options).edges[ACTED]
        assert merged.columns == by_pair.columns
        assert sorted(map(repr, merged.drop(ID).collect())) == sorted(map(repr, by_pair.drop(ID).collect()))
        assert merged.select(ID).distinct().count() == merged.count() == 10
        assert not shuffled_after_pairing(merged)


@pytest.mark.parametrize("job, kind", [
    (jobs.upsert_acted_in_edges, ACTED), (jobs.upsert_directed_edges, DIRECTS), (copy_jobs.stream_acted_in_loads, ACTED)])
def test_jobs_form_new_pairs_last(spark, sf_small, monkeypatch, job, kind):
    saved = []
    save = graph_io.save_graph
    monkeypatch.setattr(graph_io, "save_graph", lambda g, *args, **named: saved.append(g) or save(g, *args, **named))
    job(spark, sf_small)
    assert not shuffled_after_pairing(saved[-1].edges[kind])


def test_numbers_of_new_edges_take_little_room(spark):
    edges = spark.range(1_000_000, 1_200_000, numPartitions=1).selectExpr(f"id AS {ID}", f"1L AS {SRC}", f"2L AS {DST}")
    wh = Warehouse(spark, fresh_path(spark, "t"))
    graph_io.save_graph(Graph({}, {DIRECTS: edges}), wh, "ns")
    files = wh.table_files("ns", "rel_DIRECTED__Person__Movie").collect()
    assert sum(f["row_count"] for f in files) == 200_000
    assert sum(f["file_size"] for f in files) < 200_000
