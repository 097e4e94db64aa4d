"""PageRank against numpy power iteration, on graphs built here."""

from __future__ import annotations

import numpy as np
import pytest

from graphbridge.model import DST, ID, SRC
from graphbridge.operators import algorithms


def _expected(ids: list[int], links: list[tuple[int, int]]) -> dict[int, float]:
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    src, dst = (np.array([place[link[end]] for link in links]) for end in (0, 1))
    out = np.bincount(src, minlength=n)
    score = np.full(n, 1 / n)
    for _ in range(500):
        score = 0.15 / n + 0.85 * (np.bincount(dst, score[src] / out[src], n) + score[out == 0].sum() / n)
    return dict(zip(ids, score))


def _check(got, want: dict[int, float]) -> None:
    found = {r[ID]: r["score"] for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[v] - score) <= 1e-3 * score for v, score in want.items())


def test_directed_graph_with_nodes_that_link_nowhere(spark):
    rng = np.random.default_rng(5)
    ids = list(range(10, 210))
    links = [(int(a), int(b)) for a, b in zip(rng.integers(10, 160, 900), rng.integers(10, 200, 900))]
    links += links[:50] + [(12, 12)]  # parallel links and one to itself
    nodes = spark.createDataFrame([(v,) for v in ids], f"{ID} bigint")
    _check(algorithms.pagerank(nodes, spark.createDataFrame(links, f"{SRC} bigint, {DST} bigint")), _expected(ids, links))


def test_one_side_of_a_bipartite_graph_is_passed_through(spark):
    """Few rounds do, since each does the work of two; one node is the end of a third of the links."""
    rng = np.random.default_rng(6)
    persons, movies = list(range(400)), list(range(1000, 1080))
    pairs = [(0 if rng.random() < 0.3 else int(p), int(m)) for p, m in zip(rng.integers(0, 390, 2000), rng.integers(1000, 1078, 2000))]
    links = pairs + [(m, p) for p, m in pairs]
    nodes = spark.createDataFrame([(v, v < 1000) for v in persons + movies], f"{ID} bigint, person boolean")
    frame = spark.createDataFrame(links, f"{SRC} bigint, {DST} bigint")
    _check(algorithms.pagerank(nodes, frame, max_rounds=12, between="person"), _expected(persons + movies, links))
    with pytest.raises(ValueError, match="lie between"):
        algorithms.pagerank(nodes, spark.createDataFrame([(1, 2)], f"{SRC} bigint, {DST} bigint"), between="person")


def test_graph_without_links(spark):
    nodes = spark.createDataFrame([(v,) for v in range(4)], f"{ID} bigint")
    _check(algorithms.pagerank(nodes, spark.createDataFrame([], f"{SRC} bigint, {DST} bigint")), {v: 0.25 for v in range(4)})
