"""Jobs without reference SQL, checked against brute-force answers computed here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from graphbridge import jobs
from tests.rows import bag, duck


def _table(folder, name) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _roles(v):
    return None if v is None else [None if x is None else str(x) for x in list(v)]


def list_key(v):
    """Spark's order for string lists: a null list lowest, then element by element, a null element lowest."""
    if v is None:
        return (0,)
    return (1, tuple((0, "") if e is None else (1, e) for e in v))


def null_first(v):
    return (0, "") if v is None else (1, v)


def test_approx_distinct_keys_within_two_percent(spark, sf_medium):
    got = {r["table_name"]: (r["key_columns"], r["estimate"]) for r in jobs.approx_distinct_keys(spark, sf_medium).collect()}
    exact = dict(duck(sf_medium, """
        SELECT 'person_nodes', count(DISTINCT name) FROM person_nodes
        UNION ALL SELECT 'movie_nodes', count(DISTINCT title) FROM movie_nodes
        UNION ALL SELECT 'person_rows', count(DISTINCT name) FROM person_rows
        UNION ALL SELECT 'movie_rows', count(DISTINCT title) FROM movie_rows
        UNION ALL SELECT 'acted_in_rows', count(*) FROM (SELECT DISTINCT person, movie FROM acted_in_rows
                                                         WHERE person IS NOT NULL AND movie IS NOT NULL)"""))
    assert got["acted_in_rows"][0] == "person,movie"
    for table, n in exact.items():
        assert abs(got[table][1] - n) <= 0.02 * n, (table, got[table], n)


def test_approx_degree_quantiles_rank_bounds(spark, sf_medium):
    degrees = sorted(_table(sf_medium, "acted_in_rels").groupby("person_id").size().tolist())
    n = len(degrees)
    for row in jobs.approx_degree_quantiles(spark, sf_medium).collect():
        q, d = row["q"], row["degree"]
        lo, hi = max(1, math.ceil((q - 0.005) * n)), min(n, math.floor((q + 0.005) * n))
        ranks = [i + 1 for i, x in enumerate(degrees) if x == d]
        assert ranks and any(lo <= r <= hi for r in ranks), (q, d, lo, hi)


def test_sample_is_a_seeded_bernoulli_subset(spark, sf_medium):
    n = len(_table(sf_medium, "acted_in_rels"))
    a = jobs.sample_acted_in(spark, sf_medium, seed=7).collect()
    again = jobs.sample_acted_in(spark, sf_medium, seed=7).collect()
    other = jobs.sample_acted_in(spark, sf_medium, seed=8).collect()
    spread = 5 * math.sqrt(0.01 * 0.99 * n) + 1
    assert abs(len(a) - 0.01 * n) <= spread
    ids = [r["rel_id"] for r in a]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r["rel_id"] for r in again)
    assert sorted(ids) != sorted(r["rel_id"] for r in other)


def test_approx_top_roles_bounds(spark, sf_medium):
    counts = Counter(e for v in _table(sf_medium, "acted_in_rels")["roles"] if v is not None for e in v if e is not None)
    total = sum(counts.values())
    got = {r["role"]: r["estimate"] for r in jobs.approx_top_roles(spark, sf_medium).collect()}
    for role, c in counts.items():
        if c > 0.005 * total:
            assert role in got
    for role, est in got.items():
        assert counts[role] >= 0.001 * total
        assert abs(est - counts[role]) <= 0.0005 * total


def test_approx_co_actor_counts_within_five_percent(spark, sf_medium):
    acted = _table(sf_medium, "acted_in_rels")[["person_id", "movie_id"]].drop_duplicates()
    cast = acted.groupby("movie_id")["person_id"].apply(set).to_dict()
    peers = defaultdict(set)
    for p, m in acted.itertuples(index=False):
        peers[p] |= cast[m]
    got = {r["person_id"]: r["estimate"] for r in jobs.approx_co_actor_counts(spark, sf_medium).collect()}
    assert set(got) == set(peers)
    for p, s in peers.items():
        exact = len(s) - 1
        if exact == 0:
            assert got[p] == 0
        else:
            assert abs(got[p] - exact) <= 0.05 * exact, (p, got[p], exact)


def _adjacency(folder):
    persons, movies = _table(folder, "person_nodes"), _table(folder, "movie_nodes")
    ids = list(persons["node_id"]) + list(movies["node_id"])
    links = pd.concat([_table(folder, "acted_in_rels")[["person_id", "movie_id"]],
                       _table(folder, "directed_rels")[["person_id", "movie_id"]]])
    return ids, links


def test_pagerank_matches_power_iteration(spark, sf_small):
    ids, links = _adjacency(sf_small)
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    src = np.array([index[p] for p in links["person_id"]] + [index[m] for m in links["movie_id"]])
    dst = np.array([index[m] for m in links["movie_id"]] + [index[p] for p in links["person_id"]])
    out = np.bincount(src, minlength=n).astype(float)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.bincount(dst, weights=score[src] / out[src], minlength=n)
        fresh = 0.15 / n + 0.85 * (flow + score[out == 0].sum() / n)
        if np.abs(fresh - score).max() < 1e-15:
            break
        score = fresh
    got = {r["node_id"]: r["score"] for r in jobs.node_pagerank(spark, sf_small).collect()}
    assert len(got) == n
    for v, i in index.items():
        assert abs(got[v] - score[i]) <= 1e-3 * score[i], (v, got[v], score[i])


def test_connected_components_match_union_find(spark, sf_medium):
    ids, links = _adjacency(sf_medium)
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, m in links.itertuples(index=False):
        a, b = find(p), find(m)
        if a != b:
            parent[max(a, b)] = min(a, b)
    smallest = defaultdict(lambda: None)
    for v in ids:
        r = find(v)
        smallest[r] = v if smallest[r] is None else min(smallest[r], v)
    want = {v: smallest[find(v)] for v in ids}
    got = {r["node_id"]: r["component"] for r in jobs.connected_components(spark, sf_medium).collect()}
    assert got == want


def test_collaboration_distance_matches_bfs(spark, sf_medium):
    acted = _table(sf_medium, "acted_in_rels")[["person_id", "movie_id"]].drop_duplicates()
    by_person = acted.groupby("person_id")["movie_id"].apply(list).to_dict()
    by_movie = acted.groupby("movie_id")["person_id"].apply(list).to_dict()
    want, queue = ({2: 0}, deque([2])) if 2 in by_person else ({}, deque())
    while queue:
        p = queue.popleft()
        for m in by_person[p]:
            for q in by_movie[m]:
                if q not in want:
                    want[q] = want[p] + 1
                    queue.append(q)
    got = {r["person_id"]: r["distance"] for r in jobs.collaboration_distance(spark, sf_medium).collect()}
    assert got == want


def _export_rows(folder):
    persons = _table(folder, "person_nodes").set_index("node_id")["name"]
    movies = _table(folder, "movie_nodes").set_index("node_id")["title"]
    acted = _table(folder, "acted_in_rels")
    return [
        (persons.get(p), movies.get(m), _roles(r))
        for p, m, r in zip(acted["person_id"], acted["movie_id"], acted["roles"])
    ]


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_top_k_orders_lists_element_by_element(spark, sf_medium):
    rows = [(_clean(p), _clean(m), r) for p, m, r in _export_rows(sf_medium)]
    rows.sort(key=lambda t: (null_first(t[1]), null_first(t[0]), list_key(t[2])))
    got = jobs.top_k_acted_in_by_movie(spark, sf_medium).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 11))
    assert [(r["person"], r["movie"], _roles(r["roles"])) for r in got] == [(p, m, r) for p, m, r in rows[:10]]


def _copy_roles(rows):
    best = {}
    for p, m, r in rows:
        if p is None or m is None:
            continue
        if (p, m) not in best or list_key(r) > list_key(best[(p, m)]):
            best[(p, m)] = r
    return best


def test_compare_roles_lists_every_difference(spark, sf_small):
    rows = [(_clean(p), _clean(m), r) for p, m, r in _export_rows(sf_small)]
    best = _copy_roles(rows)
    want = Counter(
        (p, m, tuple(r) if r is not None else None, tuple(best[(p, m)]) if best[(p, m)] is not None else None)
        for p, m, r in rows
        if p is not None and m is not None and r != best[(p, m)]
    )
    got = Counter(
        (r["person"], r["movie"], None if r["left_roles"] is None else tuple(r["left_roles"]),
         None if r["right_roles"] is None else tuple(r["right_roles"]))
        for r in jobs.compare_roles(spark, sf_small).collect()
    )
    assert got == want


def test_reconcile_rows_names_every_lost_row(spark, sf_small):
    rows = [(_clean(p), _clean(m), None if r is None else tuple(r)) for p, m, r in _export_rows(sf_small)]
    left = Counter(rows)
    right = Counter((p, m, None if r is None else tuple(r)) for (p, m), r in _copy_roles(
        [(p, m, None if r is None else list(r)) for p, m, r in rows]).items())
    want = {k: (left[k], right[k]) for k in set(left) | set(right) if left[k] != right[k]}
    got = {
        (r["person"], r["movie"], None if r["roles"] is None else tuple(r["roles"])): (r["left_count"], r["right_count"])
        for r in jobs.reconcile_rows(spark, sf_small).collect()
    }
    assert got == want


def test_upsert_acted_in_edges_latest_roles_win(spark, sf_small):
    persons, movies = _table(sf_small, "person_nodes"), _table(sf_small, "movie_nodes")
    rows = _table(sf_small, "acted_in_rows")
    pid = persons.dropna(subset=["name"]).groupby("name")["node_id"].apply(list).to_dict()
    mid = movies.dropna(subset=["title"]).groupby("title")["node_id"].apply(list).to_dict()
    batch = {}
    for p, m, r, t in zip(rows["person"], rows["movie"], rows["roles"], rows["loaded_at"]):
        for a in pid.get(p, []) if p is not None else []:
            for b in mid.get(m, []) if m is not None else []:
                k = (t.value, list_key(_roles(r)))
                if (a, b) not in batch or k > batch[(a, b)][0]:
                    batch[(a, b)] = (k, _roles(r))
    acted = _table(sf_small, "acted_in_rels")
    want = Counter()
    for a, b, r in zip(acted["person_id"], acted["movie_id"], acted["roles"]):
        roles = batch[(a, b)][1] if (a, b) in batch else _roles(r)
        want[(a, b, None if roles is None else tuple(roles), True)] += 1
    existing = set(zip(acted["person_id"], acted["movie_id"]))
    for (a, b), (_, roles) in batch.items():
        if (a, b) not in existing:
            want[(a, b, None if roles is None else tuple(roles), False)] += 1
    got = bag(tuple(r) for r in jobs.upsert_acted_in_edges(spark, sf_small).collect())
    assert got == bag(want.elements())


def test_snapshot_history_and_files(spark, sf_small):
    persons = _table(sf_small, "person_nodes")
    recent = int((persons["born"] >= 1990).sum())
    hist = sorted(jobs.snapshot_history(spark, sf_small).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["row_count"]) for r in hist] == [(1, len(persons)), (2, recent)]
    assert hist[0]["committed_at"] <= hist[1]["committed_at"]
    files = jobs.table_files(spark, sf_small).collect()
    assert sum(r["row_count"] for r in files) == recent and all(r["file_size"] > 0 for r in files)


def test_inspect_report_sections(spark, sf_small):
    rows = jobs.inspect_report(spark, sf_small).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["section"]].append(r)
    assert sorted(r["item"] for r in by["namespace"]) == ["default", "graph_export"]
    assert sorted(r["item"] for r in by["table"]) == ["acted_in", "directed", "movie", "person"]
    assert {r["item"]: int(r["detail"]) for r in by["count"]} == {
        "person": len(_table(sf_small, "person_nodes")), "movie": len(_table(sf_small, "movie_nodes")),
        "acted_in": len(_table(sf_small, "acted_in_rels")), "directed": len(_table(sf_small, "directed_rels"))}
    movies = _table(sf_small, "movie_nodes")
    want = sorted(
        ((_clean(t), None if pd.isna(y) else int(y), _clean(g)) for t, y, g in zip(movies["title"], movies["released"], movies["tagline"])),
        key=lambda x: (null_first(x[1]), null_first(x[0]), null_first(x[2])))
    got = sorted(by["movie"], key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["item"], r["detail"]) for r in got] == [(t, None if y is None else str(y)) for t, y, _ in want]
    assert [r["position"] for r in sorted(by["sample"], key=lambda r: r["position"])] == list(range(1, 11))


@pytest.mark.parametrize("name", ["co_actor_pairs", "export_acted_in_table", "cast_size_per_movie", "import_graph"])
def test_plans_hold_no_python_udf_or_cartesian_product(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "BroadcastNestedLoopJoin" not in plan
