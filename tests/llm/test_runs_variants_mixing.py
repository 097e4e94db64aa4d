"""Periodic runs, spelling variants and source mixing against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphbridge.llm import mixing, periodic_runs, queries, spelling

SCHEMA = "doc_id long, text string, source string, size int, word string, period int"  # with names that operators use inside


def all_runs(words, least=24, times=3):
    """Every run by comparing the words with themselves moved by every period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least, times * period):
                found[at, length] = min(period, found.get((at, length), period))
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def rhyme(draw: random.Random, pieces: int) -> list[int]:
    """Words with stretches that come round again, whole, in part, or with a change at the end of each turn."""
    words: list[int] = []
    for _ in range(pieces):
        unit = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.choice([1, 2, 5, 15, 16, 17, 23, 24, 35, 36, 53, 54, 80, 130]))]
        if draw.random() < 0.3:
            unit = unit * 2 + [9]
        words += (unit * 6)[: int(len(unit) * draw.uniform(0.2, 5))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_comparison_at_every_period(seed):
    draw = random.Random(seed)
    texts = [rhyme(draw, draw.randrange(7)) for _ in range(4)]
    assert periodic_runs.find_runs([np.array(t, np.int32) for t in texts]) == [all_runs(t) for t in texts]


def test_a_long_period_is_found_among_many_words():
    unit = np.random.default_rng(3).integers(0, 5000, 70_001).astype(np.int32)
    text = np.concatenate([unit[:11], unit, unit, unit, unit[:5]])
    assert periodic_runs.find_runs([text]) == [[(11, 3 * len(unit) + 5, len(unit))]]


def test_collapse_keeps_the_first_period(spark):
    song = " ".join(["la", "li", "lu"] * 9)
    rows = [(1, f"start {song}\nend", None, 1, None, 2), (1, f"start {song}\nend", None, 1, None, 2), (2, None, "a", 0, "", 0), (3, " \t\n", "a", 0, "", 0), (None, "é one", "b", 0, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in periodic_runs.collapse_runs(docs, batch_words=20).collect())
    one = (1, 29, ((1, 27, 3),), "start la li lu end")
    assert got == {one: 2, (2, 0, (), ""): 1, (3, 0, (), ""): 1, (None, 2, (), "é one"): 1}
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_run_digests_name_the_strongest_run(spark):
    weak, strong = " ".join(f"w{i}" for i in range(10)), "ha ho"
    docs = spark.createDataFrame([(1, " ".join([weak] * 3 + [strong] * 20)), (2, None)], "doc_id long, text string")
    first, second = sorted(queries.run_digests(docs).collect(), key=lambda r: r["doc_id"])
    assert first[:6] == (1, 2, 30, 40, 2, 20_000) and second[:6] == (2, 0, None, None, None, None)
    assert second["runs_sha256"] == second["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def near_words(word: str, letters: str) -> set[str]:
    """Every string one inserted, deleted or replaced letter away."""
    less = {word[:i] + word[i + 1 :] for i in range(len(word))}
    other = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    more = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (less | other | more) - {word}


@pytest.mark.parametrize("ranges", [1, 40])
def test_variants_equal_a_search_by_every_edit(spark, ranges):
    draw = random.Random(ranges)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randrange(9))): draw.choice([1, 2, 3, 5, 40, 90, 400]) for _ in range(700)}
    want = {}
    for word, n in counts.items():
        near = near_words(word, "abé") & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        want[word] = (best if near and counts[best] >= 2 * n else None, n, len(near))
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 7)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["word"]: (r["form"], r["n"], r["n_near"]) for r in got} == want and len(got) == len(want)
    for r in got:
        root = r["word"]
        while want[root][0] is not None:
            root = want[root][0]
        assert r["root"] == root and r["form_n"] == (counts[r["form"]] if r["form"] is not None else None)


def test_words_are_counted_by_letters_alone(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ été, naïve世Naïve don't", None, 1, None, 1), (2, None, None, 1, None, 1)], SCHEMA)
    got = spelling.count_words(docs, held=1).groupBy("word").agg(F.sum("n").alias("n")).collect()
    assert {r["word"]: r["n"] for r in got} == {"Été": 1, "ÉtÉ": 1, "été": 1, "naïve": 2, "don": 1, "t": 1}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def fair_targets(sizes, weights, most):
    """Targets by handing the excess of full sources on, in exact fractions."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: Fraction(most * sizes[s]) if s in full else Fraction(rest * weights[s], open_weight) for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mix_meets_every_target(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["w"] * draw.choice([0, 1, 9, 300])), draw.choice(["a", "a", "a", "a", "b", "c", None]), 1, None, 1) for i in range(400)]
    rows += [(900, "a\tb  c", "tiny", 1, None, 1), (901, None, "none", 1, None, 1), (None, "x " * 50, "b", 1, None, 1), (7, "same id", "a", 2, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, weights = defaultdict(int), {"a": 1, "b": 2, "c": 3, None: 4, "tiny": 9, "none": 2}
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mixing.mix_sources(docs, given).collect()
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs.repartition(7), given).collect(), key=str)
    targets, taken = fair_targets(sizes, weights, 3), Counter()
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(float(targets[r["source"]]))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows) and targets["tiny"] == 9
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    partly = Counter(r["source"] for r in got if r["size"] and r["taken"] % r["size"])
    assert all(n == 1 for n in partly.values())  # only the document at the threshold


def test_a_larger_mix_holds_the_smaller_one(spark):
    docs = spark.createDataFrame([(i, "one two three " * (i % 5), "s") for i in range(300)], "doc_id long, text string, source string")
    given = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    small, large = ({r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, given, share=s).collect()} for s in (0.2, 0.7))
    assert all(small[i] <= large[i] for i in small) and sum(small.values()) == round(0.2 * 1800)


def test_odd_mixes(spark):
    alike = spark.createDataFrame([(1, "a b c d", "s")] * 6 + [(2, "e f", "t")], "doc_id long, text string, source string")
    given = spark.createDataFrame([("s", 1), ("t", 3)], "source string, weight int")
    assert {(r["doc_id"], r["taken"]) for r in mixing.mix_sources(alike, given).collect()} == {(1, 3), (2, 6)}  # 20 words for six rows alike
    assert {r["taken"] for r in mixing.mix_sources(alike, given.limit(0)).collect()} == {0}
    assert mixing.mix_sources(alike.limit(0), given).count() == 0
    assert mixing.mix_sources(alike.withColumn("text", F.lit(None).cast("string")), given).where("taken = 0").count() == 7
