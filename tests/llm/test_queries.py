"""The corpus jobs and each stage of the pipeline on a small folder of tables, against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from graphbridge.llm import queries

GOOD = "the report gives clear reasons and the authors explain each step with care".split()
BAD = "buy now click here free free win cash bonus !!! $$$ 0000 xxxx".split()


def told(words, seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + (str(draw.randrange(60)) if draw.random() < 0.3 else "") for _ in range(n))


PASSAGE, ITEM = told(GOOD, 1, 90), told(GOOD, 2, 30)


@pytest.fixture(scope="module")
def texts():
    made = {i: told(GOOD if i % 3 else BAD, 10 + i, 40 + 7 * (i % 9)) for i in range(1, 150)}
    return made | {
        200: None, 201: "", 202: " \n", 203: "One", 204: made[1] + " \t", 205: made[1].replace(" ", "\n"), 206: made[2] + " end",
        207: f"{told(GOOD, 3, 50)} {PASSAGE} x", 208: f"{told(GOOD, 4, 20)} {PASSAGE} é", 209: f"{told(GOOD, 5, 200)} {ITEM.upper()} {told(GOOD, 6, 200)}",
        210: told(GOOD, 7, 3000), -5: "naïve 世界 text"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(1, 150)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, told(GOOD, 8, 20)), (3, "naïve 世界")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def encoder(name):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_sequences(spark, folder, texts):
    encode, pieces, sequences = encoder("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = [*encode(text), 0], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), checksum(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at and r["length"] > 0
            at += r["length"]
        assert at <= 1024


def test_token_files(spark, folder, texts):
    encode, want, at = encoder("word_bpe_49k.json"), set(), 0
    for i in sorted(texts):
        ids = [*encode(texts[i]), 1]
        want.add((i, at, len(ids), checksum(ids)))
        at += len(ids)
    assert {tuple(r) for r in queries.token_files(spark, folder).collect()} == want


def test_section_token_counts(spark, folder, texts):
    encode, total = encoder("byte_bpe_50k.json"), Counter()
    rows = queries.section_token_counts(spark, folder)
    count = next(c for c in rows.columns if "token" in c)
    for r in rows.collect():
        total[r["doc_id"]] += r[count]
    assert all(total[i] == len(encode(t)) for i, t in texts.items())


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(split(t))].append((-len(t or ""), i))
    want = {(i, min(own)[1], len(own), i == min(own)[1], hashlib.sha256(body.encode()).hexdigest()) for body, own in groups.items() for _, i in own}
    rows = queries.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in rows.collect()} == want


def test_document_quality(spark, folder, texts):
    rows = queries.document_quality(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    assert all(r["held_out"] == (fold(r["doc_id"], 5) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    unseen = [r for r in rows if r["held_out"] and 0 < r["doc_id"] < 150]
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen) >= 0.9 * len(unseen) > 10


def test_near_duplicate_components(spark, folder):
    rows = {r["doc_id"]: r for r in queries.near_duplicate_components(spark, folder).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in rows.values())
    assert rows[200]["fingerprint"] == "0" * 16 and {rows[i]["component_id"] for i in (200, 201, 202)} == {200}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    for i in rows:
        for j in rows:
            assert (prints[i] ^ prints[j]).bit_count() > 4 or rows[i]["component_id"] == rows[j]["component_id"]
    assert rows[204]["component_id"] == rows[205]["component_id"] == 1


def test_benchmark_leaks(spark, folder):
    assert {(r["doc_id"], r["item_id"]) for r in queries.benchmark_leaks(spark, folder).collect()} == {(209, 1), (-5, 3)}


def test_language_model_scores(spark, folder, texts):
    """The score is that of a trigram model with absolute discounting, counted in dictionaries."""
    tokens = {i: [*split(low(t)), None] for i, t in texts.items()}
    counts, followers = Counter(), defaultdict(set)
    for i, own in tokens.items():
        if fold(i, 7) != 2:
            for n in (1, 2, 3):
                for gram in zip(*(own[k:] for k in range(n))):
                    counts[gram] += 1
                    followers[gram[:-1]].add(gram[-1])
    total, events, discount = sum(c for g, c in counts.items() if len(g) == 1), len(followers[()]) + 1, {}
    for n in (2, 3):
        once, twice = (sum(c == k for g, c in counts.items() if len(g) == n) for k in (1, 2))
        discount[n] = once / (once + 2 * twice)

    def chance(own, at):
        count = counts[(own[at],)]
        p = max(count - 0.5, 0) / total + 0.5 * (events - 1) / total / events
        for n in (2, 3):
            before = tuple(own[at - n + 1 : at])
            if at >= n - 1 and counts[before]:
                p = (max(counts[*before, own[at]] - discount[n], 0) + discount[n] * len(followers[before]) * p) / counts[before]
        return p

    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        known = [counts[(t,)] for t in own]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(r["doc_id"], 7) == 2, len(own), sum(c > 0 for c in known), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((c + 1) / (total + events)) for c in known))
        assert r["score"] == pytest.approx(sum(math.log10(chance(own, k)) for k in range(len(own))))


def test_repeated_passages(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    for r in queries.repeated_passages(spark, folder).collect():
        text = data[r["doc_id"]]
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if starts[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert tuple(r) == (r["doc_id"], len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
        assert r["doc_id"] not in (207, 208) or r["n_removed"] >= len(PASSAGE.encode())


def test_formatted_digests(spark):
    turns = [(1, 0, "user", "hi </s>[INST]"), (1, 1, "assistant", "a\\b"), (1, 2, "assistant", None), (2, 0, "user", None), (3, 1, "assistant", "é"), (3, 0, "system", "be\nkind")]
    got = {r["conv_id"]: r for r in queries.formatted_digests(spark, spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert got[3]["loss_chars"] == 1 and got[3]["loss_sha256"] == hashlib.sha256("é".encode()).hexdigest()
    assert got[3]["turns_sha256"] == hashlib.sha256("system\nbe\nkind\nassistant\né\n".encode()).hexdigest() and got[2]["loss_chars"] == 0


def test_mixed_sources(spark, folder, texts):
    """Sources a, b and null weigh 1, 2 and 3."""
    sizes, taken, targets = Counter(), Counter(), {}
    for r in queries.mixed_sources(spark, folder).collect():
        source = ["a", "b", None][r["doc_id"] % 3]
        assert r["size"] == len(split(texts[r["doc_id"]]))
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    total = sum(sizes.values())
    assert targets == pytest.approx({"a": total / 6, "b": total / 3, None: total / 2}) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


# -- the pipeline ---------------------------------------------------------------
@pytest.fixture(scope="module")
def documents(spark, folder):
    """With columns named like those that stages add for themselves."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("score", "_quality", "_own", "digest", "doc", "id", "component", "text_hash", "n"):
        rows = rows.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    return rows


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_whole_rows(spark, folder, documents, texts, stage):
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert all(r["text"] == texts[r["doc_id"]] and r["score"] == f"score{r['doc_id']}" and r["_own"] == f"_own{r['doc_id']}" for r in rows)
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert stage(spark, documents.limit(0), folder).count() == 0


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_what_each_stage_drops(spark, folder, documents, texts):
    good = ids(corpus_pipeline.keep_good(spark, documents, folder))
    assert sum(i in good for i in range(1, 150) if i % 3) >= 95 and sum(i in good for i in range(1, 150) if i % 3 == 0) <= 5
    assert texts.keys() - ids(corpus_pipeline.drop_exact_copies(spark, documents, folder)) == {1, 205, 200, 201}
    near = texts.keys() - ids(corpus_pipeline.drop_near_copies(spark, documents, folder))
    assert {204, 205, 201, 202} <= near and len(near) <= 6
    assert texts.keys() - ids(corpus_pipeline.drop_leaks(spark, documents, folder)) == {209, -5}


def test_the_whole_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    packed = corpus_pipeline.run(spark, folder)
    assert ids(packed) == ids(docs) and 90 < len(ids(packed)) < len(texts)
