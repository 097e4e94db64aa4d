"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphbridge.llm import chat, decontamination, exact_dedup, ngram_trie, packing, quality, repeats, simhash, token_codes, token_counts
from graphbridge.llm.wordwise import WordwiseTokenizer
from graphbridge.session import fresh_path

SCHEMA = "doc_id long, text string, id string, digest int, body string"  # with names that operators use inside


def prose(seed: int, words: int, known: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(3 + w % 4)) for w in (draw.randrange(known) for _ in range(words)))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 3000)
    return [None, "", " \n\t", "one", "one two", long, long, long + " more", prose(2, 300), prose(2, 300).replace(" ", "\n"), "a  b .\n\nc, d.", *[prose(s, 60) for s in range(3, 20)], "one"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "one", None, None, None), (5, "same id", "y", 2, "z")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bare(text):
    return (text or "").translate({c: None for c in (32, *range(9, 14))})


@pytest.mark.parametrize("digest", [exact_dedup.sha256_of, lambda body: F.lit("all collide")])
def test_exact_duplicates(docs, empty, digest):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[bare(t)].append((-len(t), i is None, i if i is not None else 0))
    want = Counter()
    for members in groups.values():
        _, no_id, keep = min(members)
        for _, none, i in members:
            want[None if none else i, None if no_id else keep, len(members)] += 1
    got = exact_dedup.duplicate_groups(docs, salts=2, digest=digest)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got.collect()) == want
    assert exact_dedup.duplicate_groups(empty).count() == 0
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_packing_places_every_token_once(docs, empty):
    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=0, capacity=128).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r["ids"]), "<u4")
        assert len(ids) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] not in (5, None):
            pieces[r["doc_id"]].append((r["start"], ids))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 128 and (end & (end - 1) == 0 or 128 - end <= 1)
    for r in docs.where("doc_id <> 5").collect():
        ids = np.concatenate([p for _, p in sorted(pieces[r["doc_id"]], key=lambda x: x[0])]).tolist()
        assert ids == [*model.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json"), end_id=0).count() == 0


def test_token_codes_round_trip(spark, docs, empty):
    random_ids = np.random.default_rng(3).integers(0, [200, 70_000, 1 << 31] * 3000, dtype=np.int64).astype("<u4")
    block = token_codes.TokenBlock(token_codes.encode_block(random_ids))
    assert (block.slice(0, len(random_ids)) == random_ids).all() and (block.slice(777, 5003) == random_ids[777:5003]).all()
    assert [block.at(i) for i in range(0, 9000, 97)] == random_ids[::97].tolist()
    model = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    path = fresh_path(spark, "codes-test")
    token_codes.write_token_blocks(docs, path, vocabulary("word_bpe_49k.json"), end_id=1, block_tokens=1000)
    rows = sorted(token_codes.read_token_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    known, start = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    for r in rows:
        assert r["start"] == start
        start += r["n_tokens"]
        if r["doc_id"] != 5:
            assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == [*model.encode(known[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
    path = fresh_path(spark, "codes-test")
    token_codes.write_token_blocks(empty, path, vocabulary("word_bpe_49k.json"), end_id=1)
    assert token_codes.read_token_documents(spark, path).count() == 0


def test_section_tokens_add_up(docs, empty):
    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in token_counts.count_section_tokens(docs.where("doc_id <> 5"), vocabulary("byte_bpe_50k.json")).collect():
        found[r["doc_id"]].append(r)
    for r in docs.where("doc_id <> 5").collect():
        text, sections = r["text"] or "", sorted(found[r["doc_id"]], key=lambda s: s["section"])
        assert "".join(text[s["char_start"] : s["char_end"]] for s in sections) == text
        want = Counter()
        for a, b in model.encode(text, add_special_tokens=False).offsets:
            held = [min(b, s["char_end"]) - max(a, s["char_start"]) for s in sections]
            want[held.index(max(held))] += 1
        assert [s["n_tokens"] for s in sections] == [want[i] for i in range(len(sections))]
    assert token_counts.count_section_tokens(empty, vocabulary("byte_bpe_50k.json")).count() == 0
    ends = np.array([4, 8])
    assert token_counts.owners(np.array([[0, 2], [3, 7], [2, 6], [7, 8]]), ends).tolist() == [0, 1, 0, 1]


def test_simhash_components(spark, docs, empty):
    draw = np.random.default_rng(5)
    points = draw.integers(0, 1 << 64, 2000, dtype=np.uint64)
    near = points.copy()
    for i in range(len(near)):
        for bit in draw.choice(64, 4, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    (a, who_a), (b, who_b) = simhash.keys(points), simhash.keys(near)
    both = set(zip(who_a.tolist(), a.tolist())) & set(zip(who_b.tolist(), b.tolist()))
    assert {i for i, _ in both} == set(range(2000))

    def print_of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    edited = [(100 + i, prose(1, 3000 - i)) for i in range(30)]
    rows = docs.where("doc_id is not null and doc_id <> 5").select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    prints = {r["doc_id"]: print_of(r["text"]) for r in rows.collect()}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= low < root[i]
            root[i] = min(root[i], low)
    for crowd in (simhash.CROWD, 1):
        found = simhash.near_duplicates(rows, crowd=crowd).collect()
        assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {i: (prints[i], root[i]) for i in prints}
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(empty).count() == 0


def test_links_within_crowded_keys(spark):
    """Fingerprints that share a key and form chains of near ones, as a dense corpus has."""
    draw = random.Random(3)
    prints = {0}
    for _ in range(150):
        at = draw.choice(sorted(prints))
        for bit in draw.sample(range(0, 64, 3), draw.choice([1, 4, 5, 7])):
            at ^= 1 << bit
        prints.add(at)
    order = sorted(prints)
    root = {p: p for p in order}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(order):
        for b in order[:i]:
            if (a ^ b).bit_count() <= 4:
                root[max(top(a), top(b))] = min(top(a), top(b))
    groups = defaultdict(set)
    for p in order:
        groups[top(p)].add(p)
    signed = np.array(order, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(p,) for p in signed], "fp long")
    for crowd in (3, 1000):
        got = defaultdict(set)
        for r in simhash.link_fingerprints(nodes, crowd=crowd).collect():
            got[r["component"]].add(r["fp"] % (1 << 64))
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))


def test_one_of_each_group_of_near_copies_stays(spark):
    long = prose(1, 900)
    texts = {1: long, 2: long + " end", 3: prose(2, 300), 4: prose(4, 200)}
    rows = [(2, texts[2], "b"), (1, texts[1], "a"), (None, texts[2], "n"), (None, texts[3], "n"), (None, texts[3] + " x", "n"), (4, texts[4], "c"), (4, texts[4], "c"), (4, texts[4] + " y", "d")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(4)).collect()
    assert Counter(r["doc_id"] for r in kept) == {1: 1, None: 1, 4: 1} and {r["component_id"] for r in kept if r["doc_id"] == 1} == {"a"}


def test_contained_items(spark, docs, empty):
    item, other = prose(50, 40), prose(51, 33)
    broken = " ".join(w if k != 20 else "changed" for k, w in enumerate(item.split()))
    holders = [(200, f"{prose(60, 500)}\n{item.upper()}! {prose(61, 500)}"), (201, broken), (202, prose(62, 100) + " " + " ".join(item.split()[:25])), (203, "one. TWO"), (204, prose(63, 300) + " One, two; " + prose(64, 300)), (205, "two one")]
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, ""), (5, "one two")], "item_id long, text string")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(holders, "doc_id long, text string"))

    def shingles(text, size=5):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}

    want = set()
    for i, text in {(r["doc_id"], r["text"]) for r in rows.collect()}:
        for k, t in ((1, item), (2, other), (5, "one two")):
            size = min(5, len(t.split()))
            if len(shingles(text, size) & shingles(t, size)) >= 0.8 * len(shingles(t, size)) - 1e-9:
                want.add((i, k))
    got = decontamination.find_contained(rows, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) and {(200, 1), (201, 1), (203, 5), (204, 5)} <= want and (205, 5) not in want
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 1
    assert decontamination.find_contained(empty, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_chat_round_trip(spark):
    marks = "<s>[INST] \\ <\\/s> [NEXT]</s>$1[/INST]"
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "again"), (1, 2, "assistant", marks), (1, 3, "assistant", None), (2, None, None, None), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (None, 0, marks, "</s>"), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    done = chat.format_conversations(turns)
    read = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("segments")).alias("loss"), "formatted").collect()
    for r in read:
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(role, text) for _, role, text in own]
        assert r["loss"] == "".join(text for _, role, text in own if role == "assistant")
    assert next(r["formatted"] for r in read if r["conv_id"] == 1).count("</s>") == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_language_model_is_a_distribution(spark, empty):
    corpus = [(i, prose(i % 7, 40, known=12)) for i in range(60)] + [(90, None), (91, "")]
    model = ngram_trie.train(spark.createDataFrame(corpus, "doc_id long, text string"), shards=4)
    words = sorted({w for _, t in corpus for w in (t or "").split()})
    counts = Counter(w for _, t in corpus for w in [*(t or "").split(), None])
    assert model.tokens == sum(counts.values()) and model.vocabulary == len(counts)
    for start in ("", f"{words[0]} ", f"{words[0]} {words[1]} ", " ".join(corpus[1][1].split()[:2]) + " "):
        # The chance of one more word, summed over all words, the end and the unknown word. The end mark closes both sides.
        tries = [(0, start.strip())] + [(k + 1, start + w) for k, w in enumerate([*words, "never-seen"])]
        rows = {r["k"]: r for r in ngram_trie.score_texts(spark.createDataFrame(tries, "k long, text string"), model).collect()}
        prefix = spark.createDataFrame([(0, start.strip())], "k long, text string")
        assert rows[0]["n_tokens"] == len(start.split()) + 1 and prefix.count() == 1
        for k, text in tries:
            tokens = [*text.split(), None]
            assert rows[k]["n_known"] == sum(counts[t] > 0 for t in tokens)
            assert math.isclose(rows[k]["base_score"], sum(math.log10((counts[t] + 1) / (model.tokens + len(counts) + 1)) for t in tokens), rel_tol=1e-9)
    hashes = np.concatenate([ngram_trie.hashes_of(" ".join([*corpus[1][1].split()[:2], w]))[:3] for w in [*words, "never-seen"]])
    total = 0.0
    for at in range(0, len(hashes), 3):
        found = model.walk(hashes[at : at + 3], np.full(3, 2))
        chance = max(found["count"][2] - 0.5, 0) / model.tokens + 0.5 * model.vocabulary / model.tokens / (model.vocabulary + 1)
        chance = found["share2"][1] + found["rest1"][1] * chance
        total += found["share3"][0] + found["rest2"][0] * chance
    assert 0.95 < total <= 1 + 1e-9  # all but the end mark
    unseen = ngram_trie.train(empty, shards=2)
    assert ngram_trie.score_texts(spark.createDataFrame([(1, "a b")], "k long, text string"), unseen).first()["n_tokens"] == 3


def test_language_model_keeps_ngrams_seen_once(spark):
    words = [f"w{i}" for i in range(40)]
    model = ngram_trie.train(spark.createDataFrame([(" ".join(words),), (" ".join(words[::-1]),)], "text string"), shards=4)
    for text in (words, words[::-1]):
        found = model.walk(ngram_trie.hashes_of(" ".join(text)), np.full(41, 40))
        assert (found["share2"][:40] > 0).all() and (found["share3"][:39] > 0).all()


def test_ngrams_of_a_corpus_beyond_64_bits_keep_their_order():
    width, contexts = 10**9, 10**13  # their product is above 2^63
    slices = [(c, part, 1.0) for c in range(0, contexts, contexts // 50) for part in (0.0, 0.25, 0.5)]
    level = ngram_trie._divide(slices, 100, contexts, width)
    begins = list(zip(level.contexts.tolist(), (level.begins % width).tolist()))
    assert begins == sorted(set(begins)) and len(begins) > 2000 and max(level.rooms(contexts)) < 1 << 62
    assert sum(level.rooms(contexts)) == contexts * width
    grams = [(c + dc, min(max(w + dw, 0), width - 1)) for c, w in begins for dc in (0, 1) for dw in (-1, 0, 1)]
    seen = []
    for file, at, numbers in level.divide(*np.array(grams, np.int64).T):
        for i, number in zip(at.tolist(), numbers.tolist()):
            context, word = begins[file]
            assert begins[file] <= grams[i] < (begins + [(contexts + 2, 0)])[file + 1]
            assert number == (grams[i][0] - context) * width + grams[i][1] - word
            seen.append(i)
    assert sorted(seen) == list(range(len(grams)))


def test_language_model_files_follow_the_text(spark):
    texts = [(k, " ".join(f"w{k * i % 97}" for i in range(200)), "kept") for k in range(40)]
    docs = spark.createDataFrame(texts, "k long, text string, _text string")
    few, many = (ngram_trie.train(docs, file_bytes=size) for size in (1 << 20, 1 << 12))
    assert len(few.levels[2].contexts) == 1 and len(many.levels[2].contexts) > 4
    scores = [{r["k"]: (r["_text"], round(r["score"], 6)) for r in ngram_trie.score_texts(docs, m).collect()} for m in (few, many)]
    assert scores[0] == scores[1] and scores[0][3][0] == "kept"


def test_language_model_divides_the_followers_of_a_frequent_word(spark):
    texts = [" ".join(f"the w{50 * i + k}" for k in range(50)) for i in range(40)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_trie.train(rows, shards=8)
    for level in model.levels[1:]:
        assert np.diff(level.offsets).max() < 0.3 * level.offsets[-1]
    counts = [Counter(), Counter(), Counter(), Counter()]
    for words in ([*t.split(), None] for t in texts):
        for n in (1, 2, 3):
            counts[n].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    words = texts[7].split()
    found = model.walk(ngram_trie.hashes_of(texts[7]), np.full(101, 100))
    for n in (2, 3):
        once, twice = (sum(c == k for c in counts[n].values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        kinds = Counter(g[:-1] for g in counts[n])
        for i in range(100 - n + 1):
            gram = tuple(words[i : i + n])
            seen = counts[n - 1][gram[:-1]]
            assert math.isclose(found[f"share{n}"][i], (counts[n][gram] - discount) / seen)
            assert math.isclose(found[f"rest{n - 1}"][i], discount * kinds[gram[:-1]] / seen)


def test_elias_fano_finds_exactly_its_values():
    draw = np.random.default_rng(1)
    for universe, n in ((10, 4), (5000, 5000), (1 << 40, 3000), (1 << 62, 50), (300, 0)):
        values = np.unique(draw.integers(0, universe, n))
        level = ngram_trie.elias_fano(values, universe)
        asked = np.concatenate([values, draw.integers(0, universe, 500)])
        place = {v: i for i, v in enumerate(values.tolist())}
        assert ngram_trie.find(level, asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_quality_model_learns(spark, docs, empty):
    good = [(i, prose(i, 80), 1) for i in range(120)]
    bad = [(200 + i, prose(i, 80).upper().replace(" ", "!! "), 0) for i in range(80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    model = quality.fit(rows, rows.where("doc_id % 2 = 0").select("doc_id", "label"), "label")
    held = quality.score_documents(rows.where("doc_id % 2 = 1"), model).collect()
    assert all((r["score"] > 0.5) == (r["label"] == 1) for r in held)
    scored = quality.score_documents(docs.withColumn("score", F.lit("old")), model)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score between 0 and 1").count() == docs.count()
    assert quality.score_documents(empty, model).count() == 0
    blank = quality.fit(rows, rows.select("doc_id", "label").limit(0), "label")
    assert blank.factors.shape == model.factors.shape
    index, value, start = quality.stack([quality.features(good[0][1])])
    pairs = sum(float(model.factors[index[a]] @ model.factors[index[b]]) * value[a] * value[b] for a in range(len(index)) for b in range(a))
    assert math.isclose(float(model.raw(index, value, start)[0][0]), model.bias + float(model.linear[index] @ value) + pairs, rel_tol=1e-3, abs_tol=1e-3)


def test_letters_are_counted_alike_at_every_length():
    for times in (10, 1000):
        text = "ab²½ " * times
        assert quality.statistics(text, text.split(), 1)[3] == 0.4


def test_suffix_array():
    draw = random.Random(4)
    for _ in range(400):
        kinds = draw.choice((1, 2, 8))
        text = [draw.randint(1, kinds) for _ in range(draw.randrange(60))] + [0]
        assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def removed(texts: list[bytes], length: int) -> list[list[bool]]:
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    gone = [[False] * len(t) for t in texts]
    for t, marks in zip(texts, gone):
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                marks[i : i + length] = [True] * length
    return gone


def test_repeats_match_brute_force(spark, docs, empty):
    passage, tail = prose(70, 40), prose(71, 60)
    texts = [f"{prose(80 + i, 30)} {passage[i % 5 :]} {prose(120 + i, 30)}" for i in range(25)]
    texts += [tail, tail[3:], "é" * 90, "ab" * 80, "ab" * 61, "x" * 99, "x" * 100, None, "", prose(90, 50) * 2, passage[:101], passage[:99]]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), length=100, batch_bytes=3000).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, removed(data, 100))):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(text), sum(gone), runs, kept)
    assert repeats.remove_repeats(docs).count() == docs.count() and repeats.remove_repeats(empty).count() == 0


def test_copies_of_a_text_send_their_stretches_once(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(repeats, "fresh_path", lambda *_: sent.append(fresh_path(spark, "repeats")) or sent[-1])
    text = prose(7, 400)
    for copies in (2, 60):
        rows = spark.createDataFrame([(i, text) for i in range(copies)] + [(0, text)], "doc_id long, text string").repartition(8)
        assert {(r["n_removed"], r["n_spans"]) for r in repeats.remove_repeats(rows).collect()} == {(len(text.encode()), 1)}
    read = [spark.read.parquet(f"{folder}/judged").count() for folder in sent]
    assert read[0] == read[1] > 0


def test_repeats_of_400_bytes(spark):
    passage, other = prose(70, 200), prose(71, 200)
    texts = [f"{prose(80, 90)} {passage[:402]} {prose(81, 20)}", f"{passage[3:399]} {prose(82, 90)}", f"{other[:450]}!{passage[1:401]}", f"{prose(83, 70)}{other[20:470]}", passage[:200]]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    data = [t.encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, removed(data, 400))):
        assert (got[i]["n_removed"], bytes(got[i]["kept"])) == (sum(gone), bytes(b for b, g in zip(text, gone) if not g))
    assert got[0]["n_removed"] and got[2]["n_removed"] and got[3]["n_removed"] and not got[4]["n_removed"]


def test_repeats_around_a_common_passage_meet_in_blocks(spark):
    stretches = spark.range(3000).selectExpr("id % 2 * (id % 100) as anchor", "xxhash64(id) as digest", "1L as copies", "id as source")
    sizes = repeats.deal_out(stretches, 50).groupBy("anchor", "block").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) < 100
    passage = prose(70, 40)[:90]
    texts = [f"{prose(200 + i % 40, 30)} {passage} {prose(300 + i % 31, 30)}" for i in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(rows, length=100, batch_bytes=1000).collect()}
    data = [t.encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, removed(data, 100))):
        assert got[i] == bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    path, draw = vocabulary(name), random.Random(4)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    ids, spans = WordwiseTokenizer(path), WordwiseTokenizer(path, spans=True)
    letters = "ab é'sİ$.,1\n-ŉLlßǄ"
    for text in ["", "a\nb", "don't we'll x's$$$", "<|endoftext|> a", *["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(3000)]]:
        whole = model.encode(text, add_special_tokens=False)
        assert ids.ids(text).tolist() == whole.ids
        if text.isascii():
            assert [tuple(span) for span in spans.token_spans(text).tolist()] == whole.offsets
