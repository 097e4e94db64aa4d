"""Spelling variants: words that differ by one letter, found with pairs of trie nodes.

All words stand in a trie, and read backwards in a second one. A word split at a place is a
pair of integers: the node of what lies before and the node of what lies behind. Leaving out
the letter at that place gives another pair. Two words that share such a pair differ by one
replaced letter; a pair with a letter left out that equals a whole word's split is one letter
inserted or deleted. A pair with a letter left out has at most one word for each letter of the
alphabet, so no group is large.

Tries are numbered along the sorted words, each task from its own range of them. Only the last
word of each range is known to all tasks: it tells which nodes began in an earlier range.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.functions.rows import number_rows
from graphbridge.session import fresh_path, shared_root

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_PART = 40  # bits for the nodes of one range


def count_words(docs: DataFrame, text_col: str = "text", held: int = 200_000) -> DataFrame:
    """How often each run of Latin letters occurs, A-Z lower-cased: `word`, `n`.

    Each task adds up before it sends, but holds at most about `held` words, so a word can have
    several rows; their sum is its count. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(seen) >= held:
                    yield pa.record_batch([pa.array(seen.keys()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                    seen.clear()
        if seen:
            yield pa.record_batch([pa.array(seen.keys()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")


def _shared(a: str, b: str) -> int:
    """How many first letters `a` and `b` share."""
    for at, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return at
    return min(len(a), len(b))


def _nodes_before(last: list[tuple[int, str]], at: int) -> tuple[str, list[int]]:
    """The last word before the range `last[at]`, and the nodes along it, each numbered by the first range it ends."""
    if not at:
        return "", []
    word = last[at - 1][1]
    nodes, shared = [0] * (len(word) + 1), len(word)
    for part, other in reversed(last[:at]):
        shared = min(shared, _shared(word, other))
        nodes[: shared + 1] = [part << _PART | depth for depth in range(shared + 1)]
        if not shared:
            break
    nodes[0] = last[0][0] << _PART
    return word, nodes


def number_nodes(words: DataFrame, word: Column, keep: list[str]) -> DataFrame:
    """The columns `keep` of `words` (each `word` once) and `nodes`: the trie node after each of its letters, the root first.

    Equal beginnings have equal nodes, different ones different nodes.
    """
    shared_root(words.sparkSession)
    ordered = words.select(*keep, word.alias("_word")).orderBy("_word").withColumn("_part", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    last = sorted(tuple(r) for r in ordered.groupBy("_part").agg(F.max("_word")).collect())  # one word of each range
    place = {part: k for k, (part, _) in enumerate(last)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, nodes, end, free = None, "", [], "", 0
        for batch in batches:
            found = []
            for word, part in zip(batch.column("_word").to_pylist(), batch.column("_part").to_pylist()):
                if part != current:
                    current, end = part, last[place[part]][1]
                    before, nodes = _nodes_before(last, place[part])
                    free = len(end) + 1  # the first numbers are those of the range's last word
                known, on_end = (_shared(word, before) + 1 if nodes else 0), _shared(word, end)
                nodes = nodes[:known]
                for depth in range(known, len(word) + 1):
                    if depth <= on_end:
                        nodes.append(part << _PART | depth)
                    else:
                        nodes.append(part << _PART | free)
                        free += 1
                before = word
                found.append(nodes)
            kept = [batch.column(c) for c in keep]
            yield pa.record_batch([*kept, pa.array(found, pa.list_(pa.int64()))], names=[*keep, "nodes"])

    fields = words.select(*keep).schema.fields
    return ordered.mapInArrow(number, T.StructType([*fields, T.StructField("nodes", T.ArrayType(T.LongType()))]))


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """Where following `form` from each `id` ends: `id`, `root`. Each round doubles the steps taken."""
    spark, number = forms.sparkSession, 0
    forms.select("id", F.col("form").alias("root")).write.parquet(f"{folder}/{number}")
    while True:
        ends = spark.read.parquet(f"{folder}/{number}")
        further = ends.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        moved, number = Observation(), number + 1
        jumped = ends.join(further, "root", "left").observe(moved, F.count("_next").alias("n"))
        jumped.select("id", F.coalesce("_next", "root").alias("root")).write.parquet(f"{folder}/{number}")
        if not moved.get["n"]:
            return ends


def group_variants(words: DataFrame, times: float = 2.0) -> DataFrame:
    """One row per word: `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    `words` has `word` and `n`; counts of a word with several rows are added, null words are left
    out. Two words are near when one inserted, deleted or replaced character makes them equal; `n_near`
    counts them. `form` is the most frequent near word (of equal ones the first in code-point order)
    if it occurs at least `times` as often as the word, else null. `root` is where following forms
    from the word ends, the word itself if it has none. An empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("times must be over 1")
    spark, folder = words.sparkSession, fresh_path(words.sparkSession, "spelling")
    total = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    number_rows(total, [F.col("n").desc(), F.col("word")], "id").write.parquet(f"{folder}/words")
    listed = spark.read.parquet(f"{folder}/words")  # the smaller of two ids is the better form

    before = number_nodes(listed, F.col("word"), ["id"])
    behind = number_nodes(listed, F.reverse("word"), ["id"]).select("id", F.reverse("nodes").alias("behind"))
    before.join(behind, "id").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    length = F.size("nodes") - 1
    whole = F.arrays_zip(F.col("nodes").alias("a"), F.col("behind").alias("b"))
    less_one = F.arrays_zip(F.slice("nodes", F.lit(1), length).alias("a"), F.slice("behind", F.lit(2), length).alias("b"))
    pairs = nodes.select("id", F.lit(True).alias("whole"), F.inline(whole).alias("a", "b"))
    pairs = pairs.unionByName(nodes.select("id", F.lit(False).alias("whole"), F.inline(less_one).alias("a", "b")))

    same = Window.partitionBy("a", "b")
    met = pairs.select(
        "id", "whole", F.count_if(~F.col("whole")).over(same).alias("_replaced"),
        F.min(F.when(~F.col("whole"), F.col("id"))).over(same).alias("_best"), F.max(F.when(F.col("whole"), F.col("id"))).over(same).alias("_shorter"),
    )
    met.where("not whole and (_replaced > 1 or _shorter is not null)").drop("whole").write.parquet(f"{folder}/near")
    met = spark.read.parquet(f"{folder}/near")
    replaced = met.where("_replaced > 1").select("id", (F.col("_replaced") - 1).alias("n_near"), F.col("_best").alias("best"))
    # Any letter of a double one can go, so a longer and a shorter word can meet several times.
    longer = met.where("_shorter is not null").select("id", F.col("_shorter").alias("best")).distinct()
    moved = longer.unionByName(longer.select(F.col("best").alias("id"), F.col("id").alias("best"))).withColumn("n_near", F.lit(1).cast("long"))
    near = replaced.unionByName(moved).groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))

    forms = listed.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    enough = F.col("form_n") >= F.col("n") * times
    chosen = listed.join(near, "id", "left").join(forms, "best", "left")
    chosen = chosen.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(enough, F.col(c)).alias(c) for c in ("best", "form", "form_n")])
    chosen.write.parquet(f"{folder}/forms")
    chosen = spark.read.parquet(f"{folder}/forms")
    roots = _follow(chosen.where("best is not null").select("id", F.col("best").alias("form")), f"{folder}/roots")
    roots = roots.join(listed.select(F.col("id").alias("root"), F.col("word").alias("_root")), "root").select("id", "_root")
    return chosen.join(roots, "id", "left").select("word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")
