"""Benchmark items hidden inside documents, found with DataFrame operations only.

An item is contained in a document when at least `threshold` of its distinct word
shingles occur there; the rest of the document, however long, doesn't matter. If an
item may miss m of its shingles, any m + 1 of them hold one that the document has.
So an item is searched by a MinHash sketch of m + 1 shingles, those with the
smallest hashes, and m follows from its size: items are partitioned by size, and
every partition has one sketch length. A document that shares a hash with a sketch
is a candidate, and no contained item is missed. Candidates are then verified on
the shingles themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphbridge.session import fresh_path

SHINGLE = 5


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; a null text has none."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def shingles_of(text: Column, join=lambda *words: F.concat_ws(" ", *words), size: int = SHINGLE) -> Column:
    """`join` of every `size` neighbouring words; a text with fewer words has none."""

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.array(words), lambda w: F.transform(starts, lambda i: join(*[F.get(w, i + k) for k in range(size)])))[0]

    return F.transform(F.array(words_of(text)), windows)[0]


def _may_miss(shingles: Column, threshold: float) -> Column:
    """How many of its shingles a contained item can lack."""
    return (shingles - F.ceil(shingles * F.lit(threshold) - F.lit(1e-9))).cast("int")


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every pair of a document and an item that it contains.

    `items` has `item_id` and `text`. Columns: `id_col`, `text_hash` (of the whole
    text, tells rows with equal ids apart), `item_id`, `shared` and `item_shingles`
    (distinct shingles), `containment`. An item of one to four words is one shingle of that many words and
    contained wherever these words follow each other. Items and documents without words or with
    null text match nothing. Repeated rows give one pair. An empty table on either side
    gives an empty result; other columns are not read.
    """
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "contained")
    items = items.select("item_id", "text", F.least(F.size(words_of(F.col("text"))), F.lit(SHINGLE)).alias("size")).where("size > 0")
    items.write.parquet(f"{folder}/sized")
    items = spark.read.parquet(f"{folder}/sized")
    sizes = [r[0] for r in items.select("size").distinct().collect()] or [SHINGLE]  # at most five numbers
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = reduce(DataFrame.unionByName, [_search(rows, items.where(F.col("size") == n), n, threshold, f"{folder}/{n}") for n in sizes])
    return found.withColumnRenamed("id", id_col).withColumn("containment", F.col("shared") / F.col("item_shingles"))


def _search(rows: DataFrame, items: DataFrame, size: int, threshold: float, folder: str) -> DataFrame:
    """Pairs of `rows` (`id`, `text_hash`, `text`) and items by shingles of `size` words."""
    spark = rows.sparkSession
    sized = items.select("item_id", F.array_distinct(shingles_of(F.col("text"), size=size)).alias("wanted")).distinct()
    hashed = F.transform("wanted", lambda s: F.xxhash64(s))
    # Partition k holds items of 2^k to 2^(k+1) - 1 shingles, and its sketches fit the largest of them.
    most = F.pow(F.lit(2), F.floor(F.log2(F.size("wanted"))) + 1).cast("int") - 1
    sketch = F.slice(F.array_sort(hashed), F.lit(1), _may_miss(most, threshold) + 1)
    sized.select("item_id", "wanted", sketch.alias("sketch")).write.parquet(f"{folder}/items")
    sized = spark.read.parquet(f"{folder}/items")
    sized.select(F.explode("sketch").alias("hash"), "item_id").distinct().write.parquet(f"{folder}/sketches")

    hashes = shingles_of(F.col("text"), lambda *w: F.xxhash64(F.concat_ws(" ", *w)), size)
    seen = rows.select("id", "text_hash", F.explode(hashes).alias("hash"))
    seen.join(spark.read.parquet(f"{folder}/sketches"), "hash").select("id", "text_hash", "item_id").distinct().write.parquet(f"{folder}/candidates")

    # Read back, candidates have a known size, by which Spark chooses how to join them.
    candidates = spark.read.parquet(f"{folder}/candidates").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "item_id")
    same = (rows["text_hash"] == candidates["_hash"]) & rows["id"].eqNullSafe(candidates["_id"])
    pairs = rows.join(candidates, same).join(sized.select("item_id", "wanted"), "item_id")
    shared = F.size(F.array_intersect("wanted", shingles_of(F.col("text"), size=size)))
    checked = pairs.select("id", "text_hash", "item_id", shared.alias("shared"), F.size("wanted").alias("item_shingles"))
    return checked.where(F.col("shared") >= F.ceil(F.col("item_shingles") * F.lit(threshold) - F.lit(1e-9))).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that contain no item, with all their columns."""
    found = find_contained(docs, items, threshold, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, (F.xxhash64(docs[text_col]) == found["_hash"]) & docs[id_col].eqNullSafe(found["_id"]), "left_anti")
