"""Mixing sources to target weights by thresholds on a hash.

Each source gets a target number of words. Its documents are taken as many whole times
as fit, and what is left of the target goes to those whose hash lies below a threshold.
A histogram of words by source and hash bucket shows the bucket that holds the threshold;
only that bucket is counted again in finer buckets, until a single hash value remains.
Larger targets raise the threshold, so a larger mix holds every smaller one. Nothing is
sorted: the mix is a filter on the stored hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphbridge.session import fresh_path

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS, LEVELS = 12, 5  # a hash has 60 bits; a source has at most 4096 buckets a level


def count_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def share_targets(sources: DataFrame, share: float = 1.0, most: float = 3.0) -> DataFrame:
    """`sources` (`source_size`, `weight`) with `target`: `share` of all words divided by weight.

    No target exceeds `most` times its source's size; what that leaves over is divided again
    among the others. Only totals reach the driver, once a round.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, rate, full = F.col("source_size") * most, 0.0, -1
    while True:
        # The rate only rises, so a source that was full stays full.
        at_cap = F.col("weight") * rate > cap
        used, open_weight, now_full = sources.agg(
            F.sum(F.when(at_cap, cap).otherwise(0.0)), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight"))), F.count_if(at_cap)
        ).first()
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * rate, cap).cast("double"))
        rate, full = max(total * share - used, 0.0) / open_weight, now_full


def find_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of `budgets` (`source`, `left`, fewer words than the source has) where its words are used up.

    `sized` has `source`, `size` and `place` (a hash of 60 bits). Returns `source`,
    `threshold`, `left` (words still to take at the threshold itself) and `tied` (words that lie there).
    """
    open_rows, found = sized, budgets.withColumn("bucket", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        before = F.shiftright("place", LEVEL_BITS * (LEVELS - level + 1))
        wanted = found.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "left")
        open_rows = sized.join(wanted, sized["source"].eqNullSafe(F.col("_source")) & (before == F.col("_bucket")))
        counted = open_rows.groupBy("source", "left", F.shiftright("place", LEVEL_BITS * (LEVELS - level)).alias("bucket")).agg(
            F.sum("size").alias("tied"), F.min("place").alias("threshold"), F.max("place").alias("_last"))
        until = F.sum("tied").over(Window.partitionBy("source").orderBy("bucket"))
        edge = counted.withColumn("_until", until).where("_until > left and _until - tied <= left")
        path = fresh_path(sized.sparkSession, "mix-threshold")
        edge.withColumn("left", F.expr("left - (_until - tied)")).write.parquet(path)
        found = sized.sparkSession.read.parquet(path)
        if found.where("threshold < _last").isEmpty():
            break
    return found.select("source", "threshold", "left", "tied")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: `id_col`, `source`, `size`, `source_size`, `target`, `taken`.

    `weights` has one row per source (`source`, `weight`; a null source is a source, one
    without a row gets nothing). The mix has `share` times the words of all documents,
    unless every source is used `most` times. `taken` counts the words to take from a
    document: its whole text `taken div size` times, then its first `taken % size` words,
    which only the document at the threshold has. The choice depends on `seed`, id and text
    alone, so reruns agree; rows that repeat both share what is left at the threshold evenly,
    each rounded down. Null and empty texts have size 0 and are taken 0 times. An empty table
    gives an empty result; other columns are not read.
    """
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "mix")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - LEVEL_BITS * LEVELS)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), place.alias("place"))
    sized.write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    totals = totals.join(given, totals["source"].eqNullSafe(given["_source"]), "left")
    totals.select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")).write.parquet(f"{folder}/sources")
    plan = share_targets(spark.read.parquet(f"{folder}/sources"), share, most)
    words = F.round("target").cast("long")
    plan = plan.withColumn("_times", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("left", words - F.col("_times") * F.col("source_size"))

    edge = find_thresholds(sized, plan.where("left > 0").select("source", "left"))
    edge = edge.select(F.col("source").alias("_source"), "threshold", F.col("left").alias("_left"), "tied")
    plan = plan.join(edge, plan["source"].eqNullSafe(edge["_source"]), "left").drop("_source", "left", "weight")
    plan = plan.withColumnRenamed("source", "_source")
    once_more = F.when(F.col("place") < F.col("threshold"), F.col("size")).when(F.col("place") == F.col("threshold"), F.expr("size * _left div tied"))
    mixed = sized.join(plan, sized["source"].eqNullSafe(plan["_source"]))
    taken = F.col("_times") * F.col("size") + F.coalesce(once_more, F.lit(0))
    return mixed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
