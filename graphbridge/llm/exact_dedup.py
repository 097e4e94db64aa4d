"""Exact deduplication of texts with DataFrame operations only.

Copies are combined in three steps, and each step groups by the full content
beside its digest: Spark's partial aggregate keeps one row per text inside every
task, the partial winners of a text meet in one of `salts` groups, and the salt
winners are combined globally. A text that makes up a third of all rows is
therefore reduced to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphbridge.session import fresh_path

ASCII_SPACES = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """`text` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in ASCII_SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 32,
    digest: Callable[[Column], Column] = sha256_of,
) -> DataFrame:
    """One row per row of `docs`, naming the row that stays for its text.

    Two texts are equal when they are identical without white space. The row with
    the longest original text stays, then the one with the smallest id. Columns:
    `id_col`, `keep_id`, `group_size`, `kept`, `digest`.

    Null texts are equal to empty ones; a null id sorts last. Rows that repeat an
    id each count in `group_size` and each return a row. An empty table gives an
    empty result, and other columns of `docs` are not read. Texts whose digests
    collide stay apart: the last step then compares the texts themselves.
    """
    spark = docs.sparkSession
    body = without_spaces(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), body.alias("body"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars")
    ).withColumn("digest", digest(F.col("body")))
    best = F.min(F.struct((-F.col("chars")).alias("rank"), F.col("id").isNull().alias("no_id"), "id"))
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "body", "salt")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
    )
    winners = salted.groupBy("digest", "body").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    named = winners.select("digest", F.col("best.id").alias("keep_id"), "group_size")
    folder = fresh_path(spark, "exact-dedup")
    named.write.parquet(folder)
    named = spark.read.parquet(folder)
    if named.groupBy("digest").count().where("count > 1").isEmpty():
        placed = rows.select("id", "digest").join(named, "digest")
    else:
        by_text = winners.select("digest", "body", F.col("best.id").alias("keep_id"), "group_size")
        placed = rows.select("id", "digest", "body").join(by_text, ["digest", "body"])
    return placed.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns; fully repeated rows stay once.

    Rows that share both the id and the text of the winner are told apart by
    nothing, so exactly one of them is returned.
    """
    groups = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_keep"), F.col("digest").alias("_digest")).distinct()
    # The document is one column here, so its own columns can have any names.
    tagged = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), sha256_of(without_spaces(F.col(text_col))).alias("digest"))
    joined = tagged.join(groups, tagged["id"].eqNullSafe(groups["_keep"]) & (tagged["digest"] == groups["_digest"]), "left_semi")
    return joined.dropDuplicates(["id", "digest"]).select("doc.*")
