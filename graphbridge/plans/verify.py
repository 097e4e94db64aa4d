"""Reconciling a copy with its original: counts, row multisets and list properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.model import ID


def reconcile_counts(left: DataFrame, right: DataFrame, name: str = "name", count: str = "n") -> DataFrame:
    """Compare two count reports name by name.

    One row per name in either report: `left_n`, `right_n` (null where a report
    lacks the name) and `matches`, true only when both are present and equal.
    """
    a = left.select(name, F.col(count).alias("left_n"))
    b = right.select(name, F.col(count).alias("right_n"))
    joined = a.join(b, name, "full_outer")
    return joined.withColumn("matches", F.coalesce(F.col("left_n") == F.col("right_n"), F.lit(False)))


def diff_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose multiplicity differs between the sides: `left_count`, `right_count`.

    Rows compare whole: nulls equal nulls, lists by length, elements and order.
    Both sides are counted together in one aggregate, so a row repeated a million
    times crosses the shuffle as one row per task, and no join follows.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = left.select(*columns, one.alias("left_count"), none.alias("right_count")).unionByName(
        right.select(*columns, none.alias("left_count"), one.alias("right_count")))
    counted = sides.groupBy(*columns).agg(F.sum("left_count").alias("left_count"), F.sum("right_count").alias("right_count"))
    return counted.where(F.col("left_count") != F.col("right_count"))


def compare_keys(old: DataFrame, new: DataFrame, keys: Sequence[str], together: str | None = None) -> DataFrame:
    """What became of each key between two versions of a table: `keys` and `change`.

    `change` is `added`, `removed`, `changed` or `unchanged`. All rows of a key compare whole, with
    their number: nulls equal nulls, lists by elements and order. Null is a key like any
    other. Rows are counted before they are compared, so a key with very many rows is never held in memory.

    Every row is shuffled once. `together` names the key column whose equal values meet in one task, where no value
    has a large part of the rows. It saves most where the versions are stored in its order: equal neighbours compress well.
    """
    sides = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(
        new.select(*old.columns).withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    sides = sides.repartition(*([together] if together else keys))  # both aggregates below find their rows in place
    rows = sides.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    each = rows.groupBy(*keys).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.max(F.col("_old") != F.col("_new")).alias("_differs"))
    change = F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").when(F.col("_differs"), "changed").otherwise("unchanged")
    return each.select(*keys, change.alias("change"))


def compare_nodes(left: DataFrame, right: DataFrame, label: str, key: str, properties: Sequence[str]) -> DataFrame:
    """Each node of `left` and property whose value the copy `right` changed or lost.

    Nodes are matched by `key`, which `right` holds once at most. Columns `label`,
    `_id`, `key`, `property`, `original`, `copy` (as text) and `in_copy`, which is
    false for a node without a copy, null keys among them: it gives a row for every
    property. Null equals only null.
    """
    copy = right.select(F.col(key).alias("_key"), F.lit(True).alias("_found"), *[F.col(p).alias(f"_r_{p}") for p in properties])
    joined = left.join(copy, F.col(key) == F.col("_key"), "left")
    values = [
        F.struct(F.lit(p).alias("property"), F.col(p).cast("string").alias("original"), F.col(f"_r_{p}").cast("string").alias("copy"))
        for p in properties
    ]
    each = joined.select(
        F.lit(label).alias("label"), ID, F.col(key).alias("key"), F.inline(F.array(*values)), F.col("_found").isNotNull().alias("in_copy")
    )
    return each.where(~F.col("in_copy") | ~F.col("original").eqNullSafe(F.col("copy"))).select(
        "label", ID, "key", "property", "original", "copy", "in_copy"
    )


def compare_property(
    left: DataFrame, right: DataFrame, keys: Sequence[str], column: str, left_name: str, right_name: str
) -> DataFrame:
    """Left rows whose `column` differs from the right row of the same key.

    Lists are equal only with the same length and elements in the same order;
    null elements equal each other; an empty list differs from a null list. The
    right side must hold one row per key.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(column).alias(right_name))
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys]
    joined = left.withColumnRenamed(column, left_name).join(r, cond, "inner")
    differs = ~F.col(left_name).eqNullSafe(F.col(right_name))
    return joined.where(differs).select(*keys, left_name, right_name)
