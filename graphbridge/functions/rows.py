"""Choosing and numbering rows without gathering a group or a table into one task.

Spark orders structs field by field and arrays element by element, with nulls
lowest and a list before its extensions. `max(struct(...))` therefore picks "the
latest row, then the greatest by the remaining columns" as an ordinary
aggregate, which Spark combines map-side before the shuffle, so a key holding a
third of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_W = "_winner"


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by `order`, then by the other columns in table order.

    Nulls count lowest, lists compare element by element. Keys keep their null
    group; callers drop null keys first where a null key must not form a row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = list(order) + rest
    if not packed:
        return df.select(*keys).distinct()
    winner = df.groupBy(*keys).agg(F.max(F.struct(*packed)).alias(_W))
    return winner.select(*keys, *[F.col(f"{_W}.{c}").alias(c) for c in packed]).select(*df.columns)


def numbered_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1.

    Spark plans `orderBy(...).limit(k)` as a per-partition top-k followed by a
    merge of k rows per partition; numbering then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row of `df` from 1 in `order`, without a single-task window.

    The table is range-partitioned and sorted in parallel and saved with
    `checkpoint()`, which also cuts lineage and fixes the partitioning. One small
    job counts the rows of each partition; a row's number is the rows in all
    earlier partitions plus its place in its own. Only one count per partition
    reaches the driver.
    """
    spark = df.sparkSession
    from graphbridge.session import shared_root

    shared_root(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast(T.ArrayType(T.LongType())), F.col("_part") + 1)
    # monotonically_increasing_id puts the partition index in the upper bits.
    within = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.select((offset_of + within + 1).alias(name), *df.columns)
