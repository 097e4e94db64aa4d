"""Approximate answers with bounded error: distinct counts, quantiles, heavy hitters, sampling.

Each estimator is a mergeable summary, built per task and merged in the shuffle,
so no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphbridge.model import DST, SRC


def approx_distinct(keys: Sequence[str], rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate of distinct non-null keys (a composite key needs all parts)."""
    value = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.approx_count_distinct(F.when(present, value), rsd=rsd)


def approx_quantiles(values: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 20000) -> DataFrame:
    """One row per quantile q: `q` and a value of `column` whose rank is within N/accuracy of q*N."""
    est = values.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("_v"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_v").alias("v"))
    return est.select(F.explode(rows).alias("_r")).select(F.col("_r.q").alias("q"), F.col("_r.v").alias(column))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row with probability `fraction`, decided by a hash of its `key` and the seed.

    The same seed gives the same sample however the table is split into tasks.
    """
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) < F.lit(round(fraction * (1 << 30))))


def heavy_hitters(items: DataFrame, column: str, support: float, counters: int = 4000) -> DataFrame:
    """Items occurring in more than `support` of all non-null rows, with their counts.

    `approx_top_k` keeps at most `counters` counters per task and merges them, so
    however many distinct items exist, only summaries move. Its error is a small
    share of 1 / `counters`, so the top 2 / `support` items hold every wanted one; they
    are then counted exactly with a broadcast semi-join. Columns: `column`, `count`,
    `total`.
    """
    wanted = int(2 / support) + 1
    if wanted * 4 > counters:
        raise ValueError(f"support {support} needs at least {wanted * 4} counters")
    values = items.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    total = values.count()  # one number
    top = values.agg(F.expr(f"approx_top_k(item, {wanted}, {counters})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("item"))
    exact = (
        values.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > F.lit(support * total))
    )
    return exact.select(F.col("item").alias(column), "count", F.lit(total).cast("bigint").alias("total"))


def approx_neighbour_counts(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per source: estimated number of other sources sharing a target with it.

    Each target gets one HyperLogLog sketch of its sources; each source unions the
    sketches of its targets. Both aggregations merge sketches map-side, so no pair
    of sources is ever formed. The source itself is in every union and is taken
    off, so a source with no peer gets exactly 0. Columns `_src`, `estimate`.
    """
    pairs = edges.select(SRC, DST).distinct()
    sketches = pairs.groupBy(DST).agg(F.hll_sketch_agg(SRC, lg_k).alias("_sk"))
    unions = pairs.join(sketches, DST).groupBy(SRC).agg(F.hll_union_agg("_sk").alias("_u"))
    return unions.select(SRC, (F.hll_sketch_estimate("_u") - 1).cast("double").alias("estimate"))
