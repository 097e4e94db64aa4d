"""Profiles of key problems in tables before and after an import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.functions.text import has_padding, name_normal_form


def key_profile(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row of key statistics for a table.

    `rows`; `null_keys`, rows with a null key part; `distinct_keys` without null
    parts; `repeated_keys`, such keys on two or more rows; `duplicate_rows`, rows
    minus distinct whole rows (nulls equal, lists by elements and order);
    `padded_keys`, rows with a key part starting or ending in white space.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"table {table}: required key column {', '.join(missing)} is absent")
    null_part = F.lit(False)
    padded = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
        padded = padded | F.coalesce(has_padding(F.col(k)), F.lit(False))
    totals = df.agg(
        F.lit(1).alias("_one"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(null_part, 1).otherwise(0)).cast("bigint").alias("null_keys"),
        F.sum(F.when(padded, 1).otherwise(0)).cast("bigint").alias("padded_keys"),
    )
    per_key = df.where(~null_part).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    key_stats = per_key.agg(
        F.lit(1).alias("_one"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).cast("bigint").alias("repeated_keys"),
    )
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    dupes = whole.agg(F.lit(1).alias("_one"), F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))
    # Three one-row aggregates side by side, joined on a constant key.
    out = totals.join(key_stats, "_one").join(dupes, "_one")
    return out.select(
        F.lit(table).alias("table_name"),
        "rows",
        "null_keys",
        "distinct_keys",
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce("padded_keys", F.lit(0)).cast("bigint").alias("padded_keys"),
    )


def shared_keys(nodes: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more nodes, plus the null key when any node lacks one: `key`, `nodes`."""
    counts = nodes.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("nodes"))
    return counts.where((F.col("nodes") >= 2) | F.col("key").isNull())


def parallel_groups(edges: DataFrame, src: str, dst: str, value: str | None = None) -> DataFrame:
    """Node pairs with two or more edges: `rels` and, for a value column, `distinct_values`.

    Null and empty lists each count as a value; lists equal only element by element.
    """
    aggs = [F.count(F.lit(1)).alias("rels")]
    if value is not None:
        # Wrapping in a struct makes a null list one value instead of skipping it.
        aggs.append(F.count_distinct(F.struct(F.col(value).alias("v"))).alias("distinct_values"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("distinct_values"))
    return edges.groupBy(src, dst).agg(*aggs).where(F.col("rels") >= 2)


def key_variants(batch: DataFrame, graph_keys: DataFrame, key: str) -> DataFrame:
    """Batch keys equal to no graph key, but equal to one after trimming and lower-casing.

    Columns `batch_name`, `graph_name`, `rows` (rows of the batch holding batch_name).
    """
    batch_names = batch.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("batch_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    graph_names = graph_keys.where(F.col(key).isNotNull()).select(F.col(key).alias("graph_name")).distinct()
    unmatched = batch_names.join(graph_names, F.col("batch_name") == F.col("graph_name"), "left_anti")
    left = unmatched.withColumn("_nf", name_normal_form(F.col("batch_name")))
    right = graph_names.withColumn("_nf", name_normal_form(F.col("graph_name")))
    return left.join(right, "_nf").select("batch_name", "graph_name", "rows")


def key_match_counts(rows: DataFrame, nodes: DataFrame, column: str, prop: str, name: str) -> DataFrame:
    """Adds `name`: how many nodes have `prop` equal to the row's `column` (0 for null or unknown)."""
    counts = nodes.where(F.col(prop).isNotNull()).groupBy(F.col(prop).alias("_k")).agg(F.count(F.lit(1)).alias(name))
    joined = rows.join(counts, rows[column] == counts["_k"], "left").drop("_k")
    return joined.fillna(0, [name])
