"""Merging changes that were made to a graph with those made to its tables: the later change wins."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.functions.rows import greatest_per_key


def merge_label(nodes: DataFrame, rows: DataFrame, versions: DataFrame, key: str, loaded_at: str = "loaded_at") -> DataFrame:
    """The nodes of one label merged with the rows of its table by natural key.

    `nodes` have `node_id`, `changed_at` (null: not changed since the last load), the key and properties. `rows` have the key,
    other properties and their load time; of a repeated key the latest row counts, then the greatest by the
    other columns, and null keys are left out. `versions` have the key and `valid_to` of each node version.

    Every node with a row's key takes the row's properties, nulls included, unless it changed at or after the
    load. A row whose key no node has adds one node, with a null `node_id`, unless a version with that
    key ended at or after the load: then the node was renamed or deleted later. `source` tells which side
    a node's properties are from. `conflict` is true where a changed node and its row differ in a property that
    both have; `graph_<property>` and `table_<property>` keep the values of both sides.
    """
    properties = [c for c in rows.columns if c not in (key, loaded_at)]
    shared = [p for p in properties if p in nodes.columns]
    latest = greatest_per_key(rows.where(F.col(key).isNotNull()), [key], [loaded_at])
    latest = latest.select(key, loaded_at, *[F.col(p).alias(f"table_{p}") for p in properties], F.lit(True).alias("_row"))
    own = nodes.select("node_id", "changed_at", key, *[F.col(p).alias(f"graph_{p}") for p in shared])

    ended = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("valid_to").alias("_ended"))
    added = latest.join(own.select(key), key, "left_anti").join(ended, key, "left")
    added = added.where(F.col("_ended").isNull() | (F.col("_ended") < F.col(loaded_at)))
    both = own.join(latest, key, "left").unionByName(added.drop("_ended"), allowMissingColumns=True)

    met, changed_later = F.col("_row").isNotNull(), F.coalesce(F.col("changed_at") >= F.col(loaded_at), F.lit(False))
    differs = reduce(or_, [~F.col(f"table_{p}").eqNullSafe(F.col(f"graph_{p}")) for p in shared], F.lit(False))
    taken = met & ~changed_later
    merged = [F.when(taken, F.col(f"table_{p}")).otherwise(F.col(f"graph_{p}") if p in shared else F.lit(None)).alias(p) for p in properties]
    return both.select(
        "node_id", key, *merged, F.when(taken, "table").otherwise("graph").alias("source"),
        (met & F.col("changed_at").isNotNull() & differs).alias("conflict"), "changed_at", loaded_at,
        *[f"graph_{p}" for p in shared], *[f"table_{p}" for p in properties])
