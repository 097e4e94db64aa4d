"""Cleaning a graph of what a keyed import cannot carry, and repairing keys that miss their node."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.functions.rows import greatest_per_key
from graphbridge.functions.text import name_normal_form
from graphbridge.model import DST, ID, SRC, Graph
from graphbridge.session import stored


def merge_shared_keys(g: Graph, keys: Mapping[str, str]) -> tuple[Graph, DataFrame]:
    """The graph with one node per natural key and one relationship per node pair, and what that removed.

    `keys` names each label's key property. Nodes with a null key go, with their relationships. Of
    nodes that share a key the one with the least id stays with its properties and takes over the
    relationships of the others; then, of relationships of one type between two nodes, the one
    with the least id stays. The second result has a row for each node or relationship that is gone: `element` (label
    or type), `id`, `reason` (`null key`, `shared key`, `endpoint removed`, `parallel`) and `kept_id`, what it merged into.

    Nodes with their heirs, and relationships with their new ends, are stored, since both results are read from them.
    """
    clean, gone, heirs = Graph({}, {}), [], {}

    def note(df: DataFrame, element: str, reason: str, kept: str | None = None) -> None:
        kept_id = F.col(kept) if kept else F.lit(None)
        gone.append(df.select(F.lit(element).alias("element"), F.col(ID).alias("id"), F.lit(reason).alias("reason"), kept_id.cast(df.schema[ID].dataType).alias("kept_id")))

    for label, nodes in g.nodes.items():
        key = keys[label]
        first = nodes.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ID).alias("_heir"))
        named = stored(nodes.join(first, key))
        heirs[label] = named.select(ID, "_heir")
        clean = clean.with_nodes(label, named.where(F.col(ID) == F.col("_heir")).select(*nodes.columns))
        note(nodes.where(F.col(key).isNull()), label, "null key")
        note(named.where(F.col(ID) != F.col("_heir")), label, "shared key", "_heir")
    for kind, edges in g.edges.items():
        # Heirs grow with the graph, so they are never broadcast, however small their files. Hashed sources leave the relationships unsorted.
        source = heirs[kind.source].select(F.col(ID).alias(SRC), F.col("_heir").alias("_s")).hint("shuffle_hash")
        target = heirs[kind.target].select(F.col(ID).alias(DST), F.col("_heir").alias("_t")).hint("merge")
        moved = stored(edges.join(source, SRC, "left").join(target, DST, "left"))
        lost = F.col("_s").isNull() | F.col("_t").isNull()
        note(moved.where(lost), kind.type, "endpoint removed")
        moved = moved.where(~lost).drop(SRC, DST).withColumnsRenamed({"_s": SRC, "_t": DST}).withColumn("_first", -F.col(ID))
        kept = greatest_per_key(moved, [SRC, DST], ["_first"]).drop("_first")
        clean = clean.with_edges(kind, kept.select(*edges.columns))
        first = moved.groupBy(SRC, DST).agg(F.min(ID).alias("_heir"))  # the one that is kept, found without its properties
        note(moved.join(first, [SRC, DST]).where(F.col(ID) != F.col("_heir")), kind.type, "parallel", "_heir")
    removed = gone[0]
    for part in gone[1:]:
        removed = removed.unionByName(part)
    return clean, removed


def match_by_name(rows: DataFrame, nodes: DataFrame, column: str, key: str, id_name: str) -> DataFrame:
    """`rows` with `id_name`, the one node that `column` names, and `<id_name>_matches`, how many it names.

    A node is named by its exact key; only where no node has it do the nodes count whose key is the
    same but for letter case and outer white space. Null names none; `id_name` is null unless there is exactly one.
    """

    def known(name, prefix: str) -> DataFrame:
        return nodes.where(F.col(key).isNotNull()).groupBy(name.alias(f"_{prefix}_key")).agg(F.count(F.lit(1)).alias(f"_{prefix}_n"), F.min(ID).alias(f"_{prefix}_id"))

    exact, alike = known(F.col(key), "exact"), known(name_normal_form(F.col(key)), "alike")
    found = rows.join(exact, F.col(column) == F.col("_exact_key"), "left").join(alike, name_normal_form(F.col(column)) == F.col("_alike_key"), "left")
    matches = F.coalesce("_exact_n", "_alike_n", F.lit(0))
    only = F.when(matches == 1, F.coalesce("_exact_id", "_alike_id"))
    return found.select(*rows.columns, only.alias(id_name), matches.alias(f"{id_name}_matches"))
