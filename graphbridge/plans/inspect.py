"""A canned inspection of a namespace: namespaces, tables, counts, a sorted table and a sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphbridge.operators.tables import sort_rows, table_counts, top_k
from graphbridge.sources.warehouse import Warehouse


def inspect_report(
    wh: Warehouse,
    namespace: str,
    sorted_table: tuple[str, Sequence[str], str, str],
    sample: tuple[str, Sequence[str], str, str, int],
    sorted_section: str = "sorted",
) -> DataFrame:
    """Rows (section, position, item, detail), all text but position.

    Sections: `namespace` (one row per namespace), `table` (per stored table),
    `count` (table name and its row count), `sorted_section` (every row of
    `sorted_table` = (table, order columns, item column, detail column), numbered
    in order) and `sample` (the first k rows of `sample` = (table, order columns,
    item column, detail column, k)). Orders are ascending with nulls first, ties
    broken by the remaining columns.
    """
    none_pos, none_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    ns = wh.list_namespaces().select(F.lit("namespace").alias("section"), none_pos.alias("position"),
                                     F.col("namespace").alias("item"), none_text.alias("detail"))
    tables = wh.stored_tables(namespace)
    listed = wh.list_tables(namespace).select(F.lit("table").alias("section"), none_pos.alias("position"),
                                              F.col("table_name").alias("item"), none_text.alias("detail"))
    counts = table_counts(wh, namespace, tables).select(
        F.lit("count").alias("section"), none_pos.alias("position"), F.col("table_name").alias("item"),
        F.col("row_count").cast("string").alias("detail"))
    name, by, item, detail = sorted_table
    ordered = sort_rows(wh.table(namespace, name), by, position="position").select(
        F.lit(sorted_section).alias("section"), "position", F.col(item).cast("string").alias("item"),
        F.col(detail).cast("string").alias("detail"))
    s_name, s_by, s_item, s_detail, k = sample
    first = top_k(wh.table(namespace, s_name), s_by, k).select(
        F.lit("sample").alias("section"), "position", F.col(s_item).cast("string").alias("item"),
        F.col(s_detail).cast("string").alias("detail"))
    return ns.unionByName(listed).unionByName(counts).unionByName(ordered).unionByName(first)


def describe_tables(wh: Warehouse) -> DataFrame:
    """One row per column of every stored table, found from the storage location alone.

    Columns `namespace`, `table_name`, `position` (from 1), `column_name`, `type`, `row_count` and `null_count`.
    Each table is read once.
    """
    parts = []
    for namespace in wh.namespaces():
        for table in wh.stored_tables(namespace):
            rows = wh.table(namespace, table)
            each = [
                F.struct(F.lit(k).cast("bigint").alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                         F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"))
                for k, f in enumerate(rows.schema.fields, 1)
            ]
            parts.append(rows.agg(F.array(*each).alias("c")).select(F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), F.inline("c")))
    return reduce(DataFrame.unionByName, parts)
