"""Plain table operators: projections, sorts, top-k and per-table counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.functions.rows import number_rows, numbered_top
from graphbridge.operators.counts import stack_counts
from graphbridge.sources.warehouse import Warehouse


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """All columns, or the chosen ones; every row kept."""
    return df if columns is None else df.select(*columns)


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.VariantType)) if hasattr(T, "VariantType") else not isinstance(dtype, T.MapType)


def full_order(df: DataFrame, by: Sequence[str]) -> list[Column]:
    """Ascending, nulls first, on `by` then on every other orderable column left to right."""
    rest = [f.name for f in df.schema.fields if f.name not in by and _orderable(f.dataType)]
    return [F.col(c).asc_nulls_first() for c in list(by) + rest]


def sort_rows(df: DataFrame, by: Sequence[str], position: str | None = None) -> DataFrame:
    """The whole table sorted ascending on `by`, ties broken by the remaining columns.

    With `position`, rows are numbered from 1 in that order instead (see `number_rows`).
    """
    order = full_order(df, by)
    return number_rows(df, order, position) if position else df.orderBy(*order)


def top_k(df: DataFrame, by: Sequence[str], k: int, position: str = "position") -> DataFrame:
    """The first `k` rows by `by`, ties broken by the remaining columns, numbered from 1."""
    return numbered_top(df, full_order(df, by), k, position)


def table_counts(wh: Warehouse, namespace: str, names: Sequence[str]) -> DataFrame:
    """One row per stored table: `table_name` and `row_count`; an empty table gives 0."""
    return stack_counts([(n, wh.table(namespace, n)) for n in names], "table_name", "row_count")
