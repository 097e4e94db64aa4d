"""Read a DataFrame through a named format, with a declared schema checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A declared column is missing from the input or has another type."""


def validate_schema(table: str, found: T.StructType, declared: T.StructType) -> None:
    """Fail naming the table and column when `found` lacks a declared column or types differ.

    Columns beyond those declared are allowed; readers select the declared ones.
    """
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"table {table}: declared column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"table {table}: column {f.name} has type {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_source(
    spark: SparkSession,
    format: str,
    path: str | None = None,
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load a DataFrame from any Spark data source.

    With a `schema`, the source's own schema is read first (for Parquet, only the
    file footers) and checked against it before any row is read; the result then
    carries exactly the declared columns, in declared order, so scans prune the
    rest.
    """
    reader = spark.read.format(format).options(**(options or {}))
    df = reader.load(path) if path is not None else reader.load()
    if schema is None:
        return df
    validate_schema(table or path or format, df.schema, schema)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read `<folder>/<name>.parquet`, checked against `schema` when one is given."""
    return read_source(spark, "parquet", f"{folder.rstrip('/')}/{name}.parquet", schema=schema, table=name)
