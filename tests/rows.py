"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable

import duckdb

GRAPH_TABLES = [
    "person_nodes", "movie_nodes", "acted_in_rels", "directed_rels",
    "person_rows", "movie_rows", "acted_in_rows", "directed_rows", "graph_changes",
]
ORDER_TABLES = ["customer", "orders", "lineitem", "part", "supplier", "nation", "region"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows: Iterable) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in GRAPH_TABLES + ORDER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
