"""Ready-to-run jobs over relational order tables: customers, orders, parts, suppliers and their countries.

Each takes a session and the folder of tables, as described in `jobs`, and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphbridge.jobs import GRAPH_NS, QUARANTINE_NS
from graphbridge.model import DST, SRC
from graphbridge.plans.relational import ROW_COUNT, ForeignKey, graph_from_tables
from graphbridge.session import fresh_path
from graphbridge.sources.readers import read_table
from graphbridge.sources.warehouse import Warehouse

LABELS = {"Customer": "customer", "Order": "orders", "Part": "part", "Supplier": "supplier", "Nation": "nation", "Region": "region"}
LINKS = [
    ForeignKey("PLACED", "orders", "Customer", "o_custkey", "Order", "o_orderkey"),
    ForeignKey("CONTAINS", "lineitem", "Order", "l_orderkey", "Part", "l_partkey"),
    ForeignKey("SUPPLIES", "lineitem", "Supplier", "l_suppkey", "Part", "l_partkey"),
    ForeignKey("CUSTOMER_IN", "customer", "Customer", "c_custkey", "Nation", "c_nationkey"),
    ForeignKey("SUPPLIER_IN", "supplier", "Supplier", "s_suppkey", "Nation", "s_nationkey"),
    ForeignKey("NATION_IN", "nation", "Nation", "n_nationkey", "Region", "n_regionkey"),
]


def graph_from_order_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The relationships of a graph built from the order tables, each with the number of rows that name it."""
    tables = {name: read_table(spark, sf_dir, name) for name in {*LABELS.values(), *(link.table for link in LINKS)}}
    g = graph_from_tables(tables, LABELS, LINKS, Warehouse(spark, fresh_path(spark, "orders")), GRAPH_NS, QUARANTINE_NS)
    ends = [F.col(SRC).cast("bigint").alias("source_key"), F.col(DST).cast("bigint").alias("target_key")]
    return reduce(DataFrame.unionByName, [g.edges[link.kind].select(F.lit(link.type).alias("type"), *ends, ROW_COUNT) for link in LINKS])
