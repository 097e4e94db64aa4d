"""Changes merged from both sides, and graphs built from relational tables.

All names and rows built below are made up for the tests.
"""

from __future__ import annotations

from graphbridge import order_jobs
from graphbridge.plans import relational, two_way
from graphbridge.session import fresh_path
from graphbridge.sources.warehouse import Warehouse


def test_the_later_change_wins_on_either_side(spark):
    at = "timestamp_seconds({})".format
    nodes = spark.createDataFrame(
        [(1, None, "Ann", 1960), (2, 20, "Bob", 1970), (3, 10, "Cy", 1980), (4, 30, "Di", 1990), (5, 5, "Ed", 1950), (6, None, None, 1940), (7, None, "Ann", 1961)],
        "node_id long, s long, name string, born long").selectExpr("node_id", f"{at('s')} as changed_at", "name", "born")
    rows = spark.createDataFrame(
        [("Ann", 1, None, 20), ("Ann", 1962, "no", 19), ("Bob", 2, "se", 20), ("Cy", None, "dk", 20), ("Ed", 1950, "fi", 20),
         ("Gone", 3, "is", 20), ("Old", 4, "is", 20), ("New", 5, None, 20), ("New", 5, "ee", 20), (None, 6, "lv", 20)],
        "name string, born long, country string, s long").selectExpr("name", "born", "country", f"{at('s')} as loaded_at")
    versions = spark.createDataFrame([("Gone", 20), ("Gone", 3), ("Old", 19), ("Ann", None)], "name string, s long").selectExpr("name", f"{at('s')} as valid_to")
    merged = two_way.merge_label(nodes, rows, versions, "name")
    got = sorted((r["node_id"] or 0, r["name"], r["born"], r["country"], r["source"], r["conflict"]) for r in merged.collect())
    assert got == [
        (0, "New", 5, "ee", "table", False), (0, "Old", 4, "is", "table", False),  # `Gone` was removed as late as its row was loaded
        (1, "Ann", 1, None, "table", False), (2, "Bob", 1970, None, "graph", True), (3, "Cy", None, "dk", "table", True),
        (4, "Di", 1990, None, "graph", False), (5, "Ed", 1950, "fi", "table", False), (6, None, 1940, None, "graph", False), (7, "Ann", 1, None, "table", False)]
    sides = {r["node_id"]: (r["graph_born"], r["table_born"]) for r in merged.where("conflict").collect()}
    assert sides == {2: (1970, 2), 3: (1980, None)}
    assert two_way.merge_label(nodes, rows.limit(0), versions, "name").where("source <> 'graph' or conflict").count() == 0


def test_every_row_makes_a_relationship_or_is_kept_with_its_reason(spark):
    tables = {
        "shop": spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "id int, reason string"),
        "sale": spark.createDataFrame([(1, 10), (1, 10), (2, 10), (None, 10), (3, 10), (2, None), (None, None), (1, 11)], "shop long, item long"),
        "item": spark.createDataFrame([(10,), (12,)], "id long"),
    }
    link = relational.ForeignKey("SOLD", "sale", "Shop", "shop", "Item", "item")
    named = relational.ForeignKey("NAMED", "shop", "Shop", "id", "Shop", "id")
    wh = Warehouse(spark, fresh_path(spark, "shops"))
    g = relational.graph_from_tables(tables, {"Shop": "shop", "Item": "item"}, [link, named], wh, "g", "q")
    assert sorted(map(tuple, g.node("Shop").collect())) == [(1, "b"), (2, None)] and g.node("Item").count() == 2
    assert sorted(map(tuple, g.edge("SOLD").select("_src", "_dst", "row_count").collect())) == [(1, 10, 2), (2, 10, 1)]
    left = sorted((r["reason"], str(tuple(r["row"]))) for r in wh.table("q", "rejected_SOLD").collect())
    assert left == [("both", "(None, None)"), ("source", "(3, 10)"), ("source", "(None, 10)"), ("target", "(1, 11)"), ("target", "(2, None)")]
    assert [tuple(r["row"]) for r in wh.table("q", "rejected_NAMED").collect()] == [(None, "c")] and wh.table("q", "rejected_Shop").count() == 1


def test_order_graph_accounts_for_all_rows(spark, data_root, monkeypatch):
    wh = Warehouse(spark, fresh_path(spark, "orders"))
    monkeypatch.setattr(order_jobs, "Warehouse", lambda *_: wh)
    folder = f"{data_root}/odd"
    counted = {r["type"]: r["n"] for r in order_jobs.graph_from_order_tables(spark, folder).groupBy("type").agg({"row_count": "sum"}).toDF("type", "n").collect()}
    for link in order_jobs.LINKS:
        rows = spark.read.parquet(f"{folder}/{link.table}.parquet").count()
        assert counted.get(link.type, 0) + wh.table("quarantine", f"rejected_{link.type}").count() == rows
