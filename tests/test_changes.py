"""Prices and stock along time, differences of totals and versions, file layout and text export.

Orders, prices and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.operators import asof
from orderlens.operators.records import Winners
from orderlens.operators.totals import add_totals, category_totals, totals_difference
from orderlens.operators.versions import changed_rows
from orderlens.plans import change_jobs, upkeep_jobs
from orderlens.schema import ORDERS, PRODUCT_CHANGES, TABLES, read_shop, read_table
from orderlens.session import new_folder
from orderlens.sources.export import load_lines
from orderlens.sources.grid import store_grid
from tests.handshop import ROWS, T, hand_shop
from tests.oracle import rows_of


def _order(number, when):
    return (number, 1, when, None, None)


def test_the_price_in_force_counts_by_version_order(spark):
    shop = hand_shop(
        spark,
        shop_orders=[_order(1, T(2024, 1, 1)), _order(2, T(2024, 2, 1)), _order(3, T(2024, 2, 20)),
                     _order(4, T(2024, 6, 1)), _order(5, None)],
        order_lines=[(n, n, 1, 1, D("10.00")) for n in range(1, 6)] + [(6, 1, 9, 1, D("1.00")), (7, 4, 9, 1, None),
                                                                      (7, 4, 9, 1, None), (8, 99, 1, 1, D("1.00"))])
    changes = spark.createDataFrame([
        (1, "x", D("11.00"), 1, 1, 1, 1, T(2024, 2, 1)),
        # A later version that came into force before its neighbour stays in force after it.
        (1, "x", None, 1, 1, 1, 3, T(2024, 2, 10)),
        (1, "x", D("12.00"), 1, 1, 1, 2, T(2024, 5, 1)),
        (9, "new", D("5.00"), 1, 1, 1, 1, T(2024, 3, 1)),
    ], PRODUCT_CHANGES)
    got = {r.line_id: (r.catalog_price, r.difference) for r in asof.price_when_ordered(
        shop.products, changes, shop.shop_orders, shop.order_lines).collect()}
    assert got == {1: (D("250.00"), D("-240.00")), 2: (D("11.00"), D("-1.00")), 3: (None, None), 4: (None, None),
                   5: (None, None), 6: (None, None), 7: (D("5.00"), None), 8: (None, None)}


def test_stock_goes_to_the_first_lines(spark):
    shop = hand_shop(spark, shop_orders=[_order(1, T(2024, 1, 2)), _order(2, T(2024, 1, 1)), _order(3, None)],
                     products=[(1, "a", None, 10, 1, 1), (2, "b", None, -4, 1, 1), (3, "c", None, None, 1, 1)])
    lines = spark.createDataFrame(
        [(1, 1, 1, 4, None), (2, 2, 1, 5, None), (3, 3, 1, 9, None), (4, 1, 1, -2, None), (5, 1, 1, 3, None),
         (6, 1, 2, 1, None), (7, 1, 3, None, None)], TABLES["order_lines"])
    got = {r.line_id: (r.allocated, r.missing) for r in asof.allocate_stock(shop.products, shop.shop_orders, lines).collect()}
    assert got == {2: (5, 0), 1: (4, 0), 4: (0, 0), 5: (1, 2), 3: (0, 9), 6: (0, 1), 7: (0, 0)}


def test_totals_follow_moved_products_orders_and_lines(spark):
    shop = hand_shop(spark)
    winners = Winners(
        spark.createDataFrame([(2, "Novel", D("40.10"), 3, 4, 2)], TABLES["products"]),
        spark.createDataFrame([(4, 2, T(2024, 5, 1), None, "card")], ORDERS),
        spark.createDataFrame([(5, 3, 3, 1, D("1.00")), (9, 1, 4, 2, None)], TABLES["order_lines"]))
    got = add_totals(category_totals(shop), totals_difference(shop, winners)).where("lines > 0")
    assert {(str(r.order_month)[:7], r.category_id): (r.units_sold, r.revenue) for r in got.collect()} == {
        ("2024-01", 1): (2, D("400.00")), ("2024-01", 4): (2, D("80.20")), ("2024-01", 3): (2, D("0.00")),
        ("2024-02", 4): (3, D("116.10")), ("2024-02", 2): (1, D("1.00")), ("2024-05", 1): (1, D("250.00"))}
    nothing = Winners(*(shop.table(name).limit(0) for name in ("products", "shop_orders", "order_lines")))
    assert totals_difference(shop, nothing).count() == 0


def test_versions_differ_by_exact_values(spark):
    before = hand_shop(spark).customers
    after = hand_shop(spark, customers=[
        (1, "ayşe", "Yılmaz", "c1@example.com ", "İstanbul", T(2023, 12, 1, 9)), ROWS["customers"][1],
        (3, "Ayşe", "Yılmaz", "c3@example.com", "", T(2024, 1, 20, 14)), (8, None, None, None, None, None)]).customers
    got = {tuple(r)[1:3]: r.changed_columns for r in changed_rows(before, after, "customers").collect()}
    assert got == {(1, "updated"): ["first_name", "email"], (3, "updated"): ["city"], (4, "deleted"): [], (8, "inserted"): []}
    swapped = {(r.id, r.change) for r in changed_rows(after, before, "customers").collect()}
    assert swapped == {(1, "updated"), (3, "updated"), (4, "inserted"), (8, "deleted")}
    assert changed_rows(before, before, "customers").count() == 0


def test_compared_versions_are_stored(spark, odd):
    target = new_folder(spark, "versions")
    found = change_jobs.compare_shop_versions(spark, odd, target)
    kinds = {(r.table_name, r.change) for r in found.collect()}
    assert {("customers", "deleted"), ("products", "updated"), ("products", "inserted"), ("shop_orders", "inserted"),
            ("shop_orders", "updated")} <= kinds
    assert rows_of(read_table(spark, f"{target}/before", "customers")) == rows_of(read_table(spark, odd, "customers"))


@pytest.mark.parametrize("hot", [False, True])
def test_every_read_skips_most_files(spark, sf001, hot):
    orders = read_table(spark, sf001, "shop_orders")
    if hot:
        # One customer holds a third of all orders, and some orders have no customer or time.
        orders = orders.withColumn("customer_id", F.when(F.col("id") % 3 == 0, 42).otherwise(F.col("customer_id"))).withColumn(
            "ordered_at", F.when(F.col("id") % 50 != 1, F.col("ordered_at")))
    stored = store_grid(spark, orders, new_folder(spark, "grid"), ["id", "ordered_at", "customer_id"])
    assert rows_of(stored.drop("file_no")) == rows_of(orders)
    rows = stored.toPandas()
    sizes = rows.groupby("file_no").size()
    assert len(sizes) == 64 and sizes.max() <= 2 * len(rows) / 64
    assert len(set(stored.inputFiles())) == 64
    for column in ("id", "ordered_at", "customer_id"):
        spans = rows.groupby("file_no")[column].agg(["min", "max"]).dropna()
        values = rows[column].dropna().drop_duplicates()
        reads = sum(((values >= low) & (values <= high)).sum() for low, high in spans.itertuples(index=False))
        assert reads / len(values) <= 24, column


def _parsed(line, schema):
    plain = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}
    for text, field in zip(line.split("\t"), schema.fields, strict=True):
        if text == "\\N":
            yield None
        elif field.dataType.typeName() == "string":
            parts, at = [], 0
            while at < len(text):
                parts.append(plain[text[at + 1]] if text[at] == "\\" else text[at])
                at += 2 if text[at] == "\\" else 1
            yield "".join(parts)
        elif field.dataType.typeName() == "timestamp_ntz":
            assert len(text) == 26
            yield dt.datetime.fromisoformat(text)
        else:
            yield D(text) if "." in text else int(text)


def test_exported_lines_read_back_to_the_same_rows(spark):
    rows = [(1, "a\\N\t\n\r\\t", "", None, " İ ", T(2021, 1, 31, 9, 5)), (-2, "\\N", None, "x", "y", T(2024, 3, 10, 2, 30, 0, 120))]
    lines = load_lines(spark.createDataFrame(rows, TABLES["customers"])).collect()
    assert [tuple(_parsed(r.line, TABLES["customers"])) for r in lines] == rows
    money = spark.createDataFrame([(1, None, D("-0.50"), -3, 1, None)], TABLES["products"])
    assert load_lines(money).first().line == "1\t\\N\t-0.50\t-3\t1\t\\N"


def test_export_writes_the_valid_rows(spark, odd):
    target = new_folder(spark, "export")
    exported = upkeep_jobs.export_database_load(spark, odd, target)
    valid = read_shop(spark, f"{target}/valid_shop")
    assert exported.count() == sum(df.count() for _, df in valid.items())
    texts = spark.read.text(f"{target}/siparis_detay")
    assert texts.count() == valid.order_lines.count()
