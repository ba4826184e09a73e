"""Valid shops, merged and anonymised customers, and the demand forecast, on hand-worked shops.

Names, emails and orders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderlens.operators.forecast import product_demand_forecast
from orderlens.plans import upkeep_jobs
from orderlens.schema import TABLES, read_shop, read_table
from orderlens.session import new_folder
from orderlens.sources.storage import store_tables
from tests.handshop import ROWS, T, hand_shop
from tests.oracle import rows_of


def _stored(spark, **tables):
    folder = new_folder(spark, "hand")
    store_tables(spark, hand_shop(spark, **tables), folder)
    return folder


def test_invalidity_travels_from_customer_and_category_to_the_line(spark):
    folder = _stored(
        spark,
        products=ROWS["products"] + [(5, "Lamp", D("9.00"), 1, 77, 1), (6, "Mug", D("5.00"), 1, None, 88)],
        shop_orders=ROWS["shop_orders"] + [(6, 99, T(2024, 5, 1), D("1.00"), "card")],
        order_lines=ROWS["order_lines"] + [
            (7, 6, 1, 1, D("1.00")),                              # its order's customer does not exist
            (8, 1, 5, 1, D("9.00")), (8, 1, 5, 1, D("9.00")),     # its product's category does not exist; sent twice
            (9, 6, 6, 1, D("5.00")),                              # both parents invalid
            (10, 44, None, 1, D("5.00")),                         # no such order, no product
        ])
    target = new_folder(spark, "valid")
    found = {tuple(r) for r in upkeep_jobs.build_valid_shop(spark, folder, target).collect()}
    assert found == {
        ("products", 5, "category_id", 77, "missing_parent"),
        ("products", 6, "category_id", None, "null_reference"),
        ("products", 6, "seller_id", 88, "missing_parent"),
        ("shop_orders", 6, "customer_id", 99, "missing_parent"),
        ("order_lines", 7, "order_id", 6, "invalid_parent"),
        ("order_lines", 8, "product_id", 5, "invalid_parent"),
        ("order_lines", 9, "order_id", 6, "invalid_parent"),
        ("order_lines", 9, "product_id", 6, "invalid_parent"),
        ("order_lines", 10, "order_id", 44, "missing_parent"),
        ("order_lines", 10, "product_id", None, "null_reference"),
    }
    stored = read_shop(spark, target)
    for name in TABLES:
        assert sorted(map(tuple, stored.table(name).collect())) == sorted(ROWS[name]), name
    aside = spark.read.parquet(upkeep_jobs.quarantine_path(target, "order_lines"))
    assert aside.where("id = 8").select(*TABLES["order_lines"].fieldNames()).collect() == [(8, 1, 5, 1, D("9.00"))]


def test_a_valid_shop_is_stored_unchanged(spark, odd):
    once, twice = new_folder(spark, "valid"), new_folder(spark, "valid")
    upkeep_jobs.build_valid_shop(spark, odd, once)
    assert upkeep_jobs.build_valid_shop(spark, once, twice).count() == 0
    for name in TABLES:
        assert rows_of(read_table(spark, once, name)) == rows_of(read_table(spark, twice, name)), name


def test_customers_with_one_email_become_one(spark):
    when = T(2024, 1, 1)
    people = [
        (5, "Ayşe", "Ak", " Ada@Example.com ", "İzmir", when), (3, "A.", None, "ada@example.COM", None, when),
        (9, "Ada", "Ak", "ada@example.com\t", None, None),
        (1, "No", "Mail", None, None, when), (2, "No", "Mail", None, None, when),
        (4, "Blank", "Mail", "  ", None, when), (6, "Blank", "Mail", "", None, when),
    ]
    orders = [(n, who, when, D("1.00"), "card") for n, who in enumerate([5, 9, 3, 1, None, 77, 9])]
    folder = _stored(spark, customers=people, shop_orders=orders)
    first, second = new_folder(spark, "merged"), new_folder(spark, "merged")
    got = {r.customer_id: (r.merged_ids, r.order_count)
           for r in upkeep_jobs.merge_duplicate_customers(spark, folder, first).collect()}
    assert got == {3: ([5, 9], 4), 1: ([], 1), 2: ([], 0), 4: ([], 0), 6: ([], 0)}
    moved = read_table(spark, first, "shop_orders").orderBy("id").collect()
    assert [r.customer_id for r in moved] == [3, 3, 3, 1, None, 77, 3]
    assert (3, "A.", None, "ada@example.COM", None, when) in map(tuple, read_table(spark, first, "customers").collect())
    again = upkeep_jobs.merge_duplicate_customers(spark, first, second)
    assert again.where(F.size("merged_ids") > 0).count() == 0
    assert rows_of(read_table(spark, second, "shop_orders")) == rows_of(read_table(spark, first, "shop_orders"))


def test_inactive_customers_lose_names_and_emails_only(spark):
    old, edge = T(2022, 12, 31, 23, 59, 59), T(2023, 1, 1)
    people = [(n, "Ad", "Soyad", "same@example.com", "Çorum", when)
              for n, when in enumerate([old, edge, old, None, None])]
    orders = [(1, 2, edge, None, None), (2, 3, None, None, None), (3, 0, old, None, None), (4, None, edge, None, None)]
    folder = _stored(spark, customers=people, shop_orders=orders)
    target = new_folder(spark, "anonymous")
    got = {r.id: r for r in upkeep_jobs.anonymize_inactive_customers(spark, folder, target).collect()}
    assert {n for n, r in got.items() if r.anonymized} == {0, 3, 4}
    assert tuple(got[0]) == (0, None, None, None, "Çorum", old, True)
    assert tuple(got[2]) == (2, "Ad", "Soyad", "same@example.com", "Çorum", old, False)
    stored = read_table(spark, target, "customers")
    assert stored.count() == 5 and stored.where("email IS NULL").count() == 3


def test_forecast_beats_repeating_last_month_and_ignores_the_future(spark, sf001):
    products, orders, lines = (read_table(spark, sf001, t) for t in ("products", "shop_orders", "order_lines"))
    month = dt.date(2024, 12, 1)
    rows = product_demand_forecast(products, orders, lines, month).collect()
    assert len(rows) == products.count() and all(r.forecast_units >= 0 for r in rows)

    def error(guess):
        return sum((guess(r) - r.actual_units) ** 2 for r in rows)

    assert error(lambda r: r.forecast_units) <= 0.8 * min(error(lambda r: r.previous_units), error(lambda r: 0))
    # Later orders sell a hundred times as much; only the actual units may follow.
    later = orders.where("ordered_at >= '2024-12-01'").select(F.col("id").alias("order_id"), F.lit(100).alias("times"))
    changed = lines.join(later, "order_id", "left").withColumn(
        "quantity", (F.col("quantity") * F.coalesce("times", F.lit(1))).cast("int")).drop("times")
    again = {r.product_id: r for r in product_demand_forecast(products, orders, changed, month).collect()}
    assert all(abs(again[r.product_id].forecast_units - r.forecast_units) < 1e-9 for r in rows)
    assert sum(r.actual_units for r in again.values()) != sum(r.actual_units for r in rows)


def test_forecast_of_a_shop_without_history_is_zero(spark):
    shop = hand_shop(spark)
    got = product_demand_forecast(shop.products, shop.shop_orders, shop.order_lines, dt.date(2021, 1, 1)).collect()
    assert {r.forecast_units for r in got} == {0.0} and len(got) == 4
