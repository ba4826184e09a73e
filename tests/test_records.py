"""Keyed merges: reasons, winners, repeatability. Change rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderlens.operators import integrity, records
from orderlens.schema import PRODUCT_CHANGES
from tests.handshop import hand_shop

NOW = dt.datetime(2025, 1, 2, 10)


def _changes(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_CHANGES)


def _key(pair):
    return (pair[0] is not None, pair[0] or 0, pair[1])


def _statuses(df):
    return sorted(((r.id, r.status) for r in df.collect()), key=_key)


def test_product_merge_reasons_and_winner(spark):
    s = hand_shop(spark)
    changes = _changes(spark, [
        (1, "Headphones", D("240.00"), 9, 1, 1, 1, NOW),     # update, loses to seq 2
        (1, "Headphones", D("230.00"), 8, 1, 1, 2, NOW),     # update, wins
        (2, "Novel", D("41.00"), 3, 2, 2, 1, NOW),           # same id and seq twice: both rejected
        (2, "Novel", D("41.00"), 4, 2, 2, 1, NOW),
        (9, "Lamp", D("10.00"), 1, 99, 1, 1, NOW),           # unknown category
        (10, "Rake", D("12.00"), 2, 3, None, 1, NOW),        # null seller
        (None, "Ghost", D("1.00"), 1, 1, 1, 1, NOW),         # null id
        (11, "Rake", D("12.00"), 2, 3, 2, None, NOW),        # null seq
        (12, "Spade", D("15.00"), 2, 3, 2, 1, NOW),          # insert
    ])
    merged = records.upsert_products(s.products, changes, s.categories, s.sellers)
    assert _statuses(merged.where("status != 'current'")) == sorted([
        (2, "duplicate_key"), (2, "duplicate_key"), (9, "missing_parent"), (10, "missing_parent"),
        (None, "null_key"), (11, "null_key"),
    ], key=_key)
    current = {r.id: r for r in records.current_rows(merged).collect()}
    assert sorted(current) == [1, 2, 3, 4, 12]
    assert current[1].price == D("230.00") and current[2].price == D("40.10")


def test_applying_the_same_batch_twice_changes_nothing(spark):
    s = hand_shop(spark)
    changes = _changes(spark, [(1, "Headphones", D("230.00"), 8, 1, 1, 2, NOW),
                               (12, "Spade", D("15.00"), 2, 3, 2, 1, NOW)])
    once = records.current_rows(records.upsert_products(s.products, changes, s.categories, s.sellers))
    twice = records.current_rows(records.upsert_products(once, changes, s.categories, s.sellers))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_merged_shop_keeps_valid_keys(spark):
    s = hand_shop(spark)
    changes = _changes(spark, [(12, "Spade", D("15.00"), 2, 3, 2, 1, NOW),
                               (13, "Bad", D("1.00"), 2, 77, 2, 1, NOW)])
    merged = records.current_rows(records.upsert_products(s.products, changes, s.categories, s.sellers))
    after = s.replace(products=merged)
    assert integrity.check_primary_keys(after).count() == 0
    assert integrity.check_foreign_keys(after).count() == 0


def test_order_feed_merge_casts_and_checks_customers(spark):
    s = hand_shop(spark)
    feed = spark.createDataFrame([
        (" 6", "1", "2025-01-01T10:00:00.5", "10.00", "card", 1, NOW),
        ("7", "99", "2025-01-01 10:00:00", "10.00", "card", 2, NOW),
        ("8", "1", "01.01.2025 10:00", "10.00", "card", 3, NOW),
        ("2", "1", "2024-02-01 00:00:00", "12,50", "card", 4, NOW),
        ("3", "2", "2024-02-29 12:00:00+03:00", "300.00", "wallet", 5, NOW),
    ], "id string, customer_id string, ordered_at string, total_amount string, payment_type string, "
       "seq bigint, received_at timestamp_ntz")
    merged = records.upsert_orders(s.shop_orders, s.customers, feed)
    assert _statuses(merged.where("status != 'current'")) == [(2, "bad_value"), (7, "missing_parent"),
                                                              (8, "bad_value")]
    current = {r.id: r for r in records.current_rows(merged).collect()}
    assert current[6].ordered_at == dt.datetime(2025, 1, 1, 10, 0, 0, 500000)
    assert current[3].payment_type == "wallet" and current[3].ordered_at == dt.datetime(2024, 2, 29, 12)
    assert current[2].total_amount == D("116.10")


def test_line_feed_may_reference_an_order_of_the_same_batch(spark):
    s = hand_shop(spark)
    orders = s.shop_orders.unionByName(
        spark.createDataFrame([(6, 1, NOW, D("5.00"), "card")], s.shop_orders.schema))
    feed = spark.createDataFrame([
        ("70", "6", "1", "1", "5.00", 1, NOW),
        ("71", "66", "1", "1", "5.00", 2, NOW),
        ("72", "6", "P-1", "1", "5.00", 3, NOW),
    ], "id string, order_id string, product_id string, quantity string, unit_price string, "
       "seq bigint, received_at timestamp_ntz")
    merged = records.upsert_order_lines(s.order_lines, s.products, orders, feed)
    assert _statuses(merged.where("status != 'current'")) == [(71, "missing_parent"), (72, "bad_value")]
    assert records.current_rows(merged).where(F.col("id") == 70).count() == 1


def test_delete_by_id_checks_every_child_table(spark):
    s = hand_shop(spark)
    ids = spark.createDataFrame([(2,), (4,)], "id bigint")
    got = {r.id: r.status for r in records.delete_by_id(s, "products", ids).collect()}
    assert got == {1: "kept", 2: "blocked", 3: "kept"}
    sellers = {r.id: r.status for r in records.delete_by_id(s, "sellers", spark.createDataFrame(
        [(3,), (1,)], "id bigint")).collect()}
    assert sellers == {1: "blocked", 2: "kept"}


def test_cast_to_table_uses_the_declared_types(spark):
    from orderlens.sources.loading import cast_to_table

    # Made-up export rows for the test.
    raw = spark.createDataFrame([("7", "Lamp", "12.505", "3", "1", "2"), ("x", "Mug", "1,5", "", "1", "2")],
                                "id string, name string, price string, stock string, category_id string, "
                                "seller_id string")
    got = [(r.id, r.price, r.stock, r.reject_column) for r in cast_to_table(raw, "products").collect()]
    assert got == [(7, D("12.51"), 3, None), (None, None, None, "id")]
