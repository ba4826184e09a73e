"""Write-once storage, clustered layout and lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.schema import read_table
from orderlens.sources.storage import (
    TargetExistsError,
    cluster_table,
    deduplicate_order_lines,
    lookup,
    store_tables,
    stored_row_counts,
)
from tests.handshop import hand_shop


def test_store_tables_round_trip_including_an_empty_table(spark, scratch):
    s = hand_shop(spark, sellers=[])
    stored = store_tables(spark, s, scratch)
    counts = {r.table_name: r.row_count for r in stored_row_counts(stored).collect()}
    assert counts == {"categories": 4, "sellers": 0, "products": 4, "customers": 4,
                      "shop_orders": 5, "order_lines": 6}
    assert stored.customers.schema == s.customers.schema
    assert sorted(map(tuple, stored.products.collect())) == sorted(map(tuple, s.products.collect()))


def test_store_tables_refuses_an_existing_folder(spark, scratch):
    s = hand_shop(spark)
    store_tables(spark, s, scratch)
    with pytest.raises(TargetExistsError):
        store_tables(spark, s, scratch)


def test_cluster_table_keeps_rows_and_lookups(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    clustered = cluster_table(spark, orders, scratch)
    assert clustered.count() == orders.count()
    assert clustered.drop("order_month").subtract(orders).count() == 0
    cols = ["id", "customer_id", "ordered_at", "payment_type"]
    lo, hi = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1)
    before = lookup(orders, "ordered_at", between=(lo, hi), columns=cols)
    after = lookup(clustered, "ordered_at", between=(lo, hi), columns=cols)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    keys_before = lookup(orders, "customer_id", values=[42, 1, 3, 99], columns=["id"])
    keys_after = lookup(clustered, "customer_id", values=[42, 1, 3, 99], columns=["id"])
    assert sorted(keys_before.collect()) == sorted(keys_after.collect())
    jvm = spark.sparkContext._jvm
    plan = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        after._jdf.queryExecution(), "formatted")
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2024-11-01" in partition_filters and "<= 2024-11-01" in partition_filters
    assert "GreaterThanOrEqual(ordered_at" in plan


def test_range_lookup_is_half_open(spark):
    s = hand_shop(spark)
    got = lookup(s.shop_orders, "ordered_at", between=("2024-01-31 23:59:59", "2024-02-01 00:00:00"),
                 columns=["id"]).collect()
    assert [r.id for r in got] == [1]


def test_deduplicate_keeps_every_distinct_line_once(spark, scratch):
    from tests.handshop import ROWS

    s = hand_shop(spark, order_lines=ROWS["order_lines"] + ROWS["order_lines"][:2])
    out = deduplicate_order_lines(spark, s.order_lines, scratch)
    assert out.count() == 6 and out.select("id").distinct().count() == 6


def test_layout_table_keeps_rows_and_refuses_existing(spark, scratch):
    s = hand_shop(spark)
    from orderlens.sources.storage import layout_table

    layout_table(spark, s.order_lines, scratch, sort_by=["order_id"], bloom_filter_on=["id"])
    back = spark.read.schema(s.order_lines.schema).parquet(scratch)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, s.order_lines.collect()))
    with pytest.raises(TargetExistsError):
        layout_table(spark, s.order_lines, scratch)


def test_report_refresh_stores_the_four_reports(spark, sf001, scratch):
    import datetime as dt

    from orderlens.operators import reports
    from orderlens.plans.batch_jobs import report_refresh
    from orderlens.schema import read_shop

    day = dt.date(2025, 1, 8)
    summary = {r.report_name: r for r in report_refresh(spark, sf001, scratch, day).collect()}
    assert set(summary) == {"best_selling_products", "top_customers_by_orders", "sales_by_category",
                            "monthly_order_counts"}
    s = read_shop(spark, sf001)
    live = reports.sales_by_category(s.order_lines, s.products, s.categories)
    stored = spark.read.parquet(summary["sales_by_category"].path)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, live.collect()))
    assert summary["sales_by_category"].row_count == live.count()
    with pytest.raises(TargetExistsError):
        report_refresh(spark, sf001, scratch, day)
