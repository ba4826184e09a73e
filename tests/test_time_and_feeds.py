"""Time differences without the session's time zone, hot parents, and what a feed ingest stores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import joins
from orderlens.schema import ORDERS, read_shop, read_table
from orderlens.session import new_folder
from orderlens.streaming import aggregates, ingest


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_day_less_five_minutes_is_not_late(spark, zone):
    feed = spark.createDataFrame(
        [("2024-03-09 12:00:00", dt.datetime(2024, 3, 10, 11, 55)), ("2024-03-09 12:00:00", dt.datetime(2024, 3, 10, 12, 1))],
        "ordered_at string, received_at timestamp_ntz")
    (day,) = aggregates.late_order_counts(feed).collect()
    assert (day.feed_rows, day.late_rows, day.bad_time_rows) == (2, 1, 0)


def test_parents_with_and_without_children(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b")], "key long, name string")
    children = spark.createDataFrame([(1, 10), (1, 11), (3, 12)], "key long, child long")
    rows = {tuple(r) for r in joins.with_children(parents, children, "key").collect()}
    assert rows == {(1, "a", 10), (1, "a", 11), (2, "b", None)}


def test_feed_ingest_quarantines_every_reason(spark, odd):
    shop = read_shop(spark, odd)
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    read_table(spark, odd, "order_feed").write.parquet(landing)
    got = ingest.stream_order_feed_ingest(spark, landing, shop.shop_orders, shop.customers, work)
    reasons = {r.reason for r in ingest.quarantine(spark, work, ORDERS).select("reason").distinct().collect()}
    assert reasons == {"bad_value", "null_key", "duplicate_key", "missing_parent"}
    again = ingest.stream_order_feed_ingest(spark, landing, shop.shop_orders, shop.customers, work)
    assert again.count() == got.count()
    assert got.where(F.col("id").isNull()).count() == shop.shop_orders.where(F.col("id").isNull()).count()
