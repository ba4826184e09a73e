"""Streams give the batch answer after several micro-batches and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import records, reports
from orderlens.schema import read_shop, read_table
from orderlens.session import new_folder
from orderlens.streaming import aggregates, ingest
from tests.oracle import rows_of


def _land_in_two_rounds(df, landing, column, run):
    """Land the first half, run; land the rest, run again on the same checkpoint."""
    median = df.approxQuantile(column, [0.5], 0.001)[0]
    first = F.coalesce(F.col(column) <= median, F.lit(True))
    df.where(first).repartition(3).write.mode("append").parquet(landing)
    run()
    df.where(~first).repartition(3).write.mode("append").parquet(landing)
    return run()


def test_category_sales_stream_equals_batch_with_resent_lines(spark, sf001):
    shop = read_shop(spark, sf001)
    # Lines of the second half are sent again, so repeats cross micro-batches.
    resent = shop.order_lines.unionByName(shop.order_lines.where(F.col("id") % 7 == 0))
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    got = _land_in_two_rounds(
        resent, landing, "id",
        lambda: aggregates.stream_sales_by_category(spark, landing, shop.products, shop.categories, work))
    want = reports.sales_by_category(shop.order_lines, shop.products, shop.categories)
    assert rows_of(got) == rows_of(want)


def test_monthly_counts_stream_counts_late_orders_in_their_month(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    # Landing by customer mixes old and new months in every micro-batch.
    got = _land_in_two_rounds(
        orders, landing, "customer_id",
        lambda: aggregates.stream_monthly_order_counts(spark, landing, work))
    assert rows_of(got) == rows_of(reports.monthly_order_counts(orders))


def test_order_feed_stream_equals_batch_upsert(spark, odd):
    shop = read_shop(spark, odd)
    feed = read_table(spark, odd, "order_feed")
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    got = _land_in_two_rounds(
        feed, landing, "seq",
        lambda: ingest.stream_order_feed_ingest(spark, landing, shop.shop_orders, shop.customers, work))
    want = records.current_rows(records.upsert_orders(shop.shop_orders, shop.customers, feed))
    assert rows_of(got) == rows_of(want)


def test_line_feed_stream_equals_batch_upsert(spark, odd):
    shop = read_shop(spark, odd)
    order_feed = read_table(spark, odd, "order_feed")
    line_feed = read_table(spark, odd, "line_feed")
    orders = records.current_rows(records.upsert_orders(shop.shop_orders, shop.customers, order_feed))
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    got = _land_in_two_rounds(
        line_feed, landing, "seq",
        lambda: ingest.stream_line_feed_ingest(spark, landing, shop.order_lines, shop.products, orders, work))
    want = records.current_rows(records.upsert_order_lines(shop.order_lines, shop.products, orders, line_feed))
    assert rows_of(got) == rows_of(want)


def test_late_order_report_does_not_depend_on_batches(spark, sf001):
    feed = read_table(spark, sf001, "order_feed")
    landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
    got = _land_in_two_rounds(feed, landing, "seq",
                              lambda: aggregates.stream_late_order_report(spark, landing, work))
    assert rows_of(got) == rows_of(aggregates.late_order_counts(feed))
    assert sum(r.feed_rows for r in got.collect()) == feed.count()
