"""Reports kept current while their input arrives as a stream.

The stateful part runs in Spark's state store: per-month counts, per-product
totals, per-day feed counts. No watermark is set, so rows that arrive late
still count in their own group; the group keys (months, products, days) are
bounded by the calendar and the catalogue, not by the number of rows. Line
ids are deduplicated in state, so a line sent again in a later micro-batch
counts once. After each micro-batch the full report is written to its own
epoch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import casts
from orderlens.functions.columns import line_amount, month_start
from orderlens.operators.reports import dimension_sales, top_sellers
from orderlens.schema import ORDER_FEED, ORDER_LINES, ORDERS
from orderlens.streaming.runner import latest_epoch, read_stream, run_to_end, write_epoch

MONTHLY_COUNTS = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("order_count", T.LongType()),
])
CATEGORY_SALES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
BEST_SELLERS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("units_sold", T.LongType()),
])
LATE_ORDERS = T.StructType([
    T.StructField("received_date", T.DateType()),
    T.StructField("feed_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("bad_time_rows", T.LongType()),
])


def stream_monthly_order_counts(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Orders per calendar month over an order table read as a stream."""
    orders = read_stream(spark, source, ORDERS)
    counts = orders.groupBy(month_start("ordered_at").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    result = f"{work}/result"
    run_to_end(counts, f"{work}/checkpoint", lambda df, b: write_epoch(df, result, b), "complete")
    return latest_epoch(spark, result, MONTHLY_COUNTS)


def _product_totals_stream(spark: SparkSession, source: str) -> DataFrame:
    lines = read_stream(spark, source, ORDER_LINES).dropDuplicates(["id"])
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
            F.sum(line_amount()).alias("revenue"),
        )
        .select(
            "product_id",
            F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
            F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
        )
    )


def stream_sales_by_category(
    spark: SparkSession, source: str, products: DataFrame, categories: DataFrame, work: str
) -> DataFrame:
    """Units and revenue per category while order lines arrive as a stream.

    The stream keeps one total per product; each micro-batch rolls them up to
    the products' current categories, listing unsold categories with zeros.
    """
    result = f"{work}/result"

    def on_batch(sold: DataFrame, batch_id: int) -> None:
        report = dimension_sales(sold, products, categories, "category_id", "category_id", "category_name")
        write_epoch(report, result, batch_id)

    run_to_end(_product_totals_stream(spark, source), f"{work}/checkpoint", on_batch, "complete")
    return latest_epoch(spark, result, CATEGORY_SALES)


def stream_best_selling_products(
    spark: SparkSession, source: str, products: DataFrame, work: str, n: int = 10
) -> DataFrame:
    """The n best-selling products by units while order lines arrive as a stream."""
    result = f"{work}/result"

    def on_batch(sold: DataFrame, batch_id: int) -> None:
        write_epoch(top_sellers(sold, products, n), result, batch_id)

    run_to_end(_product_totals_stream(spark, source), f"{work}/checkpoint", on_batch, "complete")
    return latest_epoch(spark, result, BEST_SELLERS)


def late_order_counts(feed: DataFrame) -> DataFrame:
    """Per arrival day: feed rows, rows placed more than a day before arrival, bad times.

    The order time is cast as the order merge casts it; a null or unreadable
    time counts as a bad time and never as late.
    """
    ordered_at, _ = casts.to_wallclock(F.col("ordered_at"))
    late = F.expr("received_at - _ordered_at > interval 24 hours")
    return (
        feed.select(ordered_at.alias("_ordered_at"), "received_at")
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("feed_rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.count(F.when(F.col("_ordered_at").isNull(), 1)).alias("bad_time_rows"),
        )
    )


def stream_late_order_report(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Late and unreadable order times per arrival day, over the order feed as a stream."""
    feed = read_stream(spark, source, ORDER_FEED)
    result = f"{work}/result"
    run_to_end(late_order_counts(feed), f"{work}/checkpoint",
               lambda df, b: write_epoch(df, result, b), "complete")
    return latest_epoch(spark, result, LATE_ORDERS)


LATE_ORDERS_PER_DAY_SQL = r"""
WITH t AS (SELECT received_at, regexp_replace(ordered_at, '^\s+|\s+$', '', 'g') AS t_time FROM order_feed),
c AS (SELECT received_at,
        CASE WHEN regexp_full_match(t_time, '([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:?[0-9]{2})?')
             THEN TRY_CAST(regexp_extract(t_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
                           regexp_extract(t_time, '[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1) AS TIMESTAMP)
        END AS ordered_at FROM t)
SELECT CAST(received_at AS DATE) AS received_date, COUNT(*) AS feed_rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ordered_at) > 86400000000) AS late_rows,
       COUNT(*) FILTER (WHERE ordered_at IS NULL) AS bad_time_rows
FROM c GROUP BY 1
"""
