"""Monthly demand per product, forecast from the orders before the month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import distinct_lines, month_start
from orderlens.operators.joins import look_up

# Months of sales that a product's share of demand is learnt from.
SHARE_MONTHS = 24


def monthly_units(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units per product and order month, from lines whose order has a time."""
    orders = shop_orders.where(F.col("ordered_at").isNotNull()).select(
        F.col("id").alias("order_id"), month_start("ordered_at").alias("order_month"))
    lines = distinct_lines(order_lines).where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", F.col("quantity").cast("bigint").alias("quantity"))
    return look_up(lines, orders, "order_id", "inner").groupBy("product_id", "order_month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("units"))


def product_demand_forecast(
    products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, forecast_month: dt.date
) -> DataFrame:
    """Each product's forecast units for a month, beside the units of the month before and the actual ones.

    Demand for the whole shop is that of the same month a year earlier, scaled
    by how much the last twelve months sold compared with the twelve before;
    without such a history it is the average month of the last year. A product
    gets its share of it, as sold in the last two years. Single products sell
    too few units for a seasonal pattern of their own, and one bulk order would
    dominate a shorter window. Only earlier months enter the forecast.
    """
    month = F.lit(forecast_month.replace(day=1)).cast("date")
    age = F.months_between(month, F.col("order_month")).cast("int")
    sold = monthly_units(shop_orders, order_lines).withColumn("age", age)

    def units(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col("units"))), F.lit(0).cast("bigint"))

    per_product = sold.where(F.col("age").between(0, SHARE_MONTHS)).groupBy("product_id").agg(
        units(0, 0).alias("actual_units"), units(1, 1).alias("previous_units"),
        units(12, 12).alias("_year_ago"), units(1, 12).alias("_last_year"), units(13, 24).alias("_year_before"),
        units(1, SHARE_MONTHS).alias("_recent"))
    known = products.select("id").join(per_product, F.col("id") == F.col("product_id"), "left").select(
        F.col("id").alias("product_id"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in per_product.columns if c != "product_id"])
    # Returns can outnumber sales; such a product is expected to sell nothing.
    share = F.greatest(F.col("_recent"), F.lit(0))
    shop = known.agg(F.sum("_year_ago").cast("double").alias("a"), F.sum("_last_year").alias("b"),
                     F.sum("_year_before").alias("c"), F.sum(share).alias("shares"))
    demand = F.when((F.col("a") > 0) & (F.col("b") > 0) & (F.col("c") > 0), F.col("a") * F.col("b") / F.col("c")).otherwise(
        F.greatest(F.col("b"), F.lit(0)) / 12)
    per_share = shop.select(F.when(F.col("shares") > 0, demand / F.col("shares")).otherwise(0.0).alias("_per_share"))
    # One row of totals, so the join with it is a broadcast of constant size.
    return known.join(F.broadcast(per_share)).select(
        "product_id", (share * F.col("_per_share")).cast("double").alias("forecast_units"),
        "previous_units", "actual_units")


# Units of each product in November and December 2024.
PRODUCT_UNITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT l.product_id, date_trunc('month', o.ordered_at) AS m, SUM(l.quantity) AS units
      FROM l JOIN shop_orders o ON o.id = l.order_id GROUP BY ALL)
SELECT p.id AS product_id,
       CAST(COALESCE(SUM(units) FILTER (WHERE m = DATE '2024-11-01'), 0) AS BIGINT) AS previous_units,
       CAST(COALESCE(SUM(units) FILTER (WHERE m = DATE '2024-12-01'), 0) AS BIGINT) AS actual_units
FROM products p LEFT JOIN u ON u.product_id = p.id GROUP BY p.id
"""
