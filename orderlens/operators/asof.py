"""Joins and running sums along time, cut into slices so that a hot product is shared by many tasks.

Rows of a product are ordered within a slice of time. What earlier slices hand
on is worked out on a table with one row per product and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import distinct_lines, month_start
from orderlens.operators.joins import look_up
from orderlens.operators.records import MERGED_TABLES_CTES
from orderlens.operators.timeseries import product_price_history
from orderlens.session import store


def price_when_ordered(
    products: DataFrame, product_changes: DataFrame, shop_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Each order line beside the catalogue price its product had when the order was placed.

    Of the price versions in force at that time the last in version order
    counts, even if it came into force before others. The price is null without
    an order time, before a product's first version, and if the version has none.
    """
    versions = product_price_history(products, product_changes)
    base = products.select(F.col("id").alias("product_id"), F.struct(F.col("price")).alias("base"))
    # The catalogue row is in force from the beginning, so only changes need their place in time.
    changes = versions.where(F.col("valid_from").isNotNull()).select(
        "product_id", F.col("valid_from").alias("at"), F.struct("seq", "price").alias("version"))
    times = shop_orders.select(F.col("id").alias("order_id"), "ordered_at")
    lines = look_up(distinct_lines(order_lines).select(F.col("id").alias("line_id"), "order_id", "product_id", "unit_price"),
                    times, "order_id")
    first = changes.groupBy("product_id").agg(F.min("at").alias("first_change"))
    # Stored once: lines from before and after their product's first change go separate ways from here.
    lines = store(lines.join(base, "product_id", "left").join(first, "product_id", "left"), "priced-lines")
    late = F.coalesce(F.col("ordered_at") >= F.col("first_change"), F.lit(False))
    placed = lines.where(late).select(
        "product_id", F.col("ordered_at").alias("at"), F.lit(None).cast(changes.schema["version"].dataType).alias("version"),
        F.struct("line_id", "unit_price").alias("line"))
    events = changes.withColumn("line", F.lit(None).cast(placed.schema["line"].dataType)).unionByName(placed).withColumn(
        "slice", month_start("at"))
    in_slice = Window.partitionBy("product_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    slices = events.groupBy("product_id", "slice").agg(F.max("version").alias("last"))
    before = Window.partitionBy("product_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("product_id", "slice", F.max("last").over(before).alias("carried"))
    # The greatest version so far is the one with the highest seq.
    found = events.withColumn("own", F.max("version").over(in_slice)).where(F.col("line").isNotNull()).join(
        carried, ["product_id", "slice"]).select(
        F.col("line.line_id").alias("line_id"), "product_id", F.col("at").alias("ordered_at"),
        F.col("line.unit_price").alias("unit_price"), F.greatest("own", "carried")["price"].alias("catalog_price"))
    early = lines.where(~late).select("line_id", "product_id", "ordered_at", "unit_price",
                                      F.when(F.col("ordered_at").isNotNull(), F.col("base.price")).alias("catalog_price"))
    return early.unionByName(found).withColumn("difference", (F.col("unit_price") - F.col("catalog_price")).cast("decimal(19,2)"))


PRICE_WHEN_ORDERED_SQL = MERGED_TABLES_CTES + """,
v AS (SELECT id, 0 AS is_change, CAST(0 AS BIGINT) AS seq, price, TIMESTAMP '0001-01-01' AS valid_from FROM products
      UNION ALL SELECT id, 1, seq, price, changed_at FROM (
        SELECT * FROM product_changes WHERE id IS NOT NULL AND seq IS NOT NULL
        QUALIFY COUNT(*) OVER (PARTITION BY id, seq) = 1)),
l AS (SELECT DISTINCT l.id AS line_id, l.product_id, o.ordered_at, l.unit_price
      FROM l_cur l LEFT JOIN o_cur o ON o.id = l.order_id),
m AS (SELECT l.*, v.price AS catalog_price FROM l LEFT JOIN v ON v.id = l.product_id AND v.valid_from <= l.ordered_at
      QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY v.is_change DESC NULLS LAST, v.seq DESC) = 1)
SELECT line_id, product_id, ordered_at, unit_price, catalog_price, unit_price - catalog_price AS difference FROM m
"""


def allocate_stock(products: DataFrame, shop_orders: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Share out each product's stock among new lines in the order they were placed.

    A line gets what it asks for or all that is left. Lines of orders without a
    time come last; lines placed at the same time are served by id. Null and
    negative stock or quantities count as 0.
    """
    def at_least_zero(column: str):
        return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("bigint")

    stock = products.select(F.col("id").alias("product_id"), at_least_zero("stock").alias("stock"))
    times = shop_orders.select(F.col("id").alias("order_id"), "ordered_at")
    lines = new_lines.join(times, "order_id", "left").select(
        F.col("id").alias("line_id"), "product_id", "quantity", at_least_zero("quantity").alias("wanted"), "ordered_at",
        F.coalesce(F.col("ordered_at").cast("date"), F.lit("9999-12-31").cast("date")).alias("day"))
    days = lines.groupBy("product_id", "day").agg(F.sum("wanted").alias("day_wanted"))
    nothing = F.lit(0).cast("bigint")
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.coalesce(F.sum("day_wanted").over(earlier), nothing).alias("before_day"))
    same_day = Window.partitionBy("product_id", "day").orderBy(F.asc_nulls_last("ordered_at"), "line_id").rowsBetween(
        Window.unboundedPreceding, -1)
    queued = lines.withColumn("before", F.coalesce(F.sum("wanted").over(same_day), nothing)).join(
        days, ["product_id", "day"]).join(stock, "product_id", "left")
    left = F.greatest(F.coalesce("stock", nothing) - F.col("before_day") - F.col("before"), nothing)
    return queued.withColumn("given", F.least("wanted", left)).select(
        "line_id", "product_id", "quantity", F.col("given").cast("int").alias("allocated"),
        (F.col("wanted") - F.col("given")).cast("int").alias("missing"))


ALLOCATED_STOCK_SQL = MERGED_TABLES_CTES + """,
q AS (SELECT l.id AS line_id, l.product_id, l.quantity, GREATEST(COALESCE(l.quantity, 0), 0) AS wanted,
             GREATEST(COALESCE(p.stock, 0), 0) AS stock,
             SUM(GREATEST(COALESCE(l.quantity, 0), 0)) OVER (
               PARTITION BY l.product_id ORDER BY o.ordered_at NULLS LAST, l.id ROWS UNBOUNDED PRECEDING) AS asked
      FROM l_w l JOIN products p ON p.id = l.product_id JOIN o_cur o ON o.id = l.order_id
      WHERE l.id NOT IN (SELECT id FROM order_lines)),
g AS (SELECT *, LEAST(wanted, GREATEST(stock - (asked - wanted), 0)) AS given FROM q)
SELECT line_id, product_id, quantity, CAST(given AS INTEGER) AS allocated, CAST(wanted - given AS INTEGER) AS missing FROM g
"""
