"""Monthly category sales kept current by differences.

Stored totals change by what a batch adds and withdraws. Only lines that a
batch can affect are counted: changed lines, and all lines of a changed order
or product. Their sales before the batch are taken off the totals, and their
sales after it are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import distinct_lines, line_amount, month_start, revenue_sum, units_sum
from orderlens.operators.joins import look_up
from orderlens.operators.records import MERGED_TABLES_CTES, Winners, put_in_place
from orderlens.schema import Shop

CATEGORY_TOTALS = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("category_id", T.LongType()),
    # How many lines a total stands on; one without lines is no longer listed.
    T.StructField("lines", T.LongType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
KEYS = ["order_month", "category_id"]


def category_totals(shop: Shop) -> DataFrame:
    """Lines, units and revenue per order month and category; repeated lines count once."""
    months = shop.shop_orders.where(F.col("ordered_at").isNotNull()).select(
        F.col("id").alias("order_id"), month_start("ordered_at").alias("order_month"))
    # Sales shrink to a row per month and product before they meet the catalogue.
    per_product = look_up(distinct_lines(shop.order_lines), months, "order_id", "inner").groupBy("order_month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), units_sum().alias("units_sold"), revenue_sum(line_amount()).alias("revenue"))
    categories = shop.products.select(F.col("id").alias("product_id"), "category_id").join(
        shop.categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    return per_product.join(categories, "product_id").groupBy(*KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def affected_lines(order_lines: DataFrame, winners: Winners) -> DataFrame:
    """The lines whose sales a batch may change: replaced ones, and those of a changed order or product."""
    marked = order_lines
    for column, changed in (("id", winners.order_lines), ("order_id", winners.shop_orders), ("product_id", winners.products)):
        marked = marked.join(changed.select(F.col("id").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    return marked.where("_id IS NOT NULL OR _order_id IS NOT NULL OR _product_id IS NOT NULL").select(*order_lines.columns)


def totals_difference(shop: Shop, winners: Winners) -> DataFrame:
    """What a batch adds to the category totals; withdrawn sales are negative."""
    before = affected_lines(shop.order_lines, winners)
    after = shop.replace(
        products=put_in_place(shop.products, winners.products),
        shop_orders=put_in_place(shop.shop_orders, winners.shop_orders),
        order_lines=put_in_place(before, winners.order_lines))
    measures = CATEGORY_TOTALS.fieldNames()[2:]
    withdrawn = category_totals(shop.replace(order_lines=before)).select(
        *KEYS, *[(-F.col(m)).alias(m) for m in measures])
    return add_totals(category_totals(after), withdrawn)


def add_totals(totals: DataFrame, difference: DataFrame) -> DataFrame:
    """The sums of two tables of totals."""
    fields = CATEGORY_TOTALS.fields[2:]
    return totals.unionByName(difference).groupBy(*KEYS).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in fields])


CATEGORY_TOTALS_CHANGE_SQL = MERGED_TABLES_CTES + """,
old_totals AS (
  SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month, p.category_id,
         COALESCE(SUM(l.quantity), 0) AS units, COALESCE(SUM(l.quantity * l.unit_price), 0) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON o.id = l.order_id
  JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
  WHERE o.ordered_at IS NOT NULL GROUP BY 1, 2),
new_totals AS (
  SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month, p.category_id,
         COALESCE(SUM(l.quantity), 0) AS units, COALESCE(SUM(l.quantity * l.unit_price), 0) AS revenue
  FROM (SELECT DISTINCT * FROM l_cur) l JOIN o_cur o ON o.id = l.order_id
  JOIN p_cur p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
  WHERE o.ordered_at IS NOT NULL GROUP BY 1, 2)
SELECT order_month, category_id, COALESCE(a.units, 0) AS old_units, COALESCE(a.revenue, 0) AS old_revenue,
       COALESCE(b.units, 0) AS units_sold, COALESCE(b.revenue, 0) AS revenue
FROM old_totals a FULL JOIN new_totals b USING (order_month, category_id)
"""
