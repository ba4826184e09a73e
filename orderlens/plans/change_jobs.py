"""Jobs that follow what the change batches do to the shop: totals, versions, prices and stock."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import asof, totals
from orderlens.operators import customers as people
from orderlens.operators.records import Winners, batch_winners, order_winners, product_winners, put_in_place
from orderlens.operators.versions import changed_rows
from orderlens.schema import TABLES, Shop, read_shop, read_table, table_path
from orderlens.session import materialize
from orderlens.sources.storage import refuse_existing, write_table


def _winners(spark: SparkSession, source: str, shop: Shop) -> Winners:
    return batch_winners(shop, *(read_table(spark, source, name) for name in ("product_changes", "order_feed", "line_feed")))


def update_category_totals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store the monthly category sales, then bring them up to date with the batches by adding the difference.

    Returns old and new totals side by side, 0 where a month and category has
    no line on one side.
    """
    refuse_existing(spark, target)
    shop = read_shop(spark, source)
    stored = []
    for name in ("totals_before", "totals"):
        rows = totals.category_totals(shop) if not stored else totals.add_totals(
            stored[0], totals.totals_difference(shop, _winners(spark, source, shop))).where("lines > 0")
        write_table(rows, table_path(target, name))
        stored.append(spark.read.schema(totals.CATEGORY_TOTALS).parquet(table_path(target, name)))
    old, new = stored
    units, money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")
    old = old.select(*totals.KEYS, F.col("units_sold").alias("old_units"), F.col("revenue").alias("old_revenue"))
    return old.join(new, totals.KEYS, "full").select(
        *totals.KEYS, F.coalesce("old_units", units).alias("old_units"), F.coalesce("old_revenue", money).alias("old_revenue"),
        F.coalesce("units_sold", units).alias("units_sold"), F.coalesce("revenue", money).alias("revenue"))


COMPARED = ("customers", "products", "shop_orders")


def compare_shop_versions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store the shop before and after its product and order batches and the merging of customers, and compare.

    Returns the rows that differ, as `changed_rows` lists them, for customers,
    products and orders.
    """
    refuse_existing(spark, target)
    before, after = f"{target.rstrip('/')}/before", f"{target.rstrip('/')}/after"
    shop = read_shop(spark, source)
    products = product_winners(shop, read_table(spark, source, "product_changes"))
    orders = order_winners(shop, read_table(spark, source, "order_feed"))
    duplicates = materialize(people.duplicate_customers(shop.customers))
    changed = {
        "customers": people.merge_customers(shop.customers, duplicates),
        "products": put_in_place(shop.products, products),
        "shop_orders": people.move_orders(put_in_place(shop.shop_orders, orders), duplicates),
    }
    found = []
    for name in COMPARED:
        write_table(shop.table(name), table_path(before, name))
        write_table(changed[name], table_path(after, name))
        versions = (spark.read.schema(TABLES[name]).parquet(table_path(folder, name)) for folder in (before, after))
        found.append(changed_rows(*versions, name))
    return reduce(DataFrame.unionByName, found)


def price_when_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Each line after the feeds beside the catalogue price in force when it was ordered."""
    shop = read_shop(spark, source)
    winners = _winners(spark, source, shop)
    return asof.price_when_ordered(
        shop.products, read_table(spark, source, "product_changes"),
        put_in_place(shop.shop_orders, winners.shop_orders), put_in_place(shop.order_lines, winners.order_lines))


def allocate_stock(spark: SparkSession, source: str) -> DataFrame:
    """Share out stock among the feed's lines that are new to the shop."""
    shop = read_shop(spark, source)
    winners = _winners(spark, source, shop)
    new_lines = winners.order_lines.join(shop.order_lines.select("id"), "id", "left_anti")
    return asof.allocate_stock(shop.products, put_in_place(shop.shop_orders, winners.shop_orders), new_lines)
