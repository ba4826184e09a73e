"""Monitoring of incoming change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import records
from orderlens.schema import Shop


def feed_reject_summary(
    shop: Shop, order_feed: DataFrame, line_feed: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Rejected rows per feed and reason, as the merges classify them."""
    orders = records.upsert_orders(shop.shop_orders, shop.customers, order_feed)
    lines = records.upsert_order_lines(
        shop.order_lines, shop.products,
        records.merged_order_ids(shop.shop_orders, shop.customers, order_feed), line_feed,
    )
    products = records.upsert_products(
        shop.products, product_changes, shop.categories, shop.sellers
    )
    frames = []
    for feed, merged in (("order_feed", orders), ("line_feed", lines), ("product_changes", products)):
        frames.append(
            merged.where(F.col("status") != "current")
            .groupBy(F.col("status").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(feed).alias("feed"), "reason", "rejected_rows")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
