"""Jobs that write new versions of the shop's tables.

Each job reads a shop folder, computes the next tables as DataFrames and
writes them under a target folder that must not exist yet. Intermediate
results that later steps depend on are written first and read back, which
cuts the lineage: a lost executor recomputes from the stored table instead of
replaying the whole job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators import integrity, records, reports
from orderlens.schema import ORDER_LINES, ORDERS, PRODUCTS, TABLES, Shop, read_shop, read_table, table_path
from orderlens.sources.storage import (
    refuse_existing,
    store_tables,
    stored_row_counts,
    with_declared_types,
    write_table,
)


def load_shop_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create the shop: type the six tables, store them under a new folder, then check them.

    One row per table: rows_stored, key_violations (rows of the primary key
    check) and reference_violations (rows of the foreign key check).
    """
    refuse_existing(spark, target)
    typed = Shop(**{name: with_declared_types(read_table(spark, source, name), schema)
                    for name, schema in TABLES.items()})
    stored = store_tables(spark, typed, target)
    counts = stored_row_counts(stored).withColumnRenamed("row_count", "rows_stored")
    keys = integrity.check_primary_keys(stored).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("key_violations")
    )
    refs = integrity.check_foreign_keys(stored).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("reference_violations")
    )
    return (
        counts.join(keys, "table_name", "left")
        .join(refs, "table_name", "left")
        .select(
            "table_name",
            "rows_stored",
            F.coalesce("key_violations", F.lit(0).cast("bigint")).alias("key_violations"),
            F.coalesce("reference_violations", F.lit(0).cast("bigint")).alias("reference_violations"),
        )
    )


def _split_merge(spark: SparkSession, merged: DataFrame, table_folder: str, quarantine_folder: str,
                 schema: StructType) -> DataFrame:
    """Write the current rows and the rejected rows of a merge; return the stored table."""
    write_table(records.current_rows(merged).select(*schema.fieldNames()), table_folder)
    write_table(merged.where(F.col("status") != "current").withColumnRenamed("status", "reason"),
                quarantine_folder)
    return spark.read.schema(schema).parquet(table_folder)


def apply_catalog_changes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the product change batch; store merged products and the rejected changes."""
    refuse_existing(spark, target)
    s = read_shop(spark, source)
    changes = read_table(spark, source, "product_changes")
    merged = records.upsert_products(s.products, changes, s.categories, s.sellers)
    return _split_merge(
        spark, merged, table_path(target, "products"),
        table_path(target, "product_changes_rejected"), PRODUCTS,
    )


def record_order_batch(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Record the order and line feeds: merge headers, then lines, then reduce stock.

    Writes shop_orders, order_lines and products (plus the quarantined feed
    rows) under `target` and returns the stored order lines. Stock is reduced
    only by accepted feed lines whose id was not in order_lines before, so
    running the batch again on its own output changes nothing.
    """
    refuse_existing(spark, target)
    s = read_shop(spark, source)
    order_feed = read_table(spark, source, "order_feed")
    line_feed = read_table(spark, source, "line_feed")

    merged_orders = records.upsert_orders(s.shop_orders, s.customers, order_feed)
    orders = _split_merge(
        spark, merged_orders, table_path(target, "shop_orders"),
        table_path(target, "order_feed_rejected"), ORDERS,
    )
    merged_lines = records.upsert_order_lines(s.order_lines, s.products, orders, line_feed)
    lines = _split_merge(
        spark, merged_lines, table_path(target, "order_lines"),
        table_path(target, "line_feed_rejected"), ORDER_LINES,
    )
    # Stored lines whose id was not there before are exactly the newly
    # inserted feed lines; edits of existing lines leave stock alone.
    new_lines = lines.join(s.order_lines.select("id"), "id", "left_anti")
    stock = records.adjust_stock(s.products, new_lines).withColumn("stock", F.col("stock").cast("int"))
    write_table(stock.select(*PRODUCTS.fieldNames()), table_path(target, "products"))
    for name in ("categories", "sellers", "customers"):
        write_table(s.table(name), table_path(target, name))
    return lines


NAMED_REPORTS = ("best_selling_products", "top_customers_by_orders", "sales_by_category",
                 "monthly_order_counts")


def report_refresh(spark: SparkSession, source: str, target_root: str,
                   run_date: dt.date | None = None) -> DataFrame:
    """Recompute the four named reports and store each under a dated folder.

    Returns report_name, report_date, path and row_count of each stored report.
    """
    run_date = run_date or dt.date.today()
    folder = f"{target_root.rstrip('/')}/{run_date.isoformat()}"
    refuse_existing(spark, folder)
    s = read_shop(spark, source)
    built = {
        "best_selling_products": reports.best_selling_products(s.order_lines, s.products),
        "top_customers_by_orders": reports.top_customers_by_orders(s.shop_orders, s.customers),
        "sales_by_category": reports.sales_by_category(s.order_lines, s.products, s.categories),
        "monthly_order_counts": reports.monthly_order_counts(s.shop_orders),
    }
    frames = []
    for name in NAMED_REPORTS:
        path = f"{folder}/{name}.parquet"
        write_table(built[name].coalesce(1), path)
        frames.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report_name"),
                F.lit(run_date).alias("report_date"),
                F.lit(path).alias("path"),
                "row_count",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _load_summary_sql() -> str:
    from orderlens.operators.integrity import CHECK_FOREIGN_KEYS_SQL, CHECK_PRIMARY_KEYS_SQL
    from orderlens.sources.storage import TABLE_ROW_COUNTS_SQL

    return f"""
WITH n AS ({TABLE_ROW_COUNTS_SQL}),
k AS (SELECT table_name, COUNT(*) AS c FROM ({CHECK_PRIMARY_KEYS_SQL}) GROUP BY table_name),
r AS (SELECT table_name, COUNT(*) AS c FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY table_name)
SELECT n.table_name, n.row_count AS rows_stored, COALESCE(k.c, 0) AS key_violations,
       COALESCE(r.c, 0) AS reference_violations
FROM n LEFT JOIN k USING (table_name) LEFT JOIN r USING (table_name)
"""


# SQL stating the expected result of the load summary: stored rows and key findings per table.
LOAD_SUMMARY_SQL = _load_summary_sql()
