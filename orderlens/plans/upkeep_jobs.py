"""Jobs that repair or trim the shop's tables and write the result to a new folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers as people
from orderlens.operators import records, validity
from orderlens.schema import CUSTOMERS, ORDER_LINES, ORDERS, TABLES, read_shop, read_table, table_path
from orderlens.session import materialize
from orderlens.sources.export import DATABASE_NAMES, load_lines
from orderlens.sources.loading import load_table
from orderlens.sources.ranges import RANGE_WIDTH, RangeTable, range_number, touched_ranges
from orderlens.sources.storage import refuse_existing, with_declared_types, write_table

ANONYMIZE_BEFORE = "2023-01-01 00:00:00"


def quarantine_path(target: str, table: str) -> str:
    """Where a job keeps the rows of a table that it set aside."""
    return table_path(f"{target.rstrip('/')}/quarantine", table)


def build_valid_shop(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store the rows whose keys all hold, and set the others aside whole.

    `target` becomes a shop folder like `source`, identical rows stored once;
    `quarantine` in it holds each table's invalid rows with their failures.
    Returns one row per invalid row and failing key. Run on its own result,
    the job finds nothing and stores the same shop.
    """
    refuse_existing(spark, target)
    findings = []
    for name, judged in validity.judge_shop(read_shop(spark, source)).items():
        write_table(with_declared_types(validity.valid_rows(judged), TABLES[name]), table_path(target, name))
        path = quarantine_path(target, name)
        write_table(validity.invalid_rows(judged), path)
        findings.append(validity.failing_keys(spark.read.schema(judged.schema).parquet(path), name))
    return reduce(DataFrame.unionByName, findings)


def export_database_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the shop's valid rows as text files for a relational database, one folder per table.

    Rows that break a key are left out, so a load in the order customers,
    categories, sellers, products, orders, lines breaks none. Returns the
    database's table name, the id and the line of every exported row.
    """
    valid = f"{target.rstrip('/')}/valid_shop"
    build_valid_shop(spark, source, valid)
    exported = []
    for name, database_name in DATABASE_NAMES.items():
        lines = load_lines(read_table(spark, valid, name))
        lines.select("line").write.mode("errorifexists").text(f"{target.rstrip('/')}/{database_name}")
        exported.append(lines.select(F.lit(database_name).alias("table_name"), "id", "line"))
    return reduce(DataFrame.unionByName, exported)


def merge_duplicate_customers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge customers with the same email, move their orders, and store both tables.

    Returns a row per customer that stays, with the ids merged into it and its
    number of orders. Run on its own result, the job merges nobody.
    """
    refuse_existing(spark, target)
    customers, orders = read_table(spark, source, "customers"), read_table(spark, source, "shop_orders")
    duplicates = materialize(people.duplicate_customers(customers))
    write_table(people.merge_customers(customers, duplicates), table_path(target, "customers"))
    write_table(people.move_orders(orders, duplicates), table_path(target, "shop_orders"))
    return people.merge_summary(
        spark.read.schema(CUSTOMERS).parquet(table_path(target, "customers")),
        spark.read.schema(ORDERS).parquet(table_path(target, "shop_orders")), duplicates)


def anonymize_inactive_customers(
    spark: SparkSession, source: str, target: str, cutoff: str = ANONYMIZE_BEFORE
) -> DataFrame:
    """Store the customers with the personal data of long inactive ones erased.

    Returns the stored rows with a flag for those now anonymous. Only the
    customer table is written; orders keep their customer id for the reports.
    """
    refuse_existing(spark, target)
    customers, orders = read_table(spark, source, "customers"), read_table(spark, source, "shop_orders")
    result = people.anonymize_inactive(customers, orders, cutoff)
    flagged = f"{target.rstrip('/')}/anonymized_customers.parquet"
    write_table(result, flagged)
    stored = spark.read.schema(result.schema).parquet(flagged)
    write_table(stored.drop("anonymized"), table_path(target, "customers"))
    return stored


def merge_lines_by_range(spark: SparkSession, source: str, target: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Store the order lines cut into id ranges and merge the line feed into the ranges it touches.

    Lines are judged as in any line merge, against the orders after their own
    feed; rejected ones go to `quarantine`. Returns a row per range with its
    stored rows and how many ids the feed inserted and updated there.
    """
    refuse_existing(spark, target)
    shop = read_shop(spark, source)
    lines = RangeTable(spark, f"{target.rstrip('/')}/order_lines", ORDER_LINES, width)
    lines.replace(shop.order_lines)
    order_ids = records.merged_order_ids(shop.shop_orders, shop.customers, read_table(spark, source, "order_feed"))
    accepted, rejected = records.classify_changes(
        load_table(read_table(spark, source, "line_feed")),
        [records.Parent("order_id", order_ids), records.Parent("product_id", shop.products)])
    write_table(rejected, quarantine_path(target, "line_feed"))
    winners = materialize(records.latest_per_key(accepted, ORDER_LINES.fieldNames()))
    # Which fed ids were there before is settled before the merge replaces them.
    before = lines.read(touched_ranges(winners, width)).select("id", F.lit(True).alias("known")).distinct()
    fed = materialize(winners.select("id").join(before, "id", "left").groupBy(range_number("id", width).alias("range_no")).agg(
        F.count(F.when(F.col("known").isNull(), 1)).alias("inserted"), F.count("known").alias("updated")))
    lines.merge(winners)
    rows = lines.read().groupBy(range_number("id", width).alias("range_no")).agg(F.count(F.lit(1)).alias("row_count"))
    none = F.lit(0).cast("bigint")
    return rows.join(fed, "range_no", "left").select(
        "range_no", "row_count", F.coalesce("inserted", none).alias("inserted"), F.coalesce("updated", none).alias("updated"))
