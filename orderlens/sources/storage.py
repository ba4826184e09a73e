"""Writing shop tables to new folders and reading them back.

Parquet files cannot be updated in place, and overwriting a path that the plan
still reads destroys the input. So every write goes to a folder that must not
exist yet; Spark's `errorifexists` mode refuses an existing one, and readers
switch to the new folder only after the job has finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import month_start
from orderlens.schema import ORDERS, TABLES, Shop, read_shop, table_path
from orderlens.session import path_exists


class TargetExistsError(FileExistsError):
    """The target folder of a write already exists."""


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise before any work when the target folder already exists."""
    if path_exists(spark, path):
        raise TargetExistsError(f"target folder already exists: {path}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str) -> None:
    """Write one table as Parquet to a path that must not exist."""
    writer = df.write.mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_tables(spark: SparkSession, shop: Shop, folder: str) -> Shop:
    """Write the six tables under a new folder and return scans of what was stored.

    Empty tables are written too, so every table of the folder can be read.
    """
    refuse_existing(spark, folder)
    for name, df in shop.items():
        write_table(with_declared_types(df, TABLES[name]), table_path(folder, name))
    return read_shop(spark, folder)


def stored_row_counts(shop: Shop) -> DataFrame:
    """table_name and row_count of each table, counted by Spark."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in shop.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CLUSTERED_ORDERS = T.StructType(ORDERS.fields + [T.StructField("order_month", T.DateType())])


def layout_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    bloom_filter_on: Sequence[str] = (),
    max_rows_per_file: int = 5_000_000,
) -> None:
    """Write a table laid out so that reads on its keys skip files.

    Rows are range-partitioned on the partition and sort columns (plus `id`
    when the table has one, so a single hot key value is still split across
    tasks), sorted within files so Parquet min/max statistics are tight, and
    written into partition folders; bloom filters serve equality lookups.
    Adaptive execution merges small ranges and `max_rows_per_file` bounds
    each file.
    """
    refuse_existing(spark, path)
    keys = [*partition_by, *sort_by] + (["id"] if "id" in df.columns and "id" not in sort_by else [])
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_filter_on}
    options["maxRecordsPerFile"] = str(max_rows_per_file)
    write_table(laid_out, path, list(partition_by), **options)


def cluster_table(
    spark: SparkSession, shop_orders: DataFrame, path: str, max_rows_per_file: int = 5_000_000
) -> DataFrame:
    """Lay the orders out by month and customer so reads can skip files.

    Files are partitioned by `order_month` and sorted by `customer_id`, so a
    date range prunes whole folders and a customer lookup skips files and row
    groups by their min/max statistics. A bloom filter on `id` serves key
    lookups. Returns the stored table read back, with `order_month` as a date.
    """
    months = shop_orders.select(*ORDERS.fieldNames(), month_start("ordered_at").alias("order_month"))
    layout_table(spark, months, path, ["order_month"], ["customer_id"], ["id"], max_rows_per_file)
    return read_clustered_orders(spark, path)


def read_clustered_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read orders stored by `cluster_table`, with `order_month` as a date column."""
    return spark.read.schema(CLUSTERED_ORDERS).parquet(path)


def lookup(
    df: DataFrame,
    column: str,
    values: Sequence | None = None,
    between: tuple | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose `column` is in `values` or in the half-open range `between`.

    Both forms are plain column predicates, so Parquet pushes them into the
    scan. On a table laid out by `cluster_table`, a range on `ordered_at` also
    bounds `order_month`, which prunes whole partition folders.
    """
    if (values is None) == (between is None):
        raise ValueError("give exactly one of values or between")
    c = F.col(column)
    dtype = df.schema[column].dataType
    if values is not None:
        cond = c.isin([_literal(v, dtype) for v in values])
    else:
        lo, hi = (_literal(v, dtype) for v in between)
        cond = (c >= lo) & (c < hi)
        if column == "ordered_at" and "order_month" in df.columns:
            # The end is exclusive, so the last month is the one holding the
            # instant just before it.
            last = hi - F.expr("INTERVAL 1 MICROSECOND")
            cond = cond & (F.col("order_month") >= month_start(lo)) & (
                F.col("order_month") <= month_start(last)
            )
    out = df.where(cond)
    return out.select(*columns) if columns else out


def _literal(value, dtype: T.DataType):
    """A literal of the column's own type; naive datetimes stay wall-clock."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(value).cast(dtype)


def deduplicate_order_lines(spark: SparkSession, order_lines: DataFrame, path: str) -> DataFrame:
    """Store the order lines with repeated rows removed, every distinct row once."""
    refuse_existing(spark, path)
    write_table(order_lines.distinct(), path)
    return spark.read.schema(TABLES["order_lines"]).parquet(path)


# SQL stating the expected result of the storage queries, each named for what it returns.
CLUSTERED_ORDERS_SQL = """
SELECT id, customer_id, ordered_at, total_amount, payment_type,
       CAST(date_trunc('month', ordered_at) AS DATE) AS order_month
FROM shop_orders
"""

ORDERS_OF_CUSTOMERS_SQL = """
SELECT id, customer_id, ordered_at, total_amount FROM shop_orders WHERE customer_id IN (42, 1, 3, 99)
"""

ORDERS_IN_NOVEMBER_2024_SQL = """
SELECT id, customer_id, ordered_at, payment_type FROM shop_orders
WHERE ordered_at >= TIMESTAMP '2024-11-01 00:00:00' AND ordered_at < TIMESTAMP '2024-12-01 00:00:00'
"""

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in TABLES
)
