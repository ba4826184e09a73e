"""Upkeep of customer records: merging duplicates and erasing personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import fold_key

# What identifies a person; city and registration month stay for the reports.
PERSONAL_COLUMNS = ("first_name", "last_name", "email")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids to remove: removed_id and the id of the same person that stays.

    Customers whose emails are equal without case and surrounding white space
    are one person, and the lowest id stays. Null and blank emails match
    nobody. The lowest id per email comes from an aggregate, so an address on
    very many records is folded within each task.
    """
    keyed = customers.select("id", fold_key("email").alias("_email")).where(F.col("_email") != "")
    first = keyed.groupBy("_email").agg(F.min("id").alias("kept_id"))
    return keyed.join(first, "_email").where(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("removed_id"), "kept_id").distinct()


def merge_customers(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The customers that stay, unchanged."""
    return customers.join(duplicates, F.col("id") == F.col("removed_id"), "left_anti")


def move_orders(shop_orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """All orders, with those of a removed customer under the id that stays."""
    moved = shop_orders.join(duplicates, F.col("customer_id") == F.col("removed_id"), "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*shop_orders.columns)


def merge_summary(customers: DataFrame, shop_orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per customer that stays: the ids merged into it, ascending, and its orders after the merge."""
    merged = duplicates.groupBy(F.col("kept_id").alias("id")).agg(
        F.array_sort(F.collect_list("removed_id")).alias("merged_ids"))
    orders = shop_orders.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("order_count"))
    return customers.select("id").join(merged, "id", "left").join(orders, "id", "left").select(
        F.col("id").alias("customer_id"),
        F.coalesce("merged_ids", F.expr("CAST(array() AS array<bigint>)")).alias("merged_ids"),
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"))


MERGED_CUSTOMERS_SQL = """
WITH k AS (SELECT id, lower(replace(replace(regexp_replace(email, '^\\s+|\\s+$', '', 'g'), 'İ', 'i'), 'Σ', 'σ')) AS email_key
           FROM customers),
m AS (SELECT id, CASE WHEN email_key <> '' THEN MIN(id) OVER (PARTITION BY email_key) ELSE id END AS kept_id FROM k),
o AS (SELECT COALESCE(m.kept_id, o.customer_id) AS customer_id, COUNT(*) AS n
      FROM shop_orders o LEFT JOIN m ON m.id = o.customer_id GROUP BY 1)
SELECT m.kept_id AS customer_id, COALESCE(list_sort(list(m.id) FILTER (WHERE m.id <> m.kept_id)), []) AS merged_ids,
       COALESCE(MAX(o.n), 0) AS order_count
FROM m LEFT JOIN o ON o.customer_id = m.kept_id GROUP BY m.kept_id
"""


def anonymize_inactive(customers: DataFrame, shop_orders: DataFrame, cutoff: str) -> DataFrame:
    """Erase the personal columns of customers without activity since `cutoff`, and flag them.

    A registration or an order at or after the cutoff is activity; null times
    are none. Every customer and every other column stays. The recent orders
    shrink to one row per customer before they meet the customers.
    """
    since = F.lit(cutoff).cast("timestamp_ntz")
    recent = (
        shop_orders.where(F.col("ordered_at") >= since).select(F.col("customer_id").alias("_buyer")).distinct()
    )
    active = F.coalesce(F.col("registered_at") >= since, F.lit(False)) | F.col("_buyer").isNotNull()
    return (
        customers.join(recent, F.col("id") == F.col("_buyer"), "left")
        .withColumn("anonymized", ~active)
        .select(*[F.when(~F.col("anonymized"), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                  for c in customers.columns], "anonymized")
    )


ANONYMIZED_CUSTOMERS_SQL = """
WITH a AS (SELECT *, NOT (COALESCE(registered_at >= TIMESTAMP '2023-01-01 00:00:00', FALSE) OR id IN (
             SELECT customer_id FROM shop_orders
             WHERE customer_id IS NOT NULL AND ordered_at >= TIMESTAMP '2023-01-01 00:00:00')) AS anonymized
           FROM customers)
SELECT id, CASE WHEN NOT anonymized THEN first_name END AS first_name,
       CASE WHEN NOT anonymized THEN last_name END AS last_name,
       CASE WHEN NOT anonymized THEN email END AS email, city, registered_at, anonymized
FROM a
"""
