"""Bulk loading of exported text into the shop's types.

`cast_columns` keeps every row: values that do not cast become null and the
row is marked with the first failing column, so nothing is silently dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import casts

Caster = Callable[[Column], tuple[Column, Column]]

# How each feed column is cast, in the order failures are reported.
ORDER_FEED_CASTS: tuple[tuple[str, Caster], ...] = (
    ("id", casts.to_long),
    ("customer_id", casts.to_long),
    ("ordered_at", casts.to_wallclock),
    ("total_amount", casts.to_money),
    ("payment_type", casts.keep_text),
)

LINE_FEED_CASTS: tuple[tuple[str, Caster], ...] = (
    ("id", casts.to_long),
    ("order_id", casts.to_long),
    ("product_id", casts.to_long),
    ("quantity", casts.to_int),
    ("unit_price", casts.to_money),
)


def cast_columns(raw: DataFrame, spec: Sequence[tuple[str, Caster]]) -> DataFrame:
    """Cast the named text columns; other columns are passed through.

    Adds `reject_column`, the first column whose non-null text failed to cast
    (null when all cast), and `status`, 'rejected' or 'ok'.
    """
    values = {}
    failures = []
    for name, caster in spec:
        value, failed = caster(F.col(name))
        values[name] = value
        failures.append((name, failed))
    first_failure = F.lit(None).cast("string")
    for name, failed in reversed(failures):
        first_failure = F.when(failed, F.lit(name)).otherwise(first_failure)
    passthrough = [c for c in raw.columns if c not in values]
    return raw.select(
        *[values[name].alias(name) for name, _ in spec],
        *passthrough,
        first_failure.alias("reject_column"),
    ).withColumn(
        "status", F.when(F.col("reject_column").isNull(), "ok").otherwise("rejected")
    )


def casts_for(schema: T.StructType) -> tuple[tuple[str, Caster], ...]:
    """The strict cast of every column of a declared schema, by its type."""
    def caster(dtype: T.DataType) -> Caster:
        if isinstance(dtype, T.LongType):
            return casts.to_long
        if isinstance(dtype, T.IntegerType):
            return casts.to_int
        if isinstance(dtype, T.DecimalType):
            return casts.to_money
        if isinstance(dtype, T.TimestampNTZType):
            return casts.to_wallclock
        return casts.keep_text

    return tuple((f.name, caster(f.dataType)) for f in schema.fields)


def cast_to_table(raw: DataFrame, table: str) -> DataFrame:
    """Cast raw text columns into one shop table's declared types, keeping every row.

    Columns of `raw` that the table does not declare are passed through.
    Adds `reject_column` and `status` as `cast_columns` does.
    """
    from orderlens.schema import TABLES

    return cast_columns(raw, casts_for(TABLES[table]))


def load_table(line_feed: DataFrame) -> DataFrame:
    """Cast raw order-line text to the order_lines types, keeping every row."""
    return cast_columns(line_feed, LINE_FEED_CASTS).select(
        "id", "order_id", "product_id", "quantity", "unit_price", "seq", "received_at",
        "status", "reject_column",
    )


def cast_order_feed(order_feed: DataFrame) -> DataFrame:
    """Cast raw order-header text to the shop_orders types, keeping every row."""
    return cast_columns(order_feed, ORDER_FEED_CASTS).select(
        "id", "customer_id", "ordered_at", "total_amount", "payment_type", "seq", "received_at",
        "status", "reject_column",
    )


LOAD_TABLE_SQL = r"""
WITH t AS (
  SELECT *,
    regexp_replace(id, '^\s+|\s+$', '', 'g') AS t_id,
    regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS t_order,
    regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS t_product,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS t_qty,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS t_price
  FROM line_feed),
c AS (
  SELECT seq, received_at, id AS r_id, order_id AS r_order, product_id AS r_product,
    quantity AS r_qty, unit_price AS r_price,
    CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(t_order, '[+-]?[0-9]+') THEN TRY_CAST(t_order AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(t_product, '[+-]?[0-9]+') THEN TRY_CAST(t_product AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(t_qty, '[+-]?[0-9]+') THEN TRY_CAST(t_qty AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(t_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t_price AS DECIMAL(18,2)) END AS unit_price
  FROM t)
SELECT id, order_id, product_id, quantity, unit_price, seq, received_at,
  CASE WHEN (r_id IS NOT NULL AND id IS NULL) OR (r_order IS NOT NULL AND order_id IS NULL)
         OR (r_product IS NOT NULL AND product_id IS NULL) OR (r_qty IS NOT NULL AND quantity IS NULL)
         OR (r_price IS NOT NULL AND unit_price IS NULL) THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN r_id IS NOT NULL AND id IS NULL THEN 'id'
       WHEN r_order IS NOT NULL AND order_id IS NULL THEN 'order_id'
       WHEN r_product IS NOT NULL AND product_id IS NULL THEN 'product_id'
       WHEN r_qty IS NOT NULL AND quantity IS NULL THEN 'quantity'
       WHEN r_price IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END AS reject_column
FROM c
"""


CAST_ORDER_FEED_SQL = r"""
WITH t AS (
  SELECT *,
    regexp_replace(id, '^\s+|\s+$', '', 'g') AS t_id,
    regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS t_customer,
    regexp_replace(ordered_at, '^\s+|\s+$', '', 'g') AS t_time,
    regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS t_total
  FROM order_feed),
c AS (
  SELECT seq, received_at, payment_type, id AS r_id, customer_id AS r_customer,
    ordered_at AS r_time, total_amount AS r_total,
    CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(t_customer, '[+-]?[0-9]+') THEN TRY_CAST(t_customer AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(t_time, '([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:?[0-9]{2})?')
         THEN TRY_CAST(regexp_extract(t_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
                       regexp_extract(t_time, '[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1) AS TIMESTAMP)
    END AS ordered_at,
    CASE WHEN regexp_full_match(t_total, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t_total AS DECIMAL(18,2)) END AS total_amount
  FROM t)
SELECT id, customer_id, ordered_at, total_amount, payment_type, seq, received_at,
  CASE WHEN r_id IS NOT NULL AND id IS NULL THEN 'id'
       WHEN r_customer IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
       WHEN r_time IS NOT NULL AND ordered_at IS NULL THEN 'ordered_at'
       WHEN r_total IS NOT NULL AND total_amount IS NULL THEN 'total_amount' END AS reject_column
FROM c
"""
