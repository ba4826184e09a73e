"""Record management: keyed merges of change batches, deletes, stock and totals.

Parquet tables cannot be changed in place, so every operator computes the next
version of a table as a DataFrame; the storage jobs write it to a new folder.

All upserts share one keyed merge:

1. A change row is rejected with the first reason that applies: `bad_value`
   (text that did not cast), `null_key` (null id or seq), `duplicate_key`
   (its id and seq occur on more than one change row; every copy is
   rejected) or `missing_parent` (a foreign key is null or matches no parent).
2. Of the accepted rows the highest seq per id wins.
3. The new table is the current rows whose id no accepted change carries,
   plus the winners. Current rows are kept as given, repeats included.

The merge shuffles only the change batch on its keys; the current table meets
the winners in one anti join on id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import distinct_lines, line_amount, lines_by_order
from orderlens.schema import CATEGORIES, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, SELLERS
from orderlens.session import materialize
from orderlens.sources.loading import cast_order_feed, load_table


@dataclass(frozen=True)
class Parent:
    """A foreign key of the change rows and the table whose ids it must match."""

    column: str
    table: DataFrame


def classify_changes(
    changes: DataFrame, parents: Sequence[Parent] = (), key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split a change batch into (accepted, rejected); rejected rows carry `reason`.

    Copies per (key, seq) are counted with an aggregate, whose map-side part
    folds even a row re-sent a great many times into one count per task. The
    count and each parent's ids are then joined to the change rows, which stand
    on the left so that a hot key can be split. The classified batch is stored,
    as the merge reads it more than once.
    """
    bad_value = F.col("reject_column").isNotNull() if "reject_column" in changes.columns else F.lit(False)
    counts = (
        changes.where(F.col(key).isNotNull() & F.col("seq").isNotNull())
        .groupBy(key, "seq")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    staged = changes.join(counts, [key, "seq"], "left")
    orphan = F.lit(False)
    for number, parent in enumerate(parents):
        found = f"_parent_{number}"
        ids = parent.table.select(F.col("id").alias(found)).where(F.col(found).isNotNull()).distinct()
        staged = staged.join(ids, F.col(parent.column) == F.col(found), "left")
        orphan = orphan | F.col(found).isNull()
    reason = (
        F.when(bad_value, "bad_value")
        .when(F.col(key).isNull() | F.col("seq").isNull(), "null_key")
        .when(F.col("_copies") > 1, "duplicate_key")
        .when(orphan, "missing_parent")
    )
    staged = materialize(staged.select(*changes.columns, reason.alias("reason")))
    return staged.where(F.col("reason").isNull()).drop("reason"), staged.where(F.col("reason").isNotNull())


def latest_per_key(accepted: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """The accepted row with the highest seq for each key.

    An aggregate rather than a window: the partial aggregate keeps one row per
    key in each map task, so a key with many versions cannot overload a task.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    latest = accepted.groupBy(key).agg(F.max_by(payload, "seq").alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in columns])


def keyed_merge(
    current: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    parents: Sequence[Parent] = (),
    key: str = "id",
) -> DataFrame:
    """Merged rows with status 'current', plus rejected change rows with their reason."""
    accepted, rejected = classify_changes(changes, parents, key)
    winners = latest_per_key(accepted, columns, key)
    kept = current.join(winners.select(key), key, "left_anti").select(*columns)
    merged = kept.unionByName(winners).withColumn("status", F.lit("current"))
    return merged.unionByName(rejected.select(*columns, F.col("reason").alias("status")))


def current_rows(merged: DataFrame) -> DataFrame:
    """The table part of a merge result, without the status column."""
    return merged.where(F.col("status") == "current").drop("status")


def put_in_place(current: DataFrame, winners: DataFrame) -> DataFrame:
    """The current rows with `winners` in place of those with the same id."""
    return current.join(winners.select("id"), "id", "left_anti").unionByName(winners)


@dataclass(frozen=True)
class Winners:
    """The rows that the accepted changes of a batch put into three tables, one per id."""

    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame


def _stored_winners(accepted: DataFrame, schema) -> DataFrame:
    return materialize(latest_per_key(accepted, schema.fieldNames()))


def product_winners(shop, product_changes: DataFrame) -> DataFrame:
    """The products that a change batch puts in place, one row per id, stored."""
    parents = [Parent("category_id", shop.categories), Parent("seller_id", shop.sellers)]
    return _stored_winners(classify_changes(product_changes, parents)[0], PRODUCTS)


def order_winners(shop, order_feed: DataFrame) -> DataFrame:
    """The orders that a raw feed puts in place, one row per id, stored."""
    return _stored_winners(classify_changes(cast_order_feed(order_feed), [Parent("customer_id", shop.customers)])[0], ORDERS)


def batch_winners(shop, product_changes: DataFrame, order_feed: DataFrame, line_feed: DataFrame) -> Winners:
    """Judge the product, order and line batches as the three merges do, and store what each puts in place.

    Lines are judged against the orders after their own feed and the products
    as they are before the product batch.
    """
    products, orders = product_winners(shop, product_changes), order_winners(shop, order_feed)
    order_ids = shop.shop_orders.select("id").unionByName(orders.select("id"))
    parents = [Parent("order_id", order_ids), Parent("product_id", shop.products)]
    lines = _stored_winners(classify_changes(load_table(line_feed), parents)[0], ORDER_LINES)
    return Winners(products, orders, lines)


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Add or replace customers from whole rows with a seq."""
    return keyed_merge(customers, changes, CUSTOMERS.fieldNames())


def upsert_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Add or rename categories from whole rows with a seq."""
    return keyed_merge(categories, changes, CATEGORIES.fieldNames())


def upsert_sellers(sellers: DataFrame, changes: DataFrame) -> DataFrame:
    """Add or replace sellers from whole rows with a seq."""
    return keyed_merge(sellers, changes, SELLERS.fieldNames())


def upsert_products(
    products: DataFrame, product_changes: DataFrame, categories: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add or replace products; a change needs an existing category and seller."""
    return keyed_merge(
        products,
        product_changes,
        PRODUCTS.fieldNames(),
        [Parent("category_id", categories), Parent("seller_id", sellers)],
    )


def upsert_orders(shop_orders: DataFrame, customers: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Cast the raw order feed and merge it into the orders; customers must exist."""
    return merge_cast_orders(shop_orders, customers, cast_order_feed(order_feed))


def merge_cast_orders(shop_orders: DataFrame, customers: DataFrame, cast_feed: DataFrame) -> DataFrame:
    """Merge order-feed rows that were already cast (with `reject_column`)."""
    return keyed_merge(
        shop_orders, cast_feed, ORDERS.fieldNames(), [Parent("customer_id", customers)]
    )


def merged_order_ids(shop_orders: DataFrame, customers: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Ids of the orders after the order feed is merged: existing ids and accepted feed ids.

    A line's parent check needs only these ids, so it skips building the
    merged order rows (and their anti join against the current orders).
    """
    accepted, _ = classify_changes(cast_order_feed(order_feed), [Parent("customer_id", customers)])
    return shop_orders.select("id").unionByName(accepted.select("id"))


def upsert_order_lines(
    order_lines: DataFrame, products: DataFrame, merged_orders: DataFrame, line_feed: DataFrame
) -> DataFrame:
    """Cast the raw line feed and merge it into the lines.

    `merged_orders` are the orders after their own merge, so a line may
    belong to an order that arrived in the same batch; only their `id` column
    is used (see `merged_order_ids`).
    """
    return merge_cast_lines(order_lines, products, merged_orders, load_table(line_feed))


def merge_cast_lines(
    order_lines: DataFrame, products: DataFrame, merged_orders: DataFrame, cast_feed: DataFrame
) -> DataFrame:
    """Merge line-feed rows that were already cast (with `reject_column`)."""
    return keyed_merge(
        order_lines,
        cast_feed,
        ORDER_LINES.fieldNames(),
        [Parent("order_id", merged_orders), Parent("product_id", products)],
    )


def delete_by_id(shop, table: str, ids: DataFrame) -> DataFrame:
    """Delete rows of any shop table by id, keeping those a child table still references.

    The children are every table with a foreign key to `table`. Returns the
    remaining rows with status 'blocked' (requested but still referenced) or
    'kept'. Nothing cascades.
    """
    from orderlens.schema import EDGES, TABLES

    current = shop.table(table)
    requested = ids.select("id").where(F.col("id").isNotNull()).distinct()
    references = None
    for edge in EDGES:
        if edge.parent == table:
            refs = shop.table(edge.child).select(F.col(edge.column).alias("id"))
            references = refs if references is None else references.unionByName(refs)
    if references is None:
        blocked = requested.limit(0).withColumn("_blocked", F.lit(True))
    else:
        blocked = references.join(requested, "id", "left_semi").distinct().withColumn("_blocked", F.lit(True))
    return (
        current.join(requested.withColumn("_requested", F.lit(True)), "id", "left")
        .join(blocked, "id", "left")
        .where(F.col("_requested").isNull() | F.col("_blocked").isNotNull())
        .select(
            *TABLES[table].fieldNames(),
            F.when(F.col("_requested").isNotNull(), "blocked").otherwise("kept").alias("status"),
        )
    )


def delete_rows(shop_orders: DataFrame, order_lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete orders by id unless a line still references them; nothing cascades.

    Returns the remaining orders with status 'blocked' for requested ids that
    stayed, else 'kept'. `ids` has one column, `id`.
    """
    requested = ids.select("id").where(F.col("id").isNotNull()).distinct()
    blocked = (
        order_lines.select(F.col("order_id").alias("id"))
        .join(requested, "id", "left_semi")
        .distinct()
        .withColumn("_blocked", F.lit(True))
    )
    return (
        shop_orders.join(requested.withColumn("_requested", F.lit(True)), "id", "left")
        .join(blocked, "id", "left")
        .where(F.col("_requested").isNull() | F.col("_blocked").isNotNull())
        .select(
            *ORDERS.fieldNames(),
            F.when(F.col("_requested").isNotNull(), "blocked").otherwise("kept").alias("status"),
        )
    )


def adjust_stock(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Subtract a batch's units from stock and flag products that go below zero.

    Repeated lines count once; lines without a known product are ignored. The
    batch is reduced to one row per product before it meets the products.
    """
    units = (
        distinct_lines(new_lines)
        .where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("_units"))
    )
    stock = F.col("stock").cast("bigint") - F.coalesce(F.col("_units"), F.lit(0).cast("bigint"))
    return (
        products.join(units, "id", "left")
        .withColumn("stock", stock)
        .select(
            "id", "name", "price", "stock", "category_id", "seller_id",
            (F.col("stock") < 0).alias("oversold"),
        )
    )


ADJUST_STOCK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM l WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id, p.name, p.price, CAST(p.stock - COALESCE(u.units, 0) AS BIGINT) AS stock,
       p.category_id, p.seller_id, (p.stock - COALESCE(u.units, 0)) < 0 AS oversold
FROM products p LEFT JOIN u ON u.product_id = p.id
"""


def order_totals(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each order's stored total against the sum of its lines, and the gap."""
    computed = (
        lines_by_order(order_lines)
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.sum(line_amount()).alias("_computed"))
    )
    computed_total = F.coalesce(F.col("_computed"), F.lit(0).cast("decimal(38,2)")).cast(
        "decimal(38,2)"
    )
    return (
        shop_orders.join(computed, "id", "left")
        .select(
            F.col("id").alias("order_id"),
            "customer_id",
            F.col("total_amount").alias("stored_total"),
            computed_total.alias("computed_total"),
        )
        .withColumn(
            "difference",
            (F.col("stored_total") - F.col("computed_total")).cast("decimal(38,2)"),
        )
    )


ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM l GROUP BY order_id)
SELECT o.id AS order_id, o.total_amount AS stored_total,
       CAST(COALESCE(c.s, 0) AS DECIMAL(38,2)) AS computed_total,
       CAST(o.total_amount - COALESCE(c.s, 0) AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN c ON c.order_id = o.id
"""


def order_total_mismatches(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose non-null stored total differs from the sum of their lines."""
    return order_totals(shop_orders, order_lines).where(
        F.col("stored_total").isNotNull() & (F.col("stored_total") != F.col("computed_total"))
    )


ORDER_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM l GROUP BY order_id)
SELECT o.id AS order_id, o.customer_id, o.total_amount AS stored_total,
       CAST(COALESCE(c.s, 0) AS DECIMAL(38,2)) AS computed_total,
       CAST(o.total_amount - COALESCE(c.s, 0) AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN c ON c.order_id = o.id
WHERE o.total_amount IS NOT NULL AND o.total_amount <> COALESCE(c.s, 0)
"""


def _merge_sql(table: str, columns: list[str], cast_sql: str, parent_checks: list[str],
               prefix: str, extra_ctes: str = "") -> tuple[str, str]:
    """CTEs that classify a cast change batch and pick winners, and the merged-rows select."""
    cols = ", ".join(columns)
    parents = " OR ".join(parent_checks) if parent_checks else "FALSE"
    ctes = f"""{extra_ctes}{prefix}_c AS ({cast_sql}),
{prefix}_k AS (SELECT *, CASE
    WHEN reject_column IS NOT NULL THEN 'bad_value'
    WHEN id IS NULL OR seq IS NULL THEN 'null_key'
    WHEN COUNT(*) OVER (PARTITION BY id, seq) > 1 THEN 'duplicate_key'
    WHEN {parents} THEN 'missing_parent' END AS reason FROM {prefix}_c),
{prefix}_w AS (SELECT * FROM {prefix}_k WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
{prefix}_cur AS (SELECT {cols} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {prefix}_w w WHERE w.id = t.id)
    UNION ALL SELECT {cols} FROM {prefix}_w)"""
    select = (f"SELECT {cols}, 'current' AS status FROM {prefix}_cur "
              f"UNION ALL SELECT {cols}, reason FROM {prefix}_k WHERE reason IS NOT NULL")
    return ctes, select


def _build_merge_sql():
    from orderlens.sources.loading import CAST_ORDER_FEED_SQL, LOAD_TABLE_SQL

    order_cols = ORDERS.fieldNames()
    line_cols = ORDER_LINES.fieldNames()
    product_cols = PRODUCTS.fieldNames()
    o_ctes, o_select = _merge_sql(
        "shop_orders", order_cols, CAST_ORDER_FEED_SQL,
        ["customer_id IS NULL", "NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = customer_id)"], "o")
    l_ctes, l_select = _merge_sql(
        "order_lines", line_cols, LOAD_TABLE_SQL,
        ["order_id IS NULL", "product_id IS NULL",
         "NOT EXISTS (SELECT 1 FROM o_cur p WHERE p.id = order_id)",
         "NOT EXISTS (SELECT 1 FROM products p WHERE p.id = product_id)"], "l", extra_ctes=o_ctes + ",\n")
    p_ctes, p_select = _merge_sql(
        "products", product_cols, "SELECT *, CAST(NULL AS VARCHAR) AS reject_column FROM product_changes",
        ["category_id IS NULL", "seller_id IS NULL",
         "NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = category_id)",
         "NOT EXISTS (SELECT 1 FROM sellers p WHERE p.id = seller_id)"], "p")
    reject_summary = (
        f"WITH {l_ctes},\n{p_ctes}\n"
        "SELECT 'order_feed' AS feed, reason, COUNT(*) AS rejected_rows FROM o_k WHERE reason IS NOT NULL GROUP BY reason "
        "UNION ALL SELECT 'line_feed', reason, COUNT(*) FROM l_k WHERE reason IS NOT NULL GROUP BY reason "
        "UNION ALL SELECT 'product_changes', reason, COUNT(*) FROM p_k WHERE reason IS NOT NULL GROUP BY reason"
    )
    line_cols_sql = ", ".join(line_cols)
    fed_totals = (
        f"WITH {l_ctes},\n"
        f"ld AS (SELECT DISTINCT {line_cols_sql} FROM l_cur),\n"
        "s AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM ld GROUP BY order_id)\n"
        "SELECT o.id AS order_id, o.total_amount AS stored_total, "
        "CAST(COALESCE(s.s, 0) AS DECIMAL(38,2)) AS computed_total, "
        "CAST(o.total_amount - COALESCE(s.s, 0) AS DECIMAL(38,2)) AS difference "
        "FROM o_cur o LEFT JOIN s ON s.order_id = o.id "
        "WHERE o.id IN (SELECT id FROM o_k WHERE reason IS NULL)"
    )
    return {
        "upsert_orders": f"WITH {o_ctes}\n{o_select}",
        "upsert_order_lines": f"WITH {l_ctes}\n{l_select}",
        "upsert_products": f"WITH {p_ctes}\n{p_select}",
        "current_orders": f"WITH {o_ctes}\nSELECT * FROM o_cur",
        "folded_orders": (
            f"WITH {o_ctes}\nSELECT t.*, CAST(NULL AS BIGINT) AS seq FROM shop_orders t "
            "WHERE NOT EXISTS (SELECT 1 FROM o_w w WHERE w.id = t.id) "
            f"UNION ALL SELECT {', '.join(order_cols)}, seq FROM o_w"),
        "lines_per_range": (
            f"WITH {l_ctes},\n"
            "r AS (SELECT CAST(floor(id / 100000.0) AS BIGINT) AS range_no, COUNT(*) AS row_count FROM l_cur GROUP BY 1),\n"
            "f AS (SELECT CAST(floor(w.id / 100000.0) AS BIGINT) AS range_no, "
            "COUNT(*) FILTER (WHERE w.id NOT IN (SELECT id FROM order_lines)) AS inserted, "
            "COUNT(*) FILTER (WHERE w.id IN (SELECT id FROM order_lines)) AS updated FROM l_w w GROUP BY 1)\n"
            "SELECT range_no, row_count, COALESCE(inserted, 0) AS inserted, COALESCE(updated, 0) AS updated "
            "FROM r LEFT JOIN f USING (range_no)"),
        "all_merges": f"WITH {l_ctes},\n{p_ctes}",
        "current_lines": f"WITH {l_ctes}\nSELECT * FROM l_cur",
        "current_products": f"WITH {p_ctes}\nSELECT * FROM p_cur",
        "feed_reject_summary": reject_summary,
        "fed_order_totals": fed_totals,
    }


_MERGE_SQL = _build_merge_sql()
# SQL stating the expected result of the feed merges, each named for what it returns.
UPSERT_ORDERS_SQL = _MERGE_SQL["upsert_orders"]
UPSERT_ORDER_LINES_SQL = _MERGE_SQL["upsert_order_lines"]
UPSERT_PRODUCTS_SQL = _MERGE_SQL["upsert_products"]
MERGED_ORDERS_SQL = _MERGE_SQL["current_orders"]
FOLDED_ORDERS_SQL = _MERGE_SQL["folded_orders"]
LINES_PER_RANGE_SQL = _MERGE_SQL["lines_per_range"]
MERGED_ORDER_LINES_SQL = _MERGE_SQL["current_lines"]
MERGED_PRODUCTS_SQL = _MERGE_SQL["current_products"]
# Opens a query over the merged tables: o_cur, l_cur and p_cur hold the current orders, lines and products,
# and o_w, l_w and p_w the changes that won.
MERGED_TABLES_CTES = _MERGE_SQL["all_merges"]
FEED_REJECT_SUMMARY_SQL = _MERGE_SQL["feed_reject_summary"]
FED_ORDER_TOTALS_SQL = _MERGE_SQL["fed_order_totals"]
