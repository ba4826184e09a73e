"""Joins along the shop's five relationships.

Joins that start from a parent keep parents without children once, with null
child columns. Output columns are renamed by entity (product_id, product_name,
...) so no name is ambiguous. Spark picks the strategy: a size-checked
broadcast of the smaller side, or a sort-merge join whose skewed partitions
adaptive execution splits. Only lookups of a single large parent (`look_up`)
ask for a hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import distinct_lines, line_amount, month_start, spread_if_few, spread_lots


def with_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Every parent with each of its children; parents without any are kept once.

    An inner join plus the childless parents. In one left join, Spark could
    neither split the children of a hot parent nor broadcast the parents.
    """
    matched = parents.join(children, key)
    childless = parents.join(children.select(key).distinct(), key, "left_anti")
    return matched.unionByName(childless, allowMissingColumns=True)


def look_up(rows: DataFrame, parents: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Every row with its parent; rows without one get nulls, or are dropped by an inner join.

    Each task keeps its share of a large parent table as a hash table and reads
    the rows past it. Sorting both would hold the rows in memory too, above all
    those of a best seller. Small parents are left to Spark, which can send them
    to all tasks.
    """
    if spread_lots(parents) > 1:
        parents = spread_if_few(parents, key).hint("shuffle_hash")
    return rows.join(parents, key, how)


def customer_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each customer with each order; customers without orders kept once."""
    c = customers.select(
        F.col("id").alias("customer_id"), "first_name", "last_name", "email", "city", "registered_at"
    )
    o = shop_orders.where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id", "ordered_at", "total_amount", "payment_type"
    )
    return with_children(c, o, "customer_id").select(
        "customer_id", "first_name", "last_name", "email", "city", "registered_at",
        "order_id", "ordered_at", "total_amount", "payment_type",
    )


CUSTOMER_ORDERS_SQL = """
SELECT c.id AS customer_id, c.first_name, c.last_name, c.email, c.city, c.registered_at,
       o.id AS order_id, o.ordered_at, o.total_amount, o.payment_type
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
"""


def order_items(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with its lines and their products; orders without lines kept once."""
    lines = (
        look_up(distinct_lines(order_lines).where(F.col("order_id").isNotNull()),
                products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                "product_id", "inner")
        .select(
            F.col("order_id").alias("id"),
            F.col("id").alias("line_id"),
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            line_amount().alias("line_amount"),
        )
    )
    return with_children(shop_orders, lines, "id").select(
        F.col("id").alias("order_id"), "customer_id", "ordered_at", "total_amount", "payment_type",
        "line_id", "product_id", "product_name", "quantity", "unit_price", "line_amount",
    )


ORDER_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT l.*, p.name AS product_name FROM order_lines l
           JOIN products p ON p.id = l.product_id)
SELECT o.id AS order_id, o.customer_id, o.ordered_at, o.total_amount, o.payment_type,
       l.id AS line_id, l.product_id, l.product_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_amount
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
"""


def product_catalog(products: DataFrame, categories: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each product with its one category and one seller."""
    return (
        products.select(
            F.col("id").alias("product_id"), F.col("name").alias("product_name"),
            "price", "stock", "category_id", "seller_id",
        )
        .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
              "category_id")
        .join(sellers.select(F.col("id").alias("seller_id"), F.col("name").alias("seller_name")),
              "seller_id")
        .select("product_id", "product_name", "price", "stock", "category_id", "category_name",
                "seller_id", "seller_name")
    )


PRODUCT_CATALOG_SQL = """
SELECT p.id AS product_id, p.name AS product_name, p.price, p.stock,
       p.category_id, c.name AS category_name, p.seller_id, s.name AS seller_name
FROM products p JOIN categories c ON c.id = p.category_id JOIN sellers s ON s.id = p.seller_id
"""


def category_products(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Each category with its products; categories without products kept once."""
    parents = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    children = products.where(F.col("category_id").isNotNull()).select(
        "category_id", F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "stock"
    )
    return with_children(parents, children, "category_id").select(
        "category_id", "category_name", "product_id", "product_name", "price", "stock"
    )


CATEGORY_PRODUCTS_SQL = """
SELECT c.id AS category_id, c.name AS category_name, p.id AS product_id,
       p.name AS product_name, p.price, p.stock
FROM categories c LEFT JOIN products p ON p.category_id = c.id
"""


def seller_products(sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Each seller with their products; sellers of nothing kept once."""
    parents = sellers.select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name"), F.col("address").alias("seller_address")
    )
    children = products.where(F.col("seller_id").isNotNull()).select(
        "seller_id", F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "stock"
    )
    return with_children(parents, children, "seller_id").select(
        "seller_id", "seller_name", "seller_address", "product_id", "product_name", "price", "stock"
    )


SELLER_PRODUCTS_SQL = """
SELECT s.id AS seller_id, s.name AS seller_name, s.address AS seller_address,
       p.id AS product_id, p.name AS product_name, p.price, p.stock
FROM sellers s LEFT JOIN products p ON p.seller_id = s.id
"""


def sales_fact(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """One wide row per distinct line with order, customer, product, category and seller.

    Every lookup keeps all lines. The order and customer attributes join on the
    order key, which is spread evenly; the product side is first widened with
    its category and seller names (one row per product), so the skewed product
    key meets only one join.
    """
    orders = shop_orders.select(
        F.col("id").alias("order_id"), "ordered_at", "payment_type", "customer_id"
    )
    cities = customers.select(F.col("id").alias("customer_id"), "city")
    order_side = look_up(orders, cities, "customer_id")
    product_side = (
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "category_id", "seller_id")
        .join(categories.select(F.col("id").alias("category_id"),
                                F.col("name").alias("category_name")), "category_id", "left")
        .join(sellers.select(F.col("id").alias("seller_id"), F.col("name").alias("seller_name")),
              "seller_id", "left")
    )
    return (
        look_up(look_up(distinct_lines(order_lines), order_side, "order_id"), product_side, "product_id")
        .select(
            F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price",
            line_amount().alias("line_amount"), "ordered_at",
            month_start("ordered_at").alias("order_month"), "payment_type", "customer_id", "city",
            "product_name", "category_id", "seller_id", "category_name", "seller_name",
        )
    )


SALES_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_amount,
       o.ordered_at, CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month,
       o.payment_type, o.customer_id, c.city, p.name AS product_name, p.category_id,
       p.seller_id, k.name AS category_name, s.name AS seller_name
FROM l LEFT JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN products p ON p.id = l.product_id
LEFT JOIN categories k ON k.id = p.category_id
LEFT JOIN sellers s ON s.id = p.seller_id
"""
