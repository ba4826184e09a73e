"""Sales reports over the shop tables.

Every report aggregates the large fact tables on their own keys before it
joins a dimension, so the hot product and the hot customer are reduced by the
map-side partial aggregate and never pile up in one join task. Top-n reports
keep `orderBy(...).limit(n)` together so Spark plans a TakeOrderedAndProject
instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    distinct_lines,
    fold_key,
    line_amount,
    lines_by_order,
    month_start,
    revenue_sum,
    units_sum,
)
from orderlens.operators.joins import look_up

def zero_units():
    return F.lit(0).cast("bigint")


def zero_money():
    return F.lit(0).cast("decimal(38,2)")


def product_totals(order_lines: DataFrame) -> DataFrame:
    """Units and revenue per non-null product_id, repeated lines once."""
    return (
        distinct_lines(order_lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(units_sum().alias("units_sold"), revenue_sum(line_amount()).alias("revenue"))
    )


def order_line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order_id of the lines: distinct line count, units and revenue."""
    return (
        lines_by_order(order_lines)
        .groupBy("order_id")
        .agg(
            F.count("id").alias("line_count"),
            units_sum().alias("units_sold"),
            revenue_sum(line_amount()).alias("revenue"),
        )
    )


def best_selling_products(order_lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with most units sold; ties go to the lower id."""
    return top_sellers(product_totals(order_lines), products, n)


BEST_SELLING_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold
      FROM l WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT s.product_id, p.name AS product_name, s.units_sold
FROM s JOIN products p ON p.id = s.product_id
ORDER BY units_sold DESC, product_id LIMIT 10
"""


def best_selling_products_by_revenue(
    order_lines: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """The n products with the most line revenue; ties go to the lower id."""
    sold = product_totals(order_lines)
    named = sold.join(
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
        "product_id",
    )
    return (
        named.orderBy(F.desc("revenue"), F.asc("product_id"))
        .limit(n)
        .select("product_id", "product_name", "units_sold", "revenue")
    )


BEST_SELLING_PRODUCTS_BY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold,
             CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue
      FROM l WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT s.product_id, p.name AS product_name, s.units_sold, s.revenue
FROM s JOIN products p ON p.id = s.product_id
ORDER BY revenue DESC, product_id LIMIT 10
"""


def top_customers_by_orders(shop_orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most orders; ties go to the lower id."""
    counts = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    named = counts.join(
        customers.select(F.col("id").alias("customer_id"), "first_name", "last_name"),
        "customer_id",
    )
    return (
        named.orderBy(F.desc("order_count"), F.asc("customer_id"))
        .limit(n)
        .select("customer_id", "first_name", "last_name", "order_count")
    )


TOP_CUSTOMERS_BY_ORDERS_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS order_count FROM shop_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, u.first_name, u.last_name, c.order_count
FROM c JOIN customers u ON u.id = c.customer_id
ORDER BY order_count DESC, customer_id LIMIT 10
"""


def _per_dimension(
    order_lines: DataFrame, products: DataFrame, dim: DataFrame, fk: str, key: str, name: str
) -> DataFrame:
    """Units and revenue per dimension row through the product, zero when unsold."""
    return dimension_sales(product_totals(order_lines), products, dim, fk, key, name)


def dimension_sales(
    sold: DataFrame, products: DataFrame, dim: DataFrame, fk: str, key: str, name: str
) -> DataFrame:
    """Roll per-product totals (product_id, units_sold, revenue) up to a dimension.

    Every dimension row is listed; unsold ones report zeros.
    """
    by_dim = (
        sold.join(products.select(F.col("id").alias("product_id"), fk), "product_id")
        .where(F.col(fk).isNotNull())
        .groupBy(fk)
        .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"))
    )
    return (
        dim.select(F.col("id").alias(key), F.col("name").alias(name))
        .join(by_dim.withColumnRenamed(fk, key), key, "left")
        .select(
            key,
            name,
            F.coalesce("units_sold", zero_units()).cast("bigint").alias("units_sold"),
            F.coalesce("revenue", zero_money()).cast("decimal(38,2)").alias("revenue"),
        )
    )


def top_sellers(sold: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with most units among per-product totals; ties to the lower id."""
    named = sold.join(
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
        "product_id",
    )
    return (
        named.orderBy(F.desc("units_sold"), F.asc("product_id"))
        .limit(n)
        .select("product_id", "product_name", F.col("units_sold").cast("bigint").alias("units_sold"))
    )


def sales_by_category(order_lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue per category, every category listed."""
    return _per_dimension(
        order_lines, products, categories, "category_id", "category_id", "category_name"
    )


SALES_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT p.category_id, SUM(l.quantity) AS u, SUM(l.quantity * l.unit_price) AS r
      FROM l JOIN products p ON p.id = l.product_id GROUP BY p.category_id)
SELECT c.id AS category_id, c.name AS category_name,
       CAST(COALESCE(s.u, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(s.r, 0) AS DECIMAL(38,2)) AS revenue
FROM categories c LEFT JOIN s ON s.category_id = c.id
"""


def sales_by_seller(order_lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Units and revenue per seller, every seller listed."""
    return _per_dimension(order_lines, products, sellers, "seller_id", "seller_id", "seller_name")


SALES_BY_SELLER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT p.seller_id, SUM(l.quantity) AS u, SUM(l.quantity * l.unit_price) AS r
      FROM l JOIN products p ON p.id = l.product_id GROUP BY p.seller_id)
SELECT x.id AS seller_id, x.name AS seller_name,
       CAST(COALESCE(s.u, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(s.r, 0) AS DECIMAL(38,2)) AS revenue
FROM sellers x LEFT JOIN s ON s.seller_id = x.id
"""


def monthly_order_counts(shop_orders: DataFrame) -> DataFrame:
    """Orders per calendar month; null times form one null month."""
    return (
        shop_orders.groupBy(month_start("ordered_at").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


MONTHLY_ORDER_COUNTS_SQL = """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month, COUNT(*) AS order_count
FROM shop_orders GROUP BY 1
"""


def new_customers_per_month(customers: DataFrame) -> DataFrame:
    """Customers registered per calendar month; null times form one row."""
    return customers.groupBy(month_start("registered_at").alias("registration_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


NEW_CUSTOMERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', registered_at) AS DATE) AS registration_month,
       COUNT(*) AS new_customers
FROM customers GROUP BY 1
"""


def orders_by_payment_type(shop_orders: DataFrame) -> DataFrame:
    """Orders and stored value per payment type exactly as stored."""
    return shop_orders.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), zero_money()).cast("decimal(38,2)").alias("stored_total"),
    )


ORDERS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS stored_total
FROM shop_orders GROUP BY payment_type
"""


def payment_type_variants(shop_orders: DataFrame) -> DataFrame:
    """Payment types keyed without case or surrounding space, with their spellings."""
    per_spelling = (
        shop_orders.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy(fold_key("payment_type").alias("payment_key"))
        .agg(
            F.array_sort(F.collect_list("payment_type")).alias("variants"),
            F.sum("n").cast("bigint").alias("order_count"),
        )
    )


PAYMENT_TYPE_VARIANTS_SQL = r"""
WITH s AS (SELECT payment_type, COUNT(*) AS n FROM shop_orders
           WHERE payment_type IS NOT NULL GROUP BY payment_type)
SELECT lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) AS payment_key,
       list_sort(list(payment_type)) AS variants, CAST(SUM(n) AS BIGINT) AS order_count
FROM s GROUP BY 1
"""


def shared_emails(customers: DataFrame) -> DataFrame:
    """Email keys carried by two or more customer ids."""
    pairs = (
        customers.where(F.col("email").isNotNull() & F.col("id").isNotNull())
        .select(fold_key("email").alias("email_key"), "id")
        .distinct()
    )
    return (
        pairs.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.array_sort(F.collect_list("id")).alias("customer_ids"))
        .where(F.col("customer_count") >= 2)
    )


SHARED_EMAILS_SQL = r"""
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, id
           FROM customers WHERE email IS NOT NULL)
SELECT email_key, COUNT(*) AS customer_count, list_sort(list(id)) AS customer_ids
FROM k GROUP BY email_key HAVING COUNT(*) >= 2
"""


def low_stock_products(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products with non-null stock below the threshold, negatives included."""
    return products.where(F.col("stock") < F.lit(threshold)).select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "stock",
        "category_id",
        "seller_id",
    )


LOW_STOCK_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, stock, category_id, seller_id
FROM products WHERE stock < 10
"""


def top_products_per_category(
    order_lines: DataFrame, products: DataFrame, categories: DataFrame, n: int = 3
) -> DataFrame:
    """The n best-selling products by units in each category, ranked 1..n.

    The `rank <= n` filter over row_number lets Spark insert a partial
    WindowGroupLimit before the shuffle, so a category holding most products
    sends only n rows per map task.
    """
    sold = product_totals(order_lines).select("product_id", "units_sold")
    placed = sold.join(
        products.select(F.col("id").alias("product_id"), "category_id"), "product_id"
    ).join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    w = Window.partitionBy("category_id").orderBy(F.desc("units_sold"), F.asc("product_id"))
    return (
        placed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category_id", F.col("rank").cast("int").alias("rank"), "product_id", "units_sold")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold
      FROM l WHERE product_id IS NOT NULL GROUP BY product_id),
p AS (SELECT s.product_id, s.units_sold, p.category_id FROM s
      JOIN products p ON p.id = s.product_id
      WHERE p.category_id IN (SELECT id FROM categories)),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id
                                   ORDER BY units_sold DESC, product_id) AS rank FROM p)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, units_sold FROM r WHERE rank <= 3
"""


def customer_revenue_summary(
    customers: DataFrame, shop_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Per customer with orders: order count, line revenue, first and last order."""
    per_order = order_line_totals(order_lines).select(
        F.col("order_id").alias("id"), "revenue"
    )
    per_customer = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .join(per_order, "id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,2)").alias("revenue"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    return per_customer.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    )


CUSTOMER_REVENUE_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, SUM(quantity * unit_price) AS revenue FROM l GROUP BY order_id)
SELECT o.customer_id, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(po.revenue), 0) AS DECIMAL(38,2)) AS revenue,
       MIN(o.ordered_at) AS first_order_at, MAX(o.ordered_at) AS last_order_at
FROM shop_orders o LEFT JOIN po ON po.order_id = o.id
WHERE o.customer_id IN (SELECT id FROM customers)
GROUP BY o.customer_id
"""


def product_sales_summary(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per sold product id: units, revenue, distinct orders and distinct buyers."""
    per_product_order = (
        distinct_lines(order_lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(units_sum().alias("units"), revenue_sum(line_amount()).alias("revenue"))
    )
    buyers = look_up(
        per_product_order, shop_orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id"
    )
    return buyers.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


PRODUCT_SALES_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL)
SELECT l.product_id,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT l.order_id) AS order_count,
       COUNT(DISTINCT o.customer_id) AS customer_count
FROM l LEFT JOIN shop_orders o ON o.id = l.order_id
GROUP BY l.product_id
"""


def monthly_revenue(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per calendar month of the order."""
    per_order = order_line_totals(order_lines).withColumnRenamed("order_id", "id")
    return (
        shop_orders.select("id", month_start("ordered_at").alias("order_month"))
        .join(per_order, "id", "left")
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("line_count"), zero_units()).cast("bigint").alias("line_count"),
            F.coalesce(F.sum("units_sold"), zero_units()).cast("bigint").alias("units_sold"),
            F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,2)").alias("revenue"),
        )
    )


MONTHLY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, COUNT(DISTINCT id) AS n, SUM(quantity) AS u,
              SUM(quantity * unit_price) AS r FROM l GROUP BY order_id)
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month,
       COUNT(*) AS order_count,
       CAST(COALESCE(SUM(po.n), 0) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(po.u), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(po.r), 0) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o LEFT JOIN po ON po.order_id = o.id
GROUP BY 1
"""


def basket_stats_by_month(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Average lines and line value per order, by calendar month."""
    m = monthly_revenue(shop_orders, order_lines)
    return m.select(
        "order_month",
        "order_count",
        (F.col("line_count").cast("double") / F.col("order_count")).alias("avg_lines_per_order"),
        (F.col("revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
    )


BASKET_STATS_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, COUNT(DISTINCT id) AS n, SUM(quantity * unit_price) AS r
       FROM l GROUP BY order_id)
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month,
       COUNT(*) AS order_count,
       CAST(COALESCE(SUM(po.n), 0) AS DOUBLE) / COUNT(*) AS avg_lines_per_order,
       CAST(COALESCE(SUM(po.r), 0) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM shop_orders o LEFT JOIN po ON po.order_id = o.id
GROUP BY 1
"""


def _monthly_by_dimension(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, dim: DataFrame, fk: str
) -> DataFrame:
    """Units and revenue per order month and the product's current dim key."""
    months = shop_orders.where(F.col("ordered_at").isNotNull()).select(
        F.col("id").alias("order_id"), month_start("ordered_at").alias("order_month")
    )
    lines = distinct_lines(order_lines).where(F.col("order_id").isNotNull()).where(F.col("product_id").isNotNull())
    per_month_product = (
        look_up(lines, months, "order_id", "inner")
        .groupBy("order_month", "product_id")
        .agg(units_sum().alias("u"), revenue_sum(line_amount()).alias("r"))
    )
    return (
        per_month_product.join(products.select(F.col("id").alias("product_id"), fk), "product_id")
        .join(dim.select(F.col("id").alias(fk)), fk, "left_semi")
        .groupBy("order_month", fk)
        .agg(
            F.sum("u").cast("bigint").alias("units_sold"),
            F.sum("r").cast("decimal(38,2)").alias("revenue"),
        )
    )


def monthly_sales_by_category(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units and revenue per order month and product category."""
    return _monthly_by_dimension(shop_orders, order_lines, products, categories, "category_id")


MONTHLY_SALES_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month, p.category_id,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue
FROM l JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
JOIN categories c ON c.id = p.category_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2
"""


def seller_monthly_sales(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Units and revenue per order month and the product's seller."""
    return _monthly_by_dimension(shop_orders, order_lines, products, sellers, "seller_id")


SELLER_MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS order_month, p.seller_id,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue
FROM l JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
JOIN sellers s ON s.id = p.seller_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2
"""


def sales_by_city(shop_orders: DataFrame, customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and line revenue per customer city exactly as stored."""
    per_order = order_line_totals(order_lines).select(F.col("order_id").alias("id"), "revenue")
    per_customer = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .join(per_order, "id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    )
    return (
        per_customer.join(customers.select(F.col("id").alias("customer_id"), "city"), "customer_id")
        .groupBy("city")
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.coalesce(F.sum("r"), zero_money()).cast("decimal(38,2)").alias("revenue"),
        )
    )


SALES_BY_CITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, SUM(quantity * unit_price) AS r FROM l GROUP BY order_id)
SELECT c.city, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(po.r), 0) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o JOIN customers c ON c.id = o.customer_id
LEFT JOIN po ON po.order_id = o.id
GROUP BY c.city
"""


def seller_stock_value(products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: product count, units in stock and catalogue value of that stock."""
    per_seller = (
        products.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum(F.col("stock").cast("bigint")).alias("units_in_stock"),
            F.sum(F.col("price") * F.col("stock").cast("decimal(10,0)")).alias("stock_value"),
        )
    )
    return (
        sellers.select(F.col("id").alias("seller_id"))
        .join(per_seller, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("product_count", zero_units()).alias("product_count"),
            F.coalesce("units_in_stock", zero_units()).cast("bigint").alias("units_in_stock"),
            F.coalesce("stock_value", zero_money()).cast("decimal(38,2)").alias("stock_value"),
        )
    )


SELLER_STOCK_VALUE_SQL = """
SELECT s.id AS seller_id, COUNT(p.id) AS product_count,
       CAST(COALESCE(SUM(p.stock), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(p.price * p.stock), 0) AS DECIMAL(38,2)) AS stock_value
FROM sellers s LEFT JOIN products p ON p.seller_id = s.id
GROUP BY s.id
"""


def empty_orders(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose id is the order_id of no line."""
    used = order_lines.select(F.col("order_id").alias("id"))
    return shop_orders.join(used, "id", "left_anti").select(
        F.col("id").alias("order_id"), "customer_id", "ordered_at", "total_amount"
    )


EMPTY_ORDERS_SQL = """
SELECT id AS order_id, customer_id, ordered_at, total_amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
"""


def products_never_sold(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Products whose id is the product_id of no line.

    The line side is reduced to its distinct product ids first, so the hot
    product becomes one row before the anti join.
    """
    sold = order_lines.select(F.col("product_id").alias("id")).distinct()
    return products.join(sold, "id", "left_anti").select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category_id",
        "seller_id",
        "stock",
    )


PRODUCTS_NEVER_SOLD_SQL = """
SELECT id AS product_id, name AS product_name, category_id, seller_id, stock FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.id)
"""


def customers_without_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Customers whose id is the customer_id of no order."""
    buyers = shop_orders.select(F.col("customer_id").alias("id")).distinct()
    return customers.join(buyers, "id", "left_anti").select(
        F.col("id").alias("customer_id"), "first_name", "last_name", "email", "registered_at"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT id AS customer_id, first_name, last_name, email, registered_at FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.id)
"""


def discounted_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold below the product's current price, with the discount."""
    prices = products.where(F.col("price").isNotNull()).select(
        F.col("id").alias("product_id"), F.col("price").alias("catalog_price")
    )
    return (
        look_up(distinct_lines(order_lines).where(F.col("unit_price").isNotNull()), prices, "product_id", "inner")
        .where(F.col("unit_price") < F.col("catalog_price"))
        .select(
            F.col("id").alias("line_id"),
            "order_id",
            "product_id",
            "unit_price",
            "catalog_price",
            (F.col("catalog_price") - F.col("unit_price")).alias("discount"),
        )
    )


DISCOUNTED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.id AS line_id, l.order_id, l.product_id, l.unit_price, p.price AS catalog_price,
       CAST(p.price - l.unit_price AS DECIMAL(19,2)) AS discount
FROM l JOIN products p ON p.id = l.product_id
WHERE l.unit_price < p.price
"""


def orders_before_registration(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed strictly before their customer's registration time."""
    reg = customers.where(F.col("registered_at").isNotNull()).select(
        F.col("id").alias("customer_id"), "registered_at"
    )
    return (
        shop_orders.where(F.col("ordered_at").isNotNull())
        .join(reg, "customer_id")
        .where(F.col("ordered_at") < F.col("registered_at"))
        .select(F.col("id").alias("order_id"), "customer_id", "ordered_at", "registered_at")
    )


ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT o.id AS order_id, o.customer_id, o.ordered_at, c.registered_at
FROM shop_orders o JOIN customers c ON c.id = o.customer_id
WHERE o.ordered_at < c.registered_at
"""
