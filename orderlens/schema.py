"""Declared schemas of the shop tables and the relationships between them.

Ids are 64-bit, stock and quantity 32-bit, money decimal(18,2) and times
wall-clock timestamps without a zone. Every column except a table's id may be
null. Tables are always read with these schemas, never with inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SELLERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("stock", T.IntegerType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("total_amount", MONEY),
    T.StructField("payment_type", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

# Change batches that arrive after the state tables.
PRODUCT_CHANGES = T.StructType(
    PRODUCTS.fields + [
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

_FEED_TAIL = [
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
]

# Raw exported text: every business column is a string until it is cast.
ORDER_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in ORDERS.fields] + _FEED_TAIL
)
LINE_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in ORDER_LINES.fields] + _FEED_TAIL
)

# Table name -> declared schema. The orders table is stored as `shop_orders`.
TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
}

FEEDS: dict[str, T.StructType] = {
    "product_changes": PRODUCT_CHANGES,
    "order_feed": ORDER_FEED,
    "line_feed": LINE_FEED,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**TABLES, **FEEDS}


@dataclass(frozen=True)
class Edge:
    """A one-to-many relationship: child.column references parent.id."""

    child: str
    column: str
    parent: str


# The five parent-child relationships of the shop.
EDGES: tuple[Edge, ...] = (
    Edge("shop_orders", "customer_id", "customers"),
    Edge("order_lines", "order_id", "shop_orders"),
    Edge("order_lines", "product_id", "products"),
    Edge("products", "category_id", "categories"),
    Edge("products", "seller_id", "sellers"),
)


@dataclass(frozen=True)
class Shop:
    """The six state tables as lazy DataFrames."""

    categories: DataFrame
    sellers: DataFrame
    products: DataFrame
    customers: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Shop":
        current = {name: self.table(name) for name in TABLES}
        current.update(tables)
        return Shop(**current)

    def items(self):
        return [(name, self.table(name)) for name in TABLES]


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a shop folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table or feed with its declared schema (never inferred)."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(folder, name))


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the six state tables of a shop folder."""
    return Shop(**{name: read_table(spark, folder, name) for name in TABLES})
