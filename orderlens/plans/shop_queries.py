"""Ready-to-run queries over a shop folder.

Each function takes a SparkSession and the folder holding the shop's Parquet
tables, reads only the tables it needs with their declared schemas, and
returns a lazy DataFrame. Nothing here collects; the caller decides whether to
show, write or count the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import forecast, integrity, joins, records, reports
from orderlens.plans import change_jobs, upkeep_jobs
from orderlens.schema import read_shop, read_table
from orderlens.session import new_folder
from orderlens.sources.grid import store_grid
from orderlens.sources.loading import load_table as cast_line_feed


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


# Named reports.

def best_selling_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n products with the most units sold."""
    lines, products = _t(spark, folder, "order_lines", "products")
    return reports.best_selling_products(lines, products, n)


def top_customers_by_orders(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n customers who placed the most orders."""
    orders, customers = _t(spark, folder, "shop_orders", "customers")
    return reports.top_customers_by_orders(orders, customers, n)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per category, unsold ones included."""
    lines, products, categories = _t(spark, folder, "order_lines", "products", "categories")
    return reports.sales_by_category(lines, products, categories)


def monthly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per calendar month."""
    (orders,) = _t(spark, folder, "shop_orders")
    return reports.monthly_order_counts(orders)


# Further reports.

def sales_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    lines, products, sellers = _t(spark, folder, "order_lines", "products", "sellers")
    return reports.sales_by_seller(lines, products, sellers)


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers, lines = _t(spark, folder, "shop_orders", "customers", "order_lines")
    return reports.sales_by_city(orders, customers, lines)


def orders_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    (orders,) = _t(spark, folder, "shop_orders")
    return reports.orders_by_payment_type(orders)


def new_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    (customers,) = _t(spark, folder, "customers")
    return reports.new_customers_per_month(customers)


def low_stock_products(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    (products,) = _t(spark, folder, "products")
    return reports.low_stock_products(products, threshold)


def best_selling_products_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    lines, products = _t(spark, folder, "order_lines", "products")
    return reports.best_selling_products_by_revenue(lines, products, n)


def top_products_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    lines, products, categories = _t(spark, folder, "order_lines", "products", "categories")
    return reports.top_products_per_category(lines, products, categories, n)


def customer_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    customers, orders, lines = _t(spark, folder, "customers", "shop_orders", "order_lines")
    return reports.customer_revenue_summary(customers, orders, lines)


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines, orders = _t(spark, folder, "order_lines", "shop_orders")
    return reports.product_sales_summary(lines, orders)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return reports.monthly_revenue(orders, lines)


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, categories = _t(
        spark, folder, "shop_orders", "order_lines", "products", "categories"
    )
    return reports.monthly_sales_by_category(orders, lines, products, categories)


def seller_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, sellers = _t(
        spark, folder, "shop_orders", "order_lines", "products", "sellers"
    )
    return reports.seller_monthly_sales(orders, lines, products, sellers)


def basket_stats_by_month(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return reports.basket_stats_by_month(orders, lines)


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return records.order_total_mismatches(orders, lines)


def empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return reports.empty_orders(orders, lines)


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    products, lines = _t(spark, folder, "products", "order_lines")
    return reports.products_never_sold(products, lines)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    customers, orders = _t(spark, folder, "customers", "shop_orders")
    return reports.customers_without_orders(customers, orders)


def discounted_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines, products = _t(spark, folder, "order_lines", "products")
    return reports.discounted_lines(lines, products)


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    (customers,) = _t(spark, folder, "customers")
    return reports.shared_emails(customers)


def payment_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    (orders,) = _t(spark, folder, "shop_orders")
    return reports.payment_type_variants(orders)


def seller_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    products, sellers = _t(spark, folder, "products", "sellers")
    return reports.seller_stock_value(products, sellers)


def orders_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers = _t(spark, folder, "shop_orders", "customers")
    return reports.orders_before_registration(orders, customers)


# Joins.

def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    customers, orders = _t(spark, folder, "customers", "shop_orders")
    return joins.customer_orders(customers, orders)


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products = _t(spark, folder, "shop_orders", "order_lines", "products")
    return joins.order_items(orders, lines, products)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    products, categories, sellers = _t(spark, folder, "products", "categories", "sellers")
    return joins.product_catalog(products, categories, sellers)


def category_products(spark: SparkSession, folder: str) -> DataFrame:
    categories, products = _t(spark, folder, "categories", "products")
    return joins.category_products(categories, products)


def seller_products(spark: SparkSession, folder: str) -> DataFrame:
    sellers, products = _t(spark, folder, "sellers", "products")
    return joins.seller_products(sellers, products)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = read_shop(spark, folder)
    return joins.sales_fact(s.order_lines, s.shop_orders, s.customers, s.products, s.categories, s.sellers)


# Keys and quality.

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_keys(read_shop(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(read_shop(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.integrity_audit(read_shop(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.column_profile(read_shop(spark, folder))


# Record management.

def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line feed cast to order-line types, failures marked."""
    (feed,) = _t(spark, folder, "line_feed")
    return cast_line_feed(feed)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    products, changes, categories, sellers = _t(
        spark, folder, "products", "product_changes", "categories", "sellers"
    )
    return records.upsert_products(products, changes, categories, sellers)


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers, feed = _t(spark, folder, "shop_orders", "customers", "order_feed")
    return records.upsert_orders(orders, customers, feed)


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers, order_feed, lines, products, line_feed = _t(
        spark, folder, "shop_orders", "customers", "order_feed", "order_lines", "products", "line_feed"
    )
    order_ids = records.merged_order_ids(orders, customers, order_feed)
    return records.upsert_order_lines(lines, products, order_ids, line_feed)


def adjust_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock after subtracting every order line, with oversold products flagged."""
    products, lines = _t(spark, folder, "products", "order_lines")
    return records.adjust_stock(products, lines)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return records.order_totals(orders, lines).drop("customer_id")


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed rows per feed and reason."""
    from orderlens.operators.quality import feed_reject_summary as summary

    s = read_shop(spark, folder)
    order_feed, line_feed, changes = _t(spark, folder, "order_feed", "line_feed", "product_changes")
    return summary(s, order_feed, line_feed, changes)


# Storage and layout. Targets are new folders below the shared folder that
# the session names in spark.checkpoint.dir.

LOOKUP_CUSTOMERS = (42, 1, 3, 99)
LOOKUP_RANGE = ("2024-11-01 00:00:00", "2024-12-01 00:00:00")


def store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six tables under a new folder; row counts of what was read back."""
    from orderlens.session import new_folder
    from orderlens.sources.storage import store_tables as store, stored_row_counts

    return stored_row_counts(store(spark, read_shop(spark, folder), new_folder(spark, "shop")))


def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Type, store and check the six tables; one summary row per table."""
    from orderlens.plans.batch_jobs import load_shop_tables as job
    from orderlens.session import new_folder

    return job(spark, folder, new_folder(spark, "shop"))


def cluster_table(spark: SparkSession, folder: str) -> DataFrame:
    """Orders laid out by month and customer, read back from the new layout."""
    from orderlens.session import new_folder
    from orderlens.sources.storage import cluster_table as cluster

    (orders,) = _t(spark, folder, "shop_orders")
    return cluster(spark, orders, new_folder(spark, "orders_by_month"))


def lookup_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of a list of customers: the read an index on customer serves."""
    from orderlens.sources.storage import lookup

    (orders,) = _t(spark, folder, "shop_orders")
    return lookup(orders, "customer_id", values=LOOKUP_CUSTOMERS,
                  columns=["id", "customer_id", "ordered_at", "total_amount"])


def lookup_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed in a half-open time range: the read an index on time serves."""
    from orderlens.sources.storage import lookup

    (orders,) = _t(spark, folder, "shop_orders")
    return lookup(orders, "ordered_at", between=LOOKUP_RANGE,
                  columns=["id", "customer_id", "ordered_at", "payment_type"])


def deduplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines stored again with repeated rows removed."""
    from orderlens.session import new_folder
    from orderlens.sources.storage import deduplicate_order_lines as dedupe

    (lines,) = _t(spark, folder, "order_lines")
    return dedupe(spark, lines, new_folder(spark, "order_lines_distinct"))


def apply_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merged product table after the change batch, as stored."""
    from orderlens.plans.batch_jobs import apply_catalog_changes as job
    from orderlens.session import new_folder

    return job(spark, folder, new_folder(spark, "catalog"))


def record_order_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merged order lines after recording the order and line feeds, as stored."""
    from orderlens.plans.batch_jobs import record_order_batch as job
    from orderlens.session import new_folder

    return job(spark, folder, new_folder(spark, "orders_batch"))


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The four named reports stored under a dated folder; one row per report."""
    from orderlens.plans.batch_jobs import report_refresh as job
    from orderlens.session import new_folder

    return job(spark, folder, new_folder(spark, "reports"))


# Time series, sketches and baskets.

def rolling_revenue_30d(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.timeseries import rolling_revenue_30d as op

    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return op(orders, lines)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.timeseries import customer_order_gaps as op

    (orders,) = _t(spark, folder, "shop_orders")
    return op(orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.timeseries import cohort_retention as op

    (orders,) = _t(spark, folder, "shop_orders")
    return op(orders)


def monthly_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.timeseries import monthly_revenue_yoy as op

    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return op(orders, lines)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.timeseries import product_price_history as op

    products, changes = _t(spark, folder, "products", "product_changes")
    return op(products, changes)


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.sketches import approx_distinct_buyers_per_product as op

    lines, orders = _t(spark, folder, "order_lines", "shop_orders")
    return op(lines, orders)


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.sketches import approx_distinct_customers_per_month as op

    (orders,) = _t(spark, folder, "shop_orders")
    return op(orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.sketches import approx_order_value_quantiles as op

    orders, lines = _t(spark, folder, "shop_orders", "order_lines")
    return op(orders, lines)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.operators.sketches import approx_heavy_hitter_products as op

    (lines,) = _t(spark, folder, "order_lines")
    return op(lines)


def bought_together_pairs(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    from orderlens.operators.baskets import bought_together_pairs as op

    (lines,) = _t(spark, folder, "order_lines")
    return op(lines, min_orders)


def frequent_product_sets(spark: SparkSession, folder: str, min_support: float = 0.005) -> DataFrame:
    from orderlens.operators.baskets import frequent_product_sets as op

    (lines,) = _t(spark, folder, "order_lines")
    return op(lines, min_support)


# Upkeep of the tables. Each job writes below a new folder.

def build_valid_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Store the shop without rows that break a key; each broken key of the rows set aside."""
    return upkeep_jobs.build_valid_shop(spark, folder, new_folder(spark, "valid_shop"))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers that share an email and move their orders; a row per customer that stays."""
    return upkeep_jobs.merge_duplicate_customers(spark, folder, new_folder(spark, "merged_customers"))


def anonymize_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with names and emails erased where nothing happened since the start of 2023."""
    return upkeep_jobs.anonymize_inactive_customers(spark, folder, new_folder(spark, "anonymized"))


def merge_lines_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the line feed into lines stored by id range; a row per range with what changed in it."""
    return upkeep_jobs.merge_lines_by_range(spark, folder, new_folder(spark, "lines_by_range"))


def update_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category sales before and after the three batches, by adding only what these change."""
    return change_jobs.update_category_totals(spark, folder, new_folder(spark, "category_totals"))


def compare_shop_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ between the shop as it is and after its batches and the merging of customers."""
    return change_jobs.compare_shop_versions(spark, folder, new_folder(spark, "versions"))


def price_when_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after the feeds, beside the catalogue price of its product at order time."""
    return change_jobs.price_when_ordered(spark, folder)


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock shared out among the lines that the feed adds, first come first served."""
    return change_jobs.allocate_stock(spark, folder)


def cluster_orders_for_all_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Orders stored in 64 files that reads by id, customer or time can skip."""
    (orders,) = _t(spark, folder, "shop_orders")
    return store_grid(spark, orders, new_folder(spark, "orders_grid"), ["id", "ordered_at", "customer_id"])


def export_database_load(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rows of the shop as text lines for a relational database."""
    return upkeep_jobs.export_database_load(spark, folder, new_folder(spark, "export"))


def product_demand_forecast(
    spark: SparkSession, folder: str, forecast_month: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Units each product is expected to sell in a month, learnt from the orders before it."""
    products, orders, lines = _t(spark, folder, "products", "shop_orders", "order_lines")
    return forecast.product_demand_forecast(products, orders, lines, forecast_month)


# Trained models.

def customer_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Ordering customers grouped by recency, frequency and spending (k-means)."""
    from orderlens.operators.models import customer_segments as op

    customers, orders, lines = _t(spark, folder, "customers", "shop_orders", "order_lines")
    return op(customers, orders, lines, k)


def product_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top-n products per customer from implicit-feedback ALS on units bought."""
    from orderlens.operators.models import product_recommendations as op

    orders, lines, products = _t(spark, folder, "shop_orders", "order_lines", "products")
    return op(orders, lines, products, n)
