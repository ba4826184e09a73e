"""orderlens: retail order analytics on Spark.

The library keeps an online shop's six tables (customers, categories, sellers,
products, orders and order lines) as typed Parquet, applies change batches to
them, checks their keys and references, joins them along their relationships
and reports on them. Every operator takes and returns lazy DataFrames, so
Catalyst prunes columns, pushes filters into the scans and plans the shuffles.
"""

from orderlens.schema import TABLES, Shop, read_shop

__all__ = ["TABLES", "Shop", "read_shop"]
