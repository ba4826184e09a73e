"""Splitting a shop into rows whose keys all hold and rows to set aside.

A row is invalid if one of its foreign keys is null, matches no parent, or
leads to an invalid parent. So invalidity travels down the edges: a line falls
with its order, and the order with its customer. Tables are judged parents
first, and every table meets each of its parents in a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schema import EDGES, TABLES, Edge, Shop
from orderlens.session import materialize

NULL_REFERENCE = "null_reference"
MISSING_PARENT = "missing_parent"
INVALID_PARENT = "invalid_parent"


def parents_first() -> list[str]:
    """The shop's tables, each after all tables that it references."""
    order: list[str] = []
    while len(order) < len(TABLES):
        for name in TABLES:
            if name not in order and all(e.parent in order for e in EDGES if e.child == name):
                order.append(name)
    return order


def judge_rows(rows: DataFrame, edges: list[Edge], parents: dict[str, DataFrame]) -> DataFrame:
    """Add `failures`: one (column_name, parent_id, reason) for each key of a row that fails.

    `parents` holds the judged parent tables. Rows stand on the left of each
    join, so that the children of a hot parent can be split over tasks.
    """
    failures = []
    judged = rows
    for number, edge in enumerate(edges):
        key, sound = f"_key_{number}", f"_sound_{number}"
        # An id counts as valid if any row that carries it is.
        known = parents[edge.parent].groupBy(F.col("id").alias(key)).agg(
            F.max(F.size("failures") == 0).alias(sound))
        judged = judged.join(known.where(F.col(key).isNotNull()), F.col(edge.column) == F.col(key), "left")
        reason = (
            F.when(F.col(edge.column).isNull(), NULL_REFERENCE)
            .when(F.col(sound).isNull(), MISSING_PARENT)
            .when(~F.col(sound), INVALID_PARENT)
        )
        failures.append(F.struct(F.lit(edge.column).alias("column_name"), F.col(edge.column).alias("parent_id"),
                                 reason.alias("reason")))
    found = F.filter(F.array(*failures), lambda f: f["reason"].isNotNull()) if failures else F.expr(
        "CAST(array() AS array<struct<column_name: string, parent_id: bigint, reason: string>>)")
    return judged.select(*rows.columns, found.alias("failures"))


def judge_shop(shop: Shop) -> dict[str, DataFrame]:
    """Every table's distinct rows with their `failures`; a valid row has none.

    The result of a table with foreign keys is stored, because its children
    and both writers read it.
    """
    judged: dict[str, DataFrame] = {}
    for name in parents_first():
        edges = [edge for edge in EDGES if edge.child == name]
        rows = judge_rows(shop.table(name).distinct(), edges, judged)
        judged[name] = materialize(rows) if edges else rows
    return judged


def valid_rows(judged: DataFrame) -> DataFrame:
    """The rows without a failing key, in the table's own columns."""
    return judged.where(F.size("failures") == 0).drop("failures")


def invalid_rows(judged: DataFrame) -> DataFrame:
    """The rows with a failing key, whole, with the list of their `failures`."""
    return judged.where(F.size("failures") > 0)


def failing_keys(invalid: DataFrame, table: str) -> DataFrame:
    """One row per invalid row and failing key."""
    return invalid.select("id", F.explode("failures").alias("f")).select(
        F.lit(table).alias("table_name"), "id", "f.column_name", "f.parent_id", "f.reason")


def _failing_keys_sql() -> str:
    """Each table's invalid rows, parents first, and one select per edge."""
    ctes, selects = [], []
    for name in parents_first():
        edges = [edge for edge in EDGES if edge.child == name]
        for edge in edges:
            reason = (
                f"CASE WHEN c.{edge.column} IS NULL THEN '{NULL_REFERENCE}' "
                f"WHEN NOT EXISTS (SELECT 1 FROM {edge.parent} p WHERE p.id = c.{edge.column}) THEN '{MISSING_PARENT}' "
                f"WHEN c.{edge.column} IN (SELECT id FROM bad_{edge.parent}) THEN '{INVALID_PARENT}' END"
            )
            selects.append(
                f"SELECT * FROM (SELECT DISTINCT '{name}' AS table_name, c.id, '{edge.column}' AS column_name, "
                f"c.{edge.column} AS parent_id, {reason} AS reason FROM {name} c) WHERE reason IS NOT NULL")
        broken = " OR ".join(
            f"c.{edge.column} IS NULL OR c.{edge.column} NOT IN (SELECT id FROM {edge.parent}) "
            f"OR c.{edge.column} IN (SELECT id FROM bad_{edge.parent})" for edge in edges) or "FALSE"
        ctes.append(f"bad_{name} AS (SELECT DISTINCT c.id FROM {name} c WHERE {broken})")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(selects)


# Every invalid row with each of its failing keys.
FAILING_KEYS_SQL = _failing_keys_sql()
