"""Key and reference checks, and a column profile, over all six shop tables.

Spark does not enforce primary or foreign keys on Parquet tables, so these
table-wide checks are how a caller finds broken keys. Each check is an
aggregate or an anti join per table, unioned by name into one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schema import EDGES, TABLES, Shop


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(shop: Shop) -> DataFrame:
    """Repeated ids with their row count, and one row counting null ids, per table."""
    frames = []
    for name, df in shop.items():
        frames.append(
            df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("id").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), "id", "row_count")
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, id, COUNT(*) AS row_count FROM {name} "
    f"GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"
    for name in TABLES
)


def dangling_references(shop: Shop) -> DataFrame:
    """Distinct child rows whose foreign key is null or matches no parent.

    Columns: table_name, id, column_name, parent_id and problem ('null' or
    'orphan'). Identical repeated child rows give one row.
    """
    frames = []
    for edge in EDGES:
        child = shop.table(edge.child).select("id", F.col(edge.column).alias("parent_id"))
        parent = shop.table(edge.parent).select(F.col("id").alias("parent_id"))
        missing = (
            child.join(parent, "parent_id", "left_anti")
            .distinct()
            .select(
                F.lit(edge.child).alias("table_name"),
                "id",
                F.lit(edge.column).alias("column_name"),
                "parent_id",
                F.when(F.col("parent_id").isNull(), "null").otherwise("orphan").alias("problem"),
            )
        )
        frames.append(missing)
    return _union(frames)


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Null and dangling references on all five edges, one row per child row and edge."""
    return dangling_references(shop).drop("problem")


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{e.child}' AS table_name, c.id, '{e.column}' AS column_name, "
    f"c.{e.column} AS parent_id FROM {e.child} c "
    f"WHERE c.{e.column} IS NULL OR c.{e.column} NOT IN (SELECT id FROM {e.parent} WHERE id IS NOT NULL)"
    for e in EDGES
)


def integrity_audit(shop: Shop) -> DataFrame:
    """One count per table and check with at least one finding.

    check is null_id, repeated_id, null_reference or orphan_reference. Null
    ids and references count offending rows, identical repeated rows once;
    repeated_id counts distinct ids on more than one row.
    """
    frames = []
    for name, df in shop.items():
        null_ids = (
            df.where(F.col("id").isNull()).distinct()
            .agg(F.count(F.lit(1)).alias("finding_count"))
            .select(F.lit(name).alias("table_name"), F.lit("null_id").alias("check"),
                    F.lit(None).cast("string").alias("column_name"), "finding_count")
        )
        repeated = (
            df.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("finding_count"))
            .select(F.lit(name).alias("table_name"), F.lit("repeated_id").alias("check"),
                    F.lit(None).cast("string").alias("column_name"), "finding_count")
        )
        frames += [null_ids, repeated]
    for edge in EDGES:
        child = shop.table(edge.child)
        parent = shop.table(edge.parent).select(F.col("id").alias("_parent"))
        # One anti join finds both kinds: a null key never matches a parent.
        offending = (
            child.join(parent, F.col(edge.column) == F.col("_parent"), "left_anti")
            .distinct()
            .groupBy(
                F.when(F.col(edge.column).isNull(), "null_reference")
                .otherwise("orphan_reference").alias("check")
            )
            .agg(F.count(F.lit(1)).alias("finding_count"))
        )
        frames.append(
            offending.select(
                F.lit(edge.child).alias("table_name"), "check",
                F.lit(edge.column).alias("column_name"), "finding_count",
            )
        )
    return _union(frames).where(F.col("finding_count") > 0)


def _audit_sql() -> str:
    parts = []
    for name in TABLES:
        parts.append(
            f"SELECT '{name}' AS table_name, 'null_id' AS \"check\", CAST(NULL AS VARCHAR) AS column_name, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name} WHERE id IS NULL)) AS finding_count"
        )
        parts.append(
            f"SELECT '{name}', 'repeated_id', NULL, (SELECT COUNT(*) FROM (SELECT id FROM {name} "
            f"WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))"
        )
    for e in EDGES:
        parts.append(
            f"SELECT '{e.child}', 'null_reference', '{e.column}', (SELECT COUNT(*) FROM "
            f"(SELECT DISTINCT * FROM {e.child} WHERE {e.column} IS NULL))"
        )
        parts.append(
            f"SELECT '{e.child}', 'orphan_reference', '{e.column}', (SELECT COUNT(*) FROM "
            f"(SELECT DISTINCT * FROM {e.child} c WHERE {e.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {e.parent} p WHERE p.id = c.{e.column})))"
        )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE finding_count > 0"


INTEGRITY_AUDIT_SQL = _audit_sql()


def column_profile(shop: Shop) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column of every table.

    One aggregate pass per table; the distinct counts are exact and run as
    Spark's expand-and-aggregate rewrite, so no column is collected anywhere.
    """
    frames = []
    for name, df in shop.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in cols:
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n__{c}"))
            aggs.append(F.countDistinct(F.col(c)).alias(f"d__{c}"))
        stats = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `n__{c}`, `d__{c}`" for c in cols)
        frames.append(
            stats.selectExpr(
                f"'{name}' AS table_name",
                "row_count",
                f"stack({len(cols)}, {stack}) AS (column_name, null_count, distinct_count)",
            ).select(
                "table_name", "column_name", "row_count",
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("distinct_count").cast("bigint").alias("distinct_count"),
            )
        )
    return _union(frames)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({f.name}) AS null_count, COUNT(DISTINCT {f.name}) AS distinct_count FROM {name}"
    for name, schema in TABLES.items()
    for f in schema.fields
)
