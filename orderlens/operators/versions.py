"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Every inserted, updated or deleted id of a table, with the columns whose values changed.

    Both versions hold each id once. Values are equal only if they are the same
    in every character; null equals only null.
    """
    names = [name for name in before.columns if name != "id"]
    old = before.select("id", F.struct(*names).alias("old"))
    new = after.select("id", F.struct(*names).alias("new"))
    changed = F.filter(F.array(*[F.when(~F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")), n) for n in names]),
                       lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    none = F.expr("CAST(array() AS array<string>)")
    return old.join(new, "id", "full").select(
        F.lit(table).alias("table_name"), "id", change.alias("change"),
        F.when(change == "updated", changed).otherwise(none).alias("changed_columns"),
    ).where((F.col("change") != "updated") | (F.size("changed_columns") > 0))
