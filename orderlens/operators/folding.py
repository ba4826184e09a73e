"""A base table that late and withdrawn changes can still be folded into.

The table keeps every version of a row beside the one in force, so a fold
needs neither the original table nor the earlier feed: a change that arrives
late with a lower seq loses to the one folded before, and a second copy of a
folded (id, seq) pair rejects both and brings back the version they had
replaced. Versions are stored by id range, and a fold reads and rewrites only
the ranges whose ids it carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.records import Parent, classify_changes
from orderlens.sources.ranges import RANGE_WIDTH, RangeTable, touched_ranges

CURRENT = "current"
# An accepted version, or a row of the first table, that another one replaced.
REPLACED = "replaced"


class FoldingTable:
    """The versions of a table's rows, with the standing of each.

    `standing` is 'current', 'replaced', or the reason why a change was
    rejected. Rows of the table as first stored have `fed` false and no seq.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: T.StructType, width: int = RANGE_WIDTH):
        self.columns = columns
        self.versions = RangeTable(spark, folder, T.StructType([
            *columns.fields,
            T.StructField("seq", T.LongType()),
            T.StructField("reject_column", T.StringType()),
            T.StructField("fed", T.BooleanType()),
            T.StructField("standing", T.StringType()),
        ]), width)

    def start(self, rows: DataFrame) -> None:
        """Store the table that changes will be folded into, unless that was done before."""
        if not self.versions.exists():
            self.versions.replace(rows.select(
                *self.columns.fieldNames(), F.lit(None).cast("bigint").alias("seq"),
                F.lit(None).cast("string").alias("reject_column"), F.lit(False).alias("fed"),
                F.lit(CURRENT).alias("standing")))

    def fold(self, changes: DataFrame, parents: Sequence[Parent] = (), mark: str = "fold") -> None:
        """Fold cast change rows into the table, as a keyed merge of all changes so far would.

        `changes` has the table's columns, seq and reject_column. Within the
        touched ranges every change is judged again, so its standing is what
        one merge of the whole feed would give it.
        """
        names = [*self.columns.fieldNames(), "seq", "reject_column"]
        new = changes.select(*names).persist()
        try:
            touched = touched_ranges(new, self.versions.width)
            self._settle(touched, new, parents, mark)
        finally:
            new.unpersist()

    def judge_waiting(self, parents: Sequence[Parent], mark: str = "judge") -> None:
        """Judge changes again that were rejected for a missing parent which exists by now."""
        waiting = self.versions.read().where(F.col("standing") == "missing_parent")
        for number, parent in enumerate(parents):
            ids = parent.table.select(F.col("id").alias(f"_parent_{number}"))
            waiting = waiting.join(ids, F.col(parent.column) == F.col(f"_parent_{number}"), "left_semi")
        touched = touched_ranges(waiting, self.versions.width)
        if touched:
            self._settle(touched, None, parents, mark)

    def _settle(self, touched: set[int], new: DataFrame | None, parents: Sequence[Parent], mark: str) -> None:
        names = [*self.columns.fieldNames(), "seq", "reject_column"]
        stored = self.versions.read(touched)
        fed = stored.where("fed").select(*names)
        accepted, rejected = classify_changes(fed if new is None else fed.unionByName(new), parents)
        top = accepted.groupBy(F.col("id").alias("_id")).agg(F.max("seq").alias("_top"))
        candidates = stored.where("NOT fed").select(*names, "fed").unionByName(
            accepted.select(*names, F.lit(True).alias("fed")))
        in_force = F.when(F.col("fed"), F.col("seq") == F.col("_top")).otherwise(F.col("_top").isNull())
        judged = candidates.join(top, F.col("id") == F.col("_id"), "left").select(
            *names, "fed", F.when(in_force, CURRENT).otherwise(REPLACED).alias("standing"))
        turned_down = rejected.select(*names, F.lit(True).alias("fed"), F.col("reason").alias("standing"))
        self.versions.replace(judged.unionByName(turned_down), touched, mark, ["standing"])

    def current(self) -> DataFrame:
        """The table's rows in force, with the seq of the change each was taken from."""
        rows = self.versions.read().where(F.col("standing") == CURRENT)
        return rows.select(*self.columns.fieldNames(), "seq")

    def quarantine(self) -> DataFrame:
        """The rejected changes, each with its reason."""
        rows = self.versions.read().where(~F.col("standing").isin(CURRENT, REPLACED))
        return rows.select(*self.columns.fieldNames(), "seq", F.col("standing").alias("reason"))

    def accepted_ids(self) -> DataFrame:
        """The distinct ids that an accepted change carries."""
        rows = self.versions.read().where(F.col("fed") & F.col("standing").isin(CURRENT, REPLACED))
        return rows.select("id").distinct()
