"""Tables cut into id ranges, so that a change rewrites only the ranges it touches.

Below the table's folder, `data` holds one folder per write, with a subfolder
for each range written, and `versions` holds one small list per version that
says which write has the current rows of each range. A new version is a new
list; rows of untouched ranges stay in the files they are in. Nothing is
overwritten or deleted, so readers of an earlier version are never disturbed
and an interrupted write leaves the last complete version in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import child_names

RANGE_WIDTH = 100_000
_ENTRIES = T.StructType([T.StructField("range_no", T.LongType()), T.StructField("written", T.StringType())])


def range_number(key: str | Column, width: int = RANGE_WIDTH) -> Column:
    """key / width, rounded down, also below zero; null for a null key."""
    value = F.col(key) if isinstance(key, str) else key
    whole = F.call_function("div", value, F.lit(width).cast("bigint"))
    return whole - F.when(value % width < 0, 1).otherwise(0)


@dataclass(frozen=True)
class RangeTable:
    """A stored table with a bigint `id`, cut into ranges of `width` ids.

    Rows without an id form a part of their own that writes only add to. The
    list of ranges is kept on Spark's driver, as the list of a table's files
    is; it has one entry per `width` ids.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    width: int = RANGE_WIDTH

    def _versions(self) -> list[str]:
        """Names of the complete versions, oldest first: number, mark and attempt."""
        root = f"{self.folder}/versions"
        names = [name for name in child_names(self.spark, root)
                 if "_SUCCESS" in child_names(self.spark, f"{root}/{name}")]
        return sorted(names, key=lambda name: int(name.split(".")[0]))

    def exists(self) -> bool:
        return bool(self._versions())

    def has(self, mark: str) -> bool:
        """Whether a complete version was written under this mark."""
        return any(name.split(".")[1] == mark for name in self._versions())

    def placement(self) -> dict[int | None, list[str]]:
        """The writes that hold each range's current rows."""
        latest = self._versions()[-1]
        entries = self.spark.read.schema(_ENTRIES).parquet(f"{self.folder}/versions/{latest}").collect()
        places: dict[int | None, list[str]] = {}
        for entry in entries:
            places.setdefault(entry.range_no, []).append(entry.written)
        return places

    def _path(self, written: str, number: int | None) -> str:
        name = "__HIVE_DEFAULT_PARTITION__" if number is None else number
        return f"{self.folder}/data/{written}/range_no={name}"

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The current rows, of all ranges or of the given ones."""
        paths = [self._path(written, number) for number, writes in self.placement().items()
                 for written in writes if only is None or number in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, touched: Collection[int] | None = None, mark: str = "rows",
                sort_by: Collection[str] = ()) -> None:
        """Make `rows` the whole content of the `touched` ranges, in a new version.

        Without `touched`, `rows` is the whole table. Rows without an id are
        added to those there. Each range goes to one task, unless it is so
        large that adaptive execution splits it.
        """
        before = self.placement() if touched is not None else {}
        written = uuid.uuid4().hex[:12]
        path = f"{self.folder}/data/{written}"
        placed = rows.select(*self.schema.fieldNames(), range_number("id", self.width).alias("range_no"))
        placed.hint("rebalance", "range_no").sortWithinPartitions("range_no", *sort_by, "id").write.partitionBy(
            "range_no").parquet(path)
        kept = [(number, name) for number, names in before.items() for name in names
                if number is None or number not in touched]
        new = [name.split("=")[1] for name in child_names(self.spark, path) if name.startswith("range_no=")]
        added = [(None if name.startswith("__") else int(name), written) for name in new]
        number = int(self._versions()[-1].split(".")[0]) + 1 if before else 0
        entries = self.spark.createDataFrame(kept + added, _ENTRIES)
        entries.coalesce(1).write.parquet(f"{self.folder}/versions/{number}.{mark}.{uuid.uuid4().hex[:8]}")

    def merge(self, rows: DataFrame, mark: str = "merge") -> set[int]:
        """Put `rows` in place of all rows with their ids; returns the ranges rewritten.

        `rows` holds each id once and comes from stored data, as it is read
        more than once.
        """
        touched = touched_ranges(rows, self.width)
        if touched:
            kept = self.read(touched).join(rows.select("id"), "id", "left_anti")
            self.replace(kept.unionByName(rows), touched, mark)
        return touched


def touched_ranges(rows: DataFrame, width: int = RANGE_WIDTH) -> set[int]:
    """The ranges that hold an id of `rows`: at most one number per range of the table."""
    numbers = rows.where(F.col("id").isNotNull()).select(range_number("id", width).alias("n")).distinct()
    return {row.n for row in numbers.collect()}
