"""A file layout that serves reads on several columns.

Rows are cut into equal parts by the first column, each part by the second, and
each of those by the third. Every file then spans a small range of all three,
so a read on any of them skips most files by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.storage import refuse_existing, write_table

TIES = 1024


def _spread(column: Column, dtype: T.DataType, key: str) -> Column:
    """The column as a number whose ties are parted by a hash of the key, so that a hot value can be cut."""
    if isinstance(dtype, T.TimestampNTZType):
        column = F.unix_micros(column.cast("timestamp"))
    return column.cast("decimal(28,0)") * TIES + F.pmod(F.xxhash64(key), F.lit(TIES))


def grid_cells(df: DataFrame, columns: Sequence[str], parts: int, key: str = "id") -> DataFrame:
    """Add `file_no`: the cell of each row when every column cuts the cells before it into `parts` equal ones.

    The cuts are quantiles worked out for all cells at once. Rows without a
    value are dealt to the parts by a hash.
    """
    cut = df.withColumn("file_no", F.lit(0))
    shares = [n / parts for n in range(1, parts)]
    for column in columns:
        cut = cut.withColumn("_value", _spread(F.col(column), df.schema[column].dataType, key))
        bounds = cut.groupBy("file_no").agg(F.percentile_approx("_value", shares, 100_000).alias("_bounds"))
        # One row per cell, at most `parts` to the power of the number of columns.
        above = F.size(F.filter("_bounds", lambda bound: F.col("_value") > bound))
        part = F.when(F.col("_value").isNull(), F.pmod(F.xxhash64(key, F.lit(column)), F.lit(parts))).otherwise(above)
        cut = cut.join(F.broadcast(bounds), "file_no").withColumn("file_no", (F.col("file_no") * parts + part).cast("int"))
        cut = cut.drop("_value", "_bounds")
    return cut.select(*df.columns, "file_no")


def store_grid(spark: SparkSession, df: DataFrame, path: str, columns: Sequence[str], parts: int = 4) -> DataFrame:
    """Write a table with one file per cell and return it with the `file_no` of each row."""
    refuse_existing(spark, path)
    cells = parts ** len(columns)
    write_table(grid_cells(df, columns, parts).repartition(cells, "file_no"), path, ["file_no"])
    return spark.read.schema(T.StructType([*df.schema.fields, T.StructField("file_no", T.IntegerType())])).parquet(path)
