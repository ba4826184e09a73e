"""Reading and handing on the tables of a corpus folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import store

__all__ = ["read_table", "store", "sent_if_short", "batches", "labelled_sample"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sent_if_short(frame: DataFrame, rows: int = 300_000) -> DataFrame:
    """A stored table of short rows, marked to be sent to every task if it has at most `rows` of them.

    Joining texts with it then leaves the texts where they are.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def batches(function: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """Turn a function of one Arrow batch into one for `mapInArrow`."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return run


def labelled_sample(labels: DataFrame, label: str, usable, rows: int) -> DataFrame:
    """At most `rows` labelled ids for which `usable` holds, as columns label_id and label.

    Rows without an id or a label are left out, and an id labelled more than
    once counts as 1 if any of its labels is. The choice depends on the ids alone.
    """
    picked = labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label"))
    picked = picked.where(F.col("label_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("label_id")))
    picked = picked.groupBy("label_id").agg(F.max("label").alias("label"))
    return picked.orderBy(F.xxhash64("label_id"), "label_id").limit(rows)
