"""Running file-source streams with checkpoints and idempotent epoch outputs.

A stream reads Parquet files as they land in a folder, with a declared
schema. Progress is recorded in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch. Every micro-batch writes its
output to its own `epoch=<batch id>` folder with overwrite: when a batch is
replayed after a failure, it replaces its own earlier attempt, so no row is
lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in `folder`, about `batch_bytes` at a time."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def epoch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/epoch={batch_id:012d}"


def write_epoch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(epoch_path(folder, batch_id))


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    `availableNow` keeps the limit per trigger, so the input is still
    taken in several micro-batches; a later call with the same checkpoint
    picks up only files that arrived since.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest_epoch(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest epoch folder (the result after the last micro-batch)."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    epochs = spark.read.schema(full).parquet(folder)
    newest = epochs.agg(F.max("epoch")).scalar()
    return epochs.where(F.col("epoch") == newest).drop("epoch")


def all_epochs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of every epoch folder, without the epoch column."""
    return spark.read.schema(schema).parquet(folder)
