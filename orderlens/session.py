"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution re-plans joins at run
# time, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Stream state (the line ids seen so far) grows with the table; RocksDB
    # keeps it off the JVM heap and on local disk, partitioned like a shuffle.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("orderlens")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a cluster run over `input_bytes` of Parquet input.

    Shuffle partitions start at about one per `partition_bytes` of input (at
    least 200), and adaptive execution merges the ones that turn out small,
    so wide stages neither spill nor run thousands of tiny tasks. Skewed join
    partitions above a few times the median are split.
    """
    partitions = max(200, input_bytes // partition_bytes)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write their new tables, stream checkpoints and lineage cuts below it.
    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    not visible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="orderlens-")
    if not spark.sparkContext.getCheckpointDir():
        # The context then names this folder to later calls.
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df):
    """Write a DataFrame used several times to the shared checkpoint folder and read it back.

    A reliable checkpoint: later branches scan the stored rows instead of
    recomputing them, and a lost executor recovers from the stored files.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    The stored copy cuts the lineage, survives lost executors, and lets Spark
    plan later joins from its real size.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder on the file system Spark writes to; none if it is missing."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def local_path(path: str) -> str:
    """Strip a file: scheme for Python-side checks on local paths."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)
