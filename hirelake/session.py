"""Session settings and the shared work folder.

Jobs that must materialise intermediate results (lake layers, stream
checkpoints, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent, as in local
tests, is a private folder created and registered as the checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every session of the library relies on: UTC clock for calendar
# days, adaptive execution for runtime re-planning of joins and partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for large clusters: many shuffle partitions that adaptive
# execution coalesces to ~128 MB each, skewed partitions split, scan splits of
# 256 MB.  Tune the partition count to the shuffled volume of the largest job.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "268435456",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "hirelake") -> SparkSession:
    """A local-mode session with the library's recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="hirelake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/hirelake/{purpose}-{uuid.uuid4().hex[:12]}"


CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_checkpoints(spark: SparkSession, path: str) -> Iterator[None]:
    """Streams that run inside write their checkpoint files faster when ``path`` is on a local disk.

    Each micro-batch writes three or four such files.  By default Hadoop starts
    several shell commands for each of them on a local disk, which takes longer
    than a small batch's own work.  Spark's other writer needs fewer.  Other
    file systems, and a writer that the session has chosen, are left as they are.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    local = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if not local or spark.conf.get(CHECKPOINT_WRITER, None):
        yield
        return
    spark.conf.set(CHECKPOINT_WRITER, PLAIN_CHECKPOINT_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    root = root.rstrip("/")
    file_path = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(file_path):
        return file_path
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True):
    """Batch scan of one Parquet table; filters and projections push into the scan.

    A table no larger than one scan split may hold one row group, which one
    task reads alone.  It is spread round-robin, so that the parsing after it
    runs in parallel; that shuffles one split's bytes at most.
    """
    return read_folder(spark, table_path(root, name), spread)


def read_folder(spark: SparkSession, path: str, spread: bool = True):
    """As ``read_table``, for the path of a table."""
    df = spark.read.parquet(path)
    if spread and fits_one_split(spark, path):
        df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


def fits_one_split(spark: SparkSession, path: str) -> bool:
    """Whether the files under a path are no larger together than one scan split."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(folder).getLength() <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
