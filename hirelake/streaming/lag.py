"""How far each lake layer has read its topic, from the layer's own checkpoint.

A layer's streaming query notes in its checkpoint which files of the message log each batch takes, and which batches are
complete.  Both are only read here, so the report can run beside the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.message_log import TopicSource, log_schema
from hirelake.streaming.medallion import LAYERS, LakeLayout


def _entry_names(spark: SparkSession, folder: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.globStatus(pattern) or []]


def _file_key(path: Column) -> Column:
    """A log file's segment folder and name, which are the same however its path is spelled."""
    return F.substring_index(path, "/", -2)


def taken_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The message-log files (column file) in all complete batches of a streaming query; none before its first one."""
    complete = [int(name) for name in _entry_names(spark, f"{checkpoint}/commits") if name.isdigit()]
    if not complete:
        return spark.createDataFrame([], "file string")
    # The last line of a batch's entry is how far its source had listed files.
    batch = spark.read.text(f"{checkpoint}/offsets/{max(complete)}", wholetext=True).first()["value"]
    end = F.get_json_object(F.lit(batch.strip().splitlines()[-1]), "$.logOffset").cast("long")
    listed = spark.read.text(f"{checkpoint}/sources/0").select(F.from_json("value", "path string, batchId long").alias("entry"))
    # Spark merges older entries into larger files now and then and may keep both for a while.
    return listed.where(F.col("entry.batchId") <= end).select(_file_key(F.col("entry.path")).alias("file")).distinct()


def layer_lag(spark: SparkSession, source: TopicSource, layout: LakeLayout, layers=LAYERS) -> DataFrame:
    """Per layer and topic partition: messages taken, messages waiting and the time of the earliest one waiting.

    Messages are counted once per log file, whichever the number of layers.  Layers that never ran have all messages waiting.
    """
    if source.log_path is None:
        raise ValueError("only the checkpoints of message-log streams can be read")
    log = spark.read.schema(log_schema()).parquet(source.log_path)
    files = log.groupBy("topic", "partition", _file_key(F.col("_metadata.file_path")).alias("file")).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first"))
    taken = [taken_files(spark, layout.checkpoint(layer)).select(F.lit(layer).alias("layer"), "file", F.lit(True).alias("done"))
             for layer in layers]
    every = taken[0]
    for more in taken[1:]:
        every = every.unionByName(more)
    placed = files.withColumn("layer", F.explode(F.array(*map(F.lit, layers)))).join(every, ["layer", "file"], "left")
    done = F.col("done").isNotNull()
    return placed.groupBy("layer", "topic", "partition").agg(
        F.sum(F.when(done, F.col("messages")).otherwise(0)).alias("taken"),
        F.sum(F.when(done, 0).otherwise(F.col("messages"))).alias("waiting"),
        F.min(F.when(~done, F.col("first"))).alias("waiting_since"))
