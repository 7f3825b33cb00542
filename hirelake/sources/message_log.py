"""Message topics as streams: a Kafka topic, or a message-log folder standing in for one.

A message-log folder holds Parquet files with Kafka's columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) split into
segments: a segment holds the messages of one topic partition whose offsets
fall in one range of ``messages_per_segment`` offsets, so no segment holds
more messages than that.  Segment files carry modification times in log
order (offset range first, then topic and partition), and the file stream
source reads them oldest first, one segment per micro-batch when
``maxFilesPerTrigger`` is 1: this is the offline counterpart of Kafka's
``maxOffsetsPerTrigger``.

``land_topic`` restores such a folder from a topic export, where a range of
messages may have been exported twice; a topic holds each (topic, partition,
offset) once, so repeats are dropped while landing.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import MESSAGE_ID, MESSAGE_LOG_SCHEMA, with_fields

MESSAGE_COLUMNS = [f.name for f in MESSAGE_LOG_SCHEMA.fields]
SEGMENT_COL = "segment"
SEGMENT_MESSAGES = 10_000


@dataclass
class TopicSource:
    """Where a stream reads a topic from.

    Either ``log_path`` (a message-log folder) or ``kafka_options`` (options of
    Spark's Kafka source, e.g. ``kafka.bootstrap.servers`` and ``subscribe``;
    the Kafka connector must be on the classpath).
    """

    log_path: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    max_messages_per_batch: int | None = None

    def read_stream(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        if self.log_path is not None:
            reader = spark.readStream.schema(log_schema())
            if self.max_messages_per_batch is not None:
                reader = reader.option("maxFilesPerTrigger", 1)
            return reader.parquet(self.log_path).select(*MESSAGE_COLUMNS)
        reader = (
            spark.readStream.format("kafka").options(**self.kafka_options)
            .option("startingOffsets", starting).option("failOnDataLoss", "false")
        )
        if self.max_messages_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_messages_per_batch))
        return reader.load().select(*MESSAGE_COLUMNS)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """The whole topic as a batch DataFrame."""
        if self.log_path is not None:
            return spark.read.schema(log_schema()).parquet(self.log_path).select(*MESSAGE_COLUMNS)
        return (
            spark.read.format("kafka").options(**self.kafka_options)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest")
            .option("failOnDataLoss", "false").load().select(*MESSAGE_COLUMNS)
        )


def log_schema():
    return with_fields(MESSAGE_LOG_SCHEMA, (SEGMENT_COL, "string"))


def segment_label(messages_per_segment: int):
    """Sortable segment name: offset range, then topic, then partition."""
    return F.concat_ws(
        "_",
        F.lpad(F.floor(F.col("offset") / F.lit(messages_per_segment)).cast("string"), 15, "0"),
        F.regexp_replace(F.col("topic"), r"[^A-Za-z0-9.-]", "-"),
        F.lpad(F.col("partition").cast("string"), 6, "0"),
    )


def land_topic(export: DataFrame, path: str, messages_per_segment: int = SEGMENT_MESSAGES,
               ordered: bool = True, append: bool = False) -> int:
    """Write a topic export as a message-log folder; returns the number of segments put in order.

    One shuffle removes repeated messages and gathers each segment into one
    task (a segment is bounded by ``messages_per_segment``), so every segment
    is one file.  With ``ordered``, for streams that take one segment at a time,
    file times are then set in segment order through the Hadoop file system,
    one metadata call per segment.  ``append`` adds to a folder landed before.
    """
    spark = export.sparkSession
    labelled = export.select(*MESSAGE_COLUMNS).withColumn(SEGMENT_COL, segment_label(messages_per_segment))
    # Copies of a message share its segment, so they are found where the segment is gathered.
    messages = labelled.repartition(SEGMENT_COL).dropDuplicates([SEGMENT_COL, *MESSAGE_ID])
    (messages.sortWithinPartitions(SEGMENT_COL, "offset")
     .write.mode("append" if append else "errorifexists").partitionBy(SEGMENT_COL).parquet(path))
    return _order_segment_files(spark, path) if ordered else 0


def _order_segment_files(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{SEGMENT_COL}=*/*.parquet"))
    files = sorted(str(s.getPath().toString()) for s in statuses)
    base = int(time.time() * 1000) - len(files)
    for i, f in enumerate(files):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(f), base + i, -1)
    return len(files)


def start_offsets_at(log: DataFrame, start_time) -> DataFrame:
    """Per (topic, partition): the first offset a stream started at ``start_time`` reads.

    That is one more than the greatest offset whose timestamp is at or before
    the start, or the partition's smallest offset when there is none.  One row
    per topic partition.
    """
    at = F.lit(start_time).cast("timestamp")
    return log.groupBy("topic", "partition").agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") <= at, F.col("offset"))) + 1,
            F.min("offset"),
        ).alias("start_offset")
    )


def kafka_starting_offsets(starts: DataFrame) -> str:
    """The ``startingOffsets`` JSON of Kafka's source for a start-offset table.

    The table has one row per topic partition, so collecting it is bounded by
    the partition count of the topic.
    """
    import json

    by_topic: dict[str, dict[str, int]] = {}
    for r in starts.collect():
        by_topic.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(by_topic)
