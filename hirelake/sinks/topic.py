"""Publishing messages to a topic.

With ``kafka_options`` the rows go to a Kafka topic through Spark's Kafka
sink (the connector must be on the classpath).  Without it the topic is a
message-log folder of Parquet files with Kafka's columns, which the
``message_log`` stream source reads back: offsets continue per partition
from the log's current end, so publishing twice appends, never overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirelake.sinks.snapshots import Folder
from hirelake.sources.message_log import SEGMENT_COL


def _current_ends(spark, path: str, batch: str | None):
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return None
    if batch is not None:
        # What an attempt that failed left of this batch is replaced.
        log = log.where(F.col(SEGMENT_COL).cast("string") != batch)
    return log.groupBy("partition").agg(F.max("offset").alias("_end"))


def publish(df: DataFrame, value_col: str, topic: str, log_path: str | None = None,
            key_col: str | None = None, partitions: int | None = None,
            kafka_options: dict[str, str] | None = None, batch: str | None = None) -> None:
    """Publish one message per row: ``value_col`` as UTF-8 bytes, optional key.

    A failed write raises, failing the run; delivery is at least once.  A
    message-log topic gets one task per partition, by default as many as the
    cluster has task slots; name a fixed number where a key must keep its
    partition from run to run.

    ``batch`` names a micro-batch that may be published again after a crash.  A
    message log keeps each batch in a segment of its own and skips one that is
    complete, so a repeat adds no message; such a log takes batches only.  In
    Kafka the messages carry the name in the header ``batch``, by which a
    consumer recognises a repeat.
    """
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    messages = df.select(key.alias("key"), F.col(value_col).cast("binary").alias("value"))
    if kafka_options is not None:
        if batch is not None:
            header = F.struct(F.lit("batch").alias("key"), F.lit(batch).cast("binary").alias("value"))
            messages = messages.withColumn("headers", F.array(header))
        (messages.write.format("kafka").options(**kafka_options).option("topic", topic).save())
        return
    if log_path is None:
        raise ValueError("either log_path or kafka_options is required")
    spark = df.sparkSession
    if batch is not None and Folder(spark, log_path).exists(f"{SEGMENT_COL}={batch}/_SUCCESS"):
        return
    partitions = partitions or spark.sparkContext.defaultParallelism
    # Keyed messages go to the partition of their key's hash; those without a key are spread.
    unkeyed = F.when(F.col("key").isNull(), F.xxhash64("value"))
    spread = messages.repartition(partitions, "key", unkeyed) if key_col else messages.repartition(partitions)
    numbered = spread.withColumns({
        "partition": F.spark_partition_id(),
        "_idx": F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
    })
    ends = _current_ends(spark, log_path, batch)
    if ends is not None:
        # One row per topic partition: bounded by ``partitions``, safe to broadcast.
        numbered = numbered.join(F.broadcast(ends), "partition", "left")
        start = F.coalesce(F.col("_end") + 1, F.lit(0))
    else:
        start = F.lit(0)
    out = numbered.select(
        "key", "value", F.lit(topic).alias("topic"), F.col("partition").cast("int").alias("partition"),
        (start + F.col("_idx")).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    if batch is not None:
        out.write.mode("overwrite").parquet(f"{log_path}/{SEGMENT_COL}={batch}")
    else:
        out.write.mode("append").parquet(log_path)
