"""Running aggregations and start-time streams over a topic.

Running counts are stateful streaming aggregations: Spark keeps one count
per key in its state store, checkpointed with the query, so a restart
resumes the counts instead of counting again.  In update mode every
micro-batch writes only the keys whose count changed, into its own folder;
the current counts are, per key, the row of the latest batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.dedup import latest_per_key
from hirelake.operators.parse import parse_postings, parse_skill_events
from hirelake.sources.message_log import TopicSource
from hirelake.streaming.medallion import DRAIN

BATCH_COL = "batch_id"


def company_counts(messages: DataFrame) -> DataFrame:
    """Valid messages per non-null company name."""
    valid = parse_postings(messages, dedup=False).where("valid")
    return (valid.where(F.col("company_name").isNotNull())
            .groupBy("company_name").agg(F.count(F.lit(1)).alias("job_count")))


def skill_counts(messages: DataFrame) -> DataFrame:
    """Skill events per trimmed, lower-cased skill name (once per event)."""
    from hirelake.plans.skill_events import normalised_skills
    return normalised_skills(parse_skill_events(messages)).groupBy("skill").agg(
        F.count(F.lit(1)).alias("events"))


def start_running_counts(counts: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep ``counts`` current in ``out_path``: each batch writes its changed keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COL}={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DRAIN)).start()


def read_running_counts(spark: SparkSession, out_path: str, keys: list[str], schema: str) -> DataFrame:
    """Current counts: per key, its row from the latest batch that changed it."""
    rows = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(out_path)
    value_cols = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    return latest_per_key(rows, keys, [BATCH_COL], value_cols)


def tail_stream(spark: SparkSession, source: TopicSource, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset.

    ``starts`` has one row per topic partition (see ``start_offsets_at``), so
    the broadcast is bounded by the topic's partition count.  With Kafka the
    offsets become the source's ``startingOffsets`` instead.
    """
    if source.log_path is None:
        from hirelake.sources.message_log import kafka_starting_offsets
        return source.read_stream(spark, starting=kafka_starting_offsets(starts))
    stream = source.read_stream(spark)
    return (stream.join(F.broadcast(starts), ["topic", "partition"])
            .where(F.col("offset") >= F.col("start_offset"))
            .select(*stream.columns))


def midpoint_time(log: DataFrame) -> dt.datetime:
    """The instant halfway between a log's first and last message times."""
    r = log.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).first()
    return r["a"] + (r["b"] - r["a"]) / 2
