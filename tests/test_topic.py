"""Publishing fetched postings to a topic log: one message each, offsets continue, keys kept."""

import os

from pyspark.sql import functions as F
from hirelake.sinks.topic import publish


def _check_offsets(log, total):
    """Several partitions, each numbered from 0 without gaps."""
    parts = log.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*"), F.count_distinct("offset")).collect()
    assert len(parts) > 1 and sum(p[3] for p in parts) == total
    assert all(p[1] == 0 and p[2] + 1 == p[3] == p[4] for p in parts)


def test_messages_without_a_key_are_spread(spark, work_dir):
    rows = spark.range(60).selectExpr("cast(null as string) as k", "cast(id as string) as v")
    publish(rows, "v", "made.up", log_path=f"{work_dir}/log", key_col="k", partitions=3)
    assert spark.read.parquet(f"{work_dir}/log").select("partition").distinct().count() == 3


def test_topic_source_batch_read_equals_landed_log(spark, odd, work_dir):
    from hirelake.session import read_table
    from hirelake.sources.message_log import MESSAGE_COLUMNS, TopicSource, land_topic

    path = os.path.join(work_dir, "landed")
    segments = land_topic(read_table(spark, odd, "posting_log"), path, 500)
    got = TopicSource(log_path=path).read_batch(spark)
    expected = read_table(spark, odd, "posting_log").dropDuplicates(["topic", "partition", "offset"])
    assert got.columns == MESSAGE_COLUMNS and segments >= 3
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_a_repeated_batch_adds_no_message(spark, work_dir):
    log_path = f"{work_dir}/log"
    rows = spark.range(40).selectExpr("cast(id as string) as v")
    for name, part in (("b-1", rows.where("v < 20")), ("b-2", rows.where("v >= 20")), ("b-1", rows.where("v < 20")), ("b-2", rows)):
        publish(part, "v", "made.up", log_path=log_path, partitions=3, batch=name)
    _check_offsets(spark.read.parquet(log_path), 40)
    # An attempt that failed midway leaves no marker; its messages are replaced.
    os.remove(f"{log_path}/segment=b-2/_SUCCESS")
    publish(rows.where("v >= 20"), "v", "made.up", log_path=log_path, partitions=3, batch="b-2")
    log = spark.read.parquet(log_path)
    _check_offsets(log, 40)
    assert log.select(F.col("value").cast("string")).distinct().count() == 40
