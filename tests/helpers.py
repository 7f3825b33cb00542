"""Builders of small message logs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import MESSAGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def message_log(spark: SparkSession, payloads, topic: str = "jobs.raw", partition: int = 0,
                start_offset: int = 0, timestamps=None) -> DataFrame:
    """One message per payload (text, bytes or None), offsets counting up, one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        ts = timestamps[i] if timestamps else T0 + dt.timedelta(seconds=i)
        rows.append((None, value, topic, partition, start_offset + i, ts))
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)
