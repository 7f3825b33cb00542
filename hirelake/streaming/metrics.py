"""Per-batch ingestion counts emitted by the stream itself.

The counts are observed metrics (``DataFrame.observe``) attached to the
parsed stream in front of the Silver sink: Spark computes them while it
writes the batch, so they cost no second pass.  A query listener on the
driver gathers them from each batch's progress event; one row per batch.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from hirelake.streaming.medallion import await_all

METRIC_COLUMNS = ["messages", "valid", "dead_letters", "accepted", "distinct_ids_estimate"]


def ingest_metrics() -> list[Column]:
    valid = F.col("valid")
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("dead_letters"),
        F.count_if(valid & F.col("title").isNotNull()).alias("accepted"),
        F.approx_count_distinct(F.when(valid, F.col("id"))).alias("distinct_ids_estimate"),
    ]


def observe_ingest(parsed: DataFrame, name: str) -> DataFrame:
    """The parsed stream with the ingest counts observed under ``name``."""
    return parsed.observe(name, *ingest_metrics())


class BatchMetrics(StreamingQueryListener):
    """Collects the observed metrics ``name`` of every batch of the queries it hears."""

    def __init__(self, name: str, columns: list[str] | None = None):
        self.name = name
        self.columns = columns or METRIC_COLUMNS
        self.rows: dict[int, dict] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        metrics = event.progress.observedMetrics.get(self.name)
        if metrics is not None:
            with self._lock:
                self.rows[event.progress.batchId] = metrics.asDict()

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def wait_for(self, batches: int, timeout_seconds: float = 60) -> None:
        """Progress events arrive asynchronously; wait until ``batches`` have been heard, or raise."""
        deadline = time.time() + timeout_seconds
        while len(self.rows) < batches:
            if time.time() > deadline:
                raise TimeoutError(f"heard of {len(self.rows)} of {batches} batches within {timeout_seconds} seconds")
            time.sleep(0.05)

    def follow(self, spark: SparkSession, start: Callable[[], StreamingQuery]) -> DataFrame:
        """Start a query, wait until it ends and return what was observed of its batches."""
        spark.streams.addListener(self)
        try:
            query = start()
            await_all({self.name: query})
            last = query.lastProgress
            self.wait_for(last["batchId"] + 1 if last else 0)
        finally:
            spark.streams.removeListener(self)
        return self.to_frame(spark)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per batch; bounded by the number of batches of the run."""
        with self._lock:
            rows = [(b, *[m[c] for c in self.columns]) for b, m in sorted(self.rows.items())]
        schema = "batch_id bigint, " + ", ".join(f"{c} bigint" for c in self.columns)
        return spark.createDataFrame(rows, schema)
