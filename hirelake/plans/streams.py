"""Streaming jobs over the posting and skill topics.

Each job restores the topic from its export (``posting_log`` or
``skill_event_log``) into a message-log folder, runs its streaming queries
until the topic is drained (``availableNow``), and returns what the sinks
hold, read back from their folders.  ``update_lake`` is the job for a live
topic: it takes a ``TopicSource``, Kafka options included, and fixed paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.schemas import GOLD_COLUMNS, POSTING_SCHEMA
from hirelake.session import new_work_folder, quick_local_checkpoints, read_table
from hirelake.sinks.compaction import CompactedFolder
from hirelake.sinks.gold_store import GoldStore
from hirelake.sources.message_log import MESSAGE_COLUMNS, SEGMENT_MESSAGES, TopicSource, land_topic, log_schema, start_offsets_at
from hirelake.streaming import lag, medallion, running
from hirelake.streaming.medallion import DRAIN, LakeLayout
from hirelake.streaming.metrics import BatchMetrics

# Messages per micro-batch of the jobs that limit their rate.  The others take all that the topic holds at once, so that
# every task slot reads a segment.
DEFAULT_BATCH_CAP = 1000
RESTART_BATCH_CAP = 1000
# Micro-batches that a lake's Gold collects before they are folded into its snapshot.
FOLD_AT = 100


def _landed(spark: SparkSession, root: str, table: str, work: str, cap: int | None = None) -> TopicSource:
    path = f"{work}/topic"
    land_topic(read_table(spark, root, table), path, cap or SEGMENT_MESSAGES, ordered=cap is not None)
    return TopicSource(log_path=path, max_messages_per_batch=cap)


def _gold(spark: SparkSession, root: str, work: str) -> GoldStore:
    start = read_table(spark, root, "serving_jobs").select(*GOLD_COLUMNS)
    return GoldStore(spark, f"{work}/gold").initialise(start)


# -- reading the topics -------------------------------------------------------------

def stream_replay_earliest(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    """The posting topic read as a stream from its earliest message, sunk and read back."""
    work = new_work_folder(spark, "replay")
    source = _landed(spark, root, "posting_log", work, cap)
    q = (source.read_stream(spark).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**DRAIN).start())
    medallion.await_all({"replay": q})
    return spark.read.parquet(f"{work}/out").select(*MESSAGE_COLUMNS)


def stream_tail_latest(spark: SparkSession, root: str, start_time: dt.datetime | None = None) -> DataFrame:
    """Skill-topic messages appended after ``start_time`` (default: the log's midpoint)."""
    return _tail(spark, root, start_time, parse=False)


def skill_event_stream_append(spark: SparkSession, root: str, start_time: dt.datetime | None = None,
                              jdbc_url: str | None = None, table: str = "skill_events",
                              properties: dict[str, str] | None = None) -> DataFrame:
    """Skill events arriving after ``start_time`` appended, unfiltered, to their own table.

    The table is a lake folder (the file sink's log makes each batch land
    once), or, with ``jdbc_url``, a database table appended batch by batch so
    that a replayed batch adds no rows; credentials come in ``properties``.
    """
    return _tail(spark, root, start_time, parse=True, jdbc=(jdbc_url, table, properties or {}))


def _tail(spark, root, start_time, parse: bool, jdbc=(None, None, None)) -> DataFrame:
    from hirelake.operators.parse import parse_skill_events
    work = new_work_folder(spark, "skill-tail")
    log = read_table(spark, root, "skill_event_log")
    start_time = start_time or running.midpoint_time(log)
    starts = start_offsets_at(log, start_time)
    source = _landed(spark, root, "skill_event_log", work)
    stream = running.tail_stream(spark, source, starts)
    out = parse_skill_events(stream) if parse else stream
    url, table, properties = jdbc
    if url is not None:
        from hirelake.sinks.jdbc import append_batch_once
        stage = f"{table}_stage"
        q = (out.writeStream.foreachBatch(
                lambda df, batch_id: append_batch_once(df, batch_id, url, table, stage, properties))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(**DRAIN).start())
        medallion.await_all({"tail": q})
        return spark.read.jdbc(url, table, properties=properties)
    q = (out.writeStream.format("parquet").option("path", f"{work}/table")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(**DRAIN).start())
    medallion.await_all({"tail": q})
    return spark.read.parquet(f"{work}/table")


def rate_limited_batches(spark: SparkSession, root: str, cap: int = DEFAULT_BATCH_CAP) -> DataFrame:
    """Message count of every micro-batch of the posting stream capped at ``cap`` messages."""
    work = new_work_folder(spark, "rate-limited")
    source = _landed(spark, root, "posting_log", work, cap)
    name = f"sizes_{abs(hash(work)) % 10_000_000}"
    counted = source.read_stream(spark).observe(name, F.count(F.lit(1)).alias("messages"))
    with quick_local_checkpoints(spark, work):
        return BatchMetrics(name, ["messages"]).follow(spark, lambda: (
            counted.writeStream.format("noop").option("checkpointLocation", f"{work}/checkpoint").trigger(**DRAIN).start()))


# -- the lake layers ----------------------------------------------------------------

def _run_layers(spark, root, layers, cap=None):
    work = new_work_folder(spark, "medallion")
    source = _landed(spark, root, "posting_log", work, cap)
    layout = LakeLayout(root=f"{work}/lake")
    gold = _gold(spark, root, work) if "gold" in layers else None
    with quick_local_checkpoints(spark, work):
        medallion.await_all(medallion.start_medallion(spark, source, layout, gold, layers=layers))
    return source, layout, gold


def stream_bronze_layer(spark: SparkSession, root: str) -> DataFrame:
    """Every posting message as one Bronze text line, written by the stream and read back."""
    _, layout, _ = _run_layers(spark, root, ("bronze",))
    return medallion.read_bronze(spark, layout)


def stream_dead_letter_layer(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters written by the stream and read back."""
    _, layout, _ = _run_layers(spark, root, ("dead_letter",))
    return medallion.read_dead_letters(spark, layout)


def stream_silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows written by the stream and read back, repeats kept."""
    _, layout, _ = _run_layers(spark, root, ("silver",))
    return medallion.read_silver(spark, layout)


def stream_gold_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The serving table after the stream's micro-batch upserts, starting from serving_jobs."""
    _, _, gold = _run_layers(spark, root, ("gold",))
    return gold.read()


def gold_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The serving table read from its last snapshot alone, after the stream has upserted the topic.

    The older half of the topic comes first and is folded into a snapshot; the
    rest goes on top of it and is folded in turn.
    """
    work = new_work_folder(spark, "gold-compaction")
    source, gold = TopicSource(log_path=f"{work}/topic"), _gold(spark, root, work)
    for run, half in enumerate(_halves(read_table(spark, root, "posting_log"))):
        land_topic(half, source.log_path, ordered=False, append=run > 0)
        medallion.await_all({"gold": medallion.start_layer(spark, source, LakeLayout(root=f"{work}/lake"), "gold", gold)})
        gold.fold_changes()
    return gold.read(snapshot_only=True)


def silver_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Silver read through compacted files, folded once between two micro-batches and once after the last."""
    work = new_work_folder(spark, "silver-compaction")
    source, layout = TopicSource(log_path=f"{work}/topic"), LakeLayout(root=f"{work}/lake")
    silver = CompactedFolder(spark, layout.path("silver"), POSTING_SCHEMA)
    for run, half in enumerate(_halves(read_table(spark, root, "posting_log"))):
        land_topic(half, source.log_path, ordered=False, append=run > 0)
        medallion.await_all({"silver": medallion.start_layer(spark, source, layout, "silver")})
        silver.compact()
    return silver.read()


def _halves(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The older and the newer messages of each topic partition."""
    # One row per topic partition.
    middle = log.groupBy("topic", "partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("middle"))
    placed = log.join(F.broadcast(middle), ["topic", "partition"])
    return placed.where("offset <= middle").drop("middle"), placed.where("offset > middle").drop("middle")


def stream_postings_to_lake(spark: SparkSession, root: str, cap: int = DEFAULT_BATCH_CAP) -> DataFrame:
    """All four layers from one topic, each its own query; rows each layer received."""
    source, layout, gold = _run_layers(spark, root, medallion.LAYERS, cap)
    return medallion.layer_receipts(spark, source, layout, gold)


def update_lake(spark: SparkSession, source: TopicSource, layout: LakeLayout, start: DataFrame,
                trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Bring all four layers up to date with a topic; returns their ended queries.

    Run it again on the same layout to take what has arrived since: each layer
    goes on from its own checkpoint.  ``start`` is the serving table that Gold
    begins with on the first run.  With another ``trigger`` than the default,
    which ends once the topic is drained, the job keeps running.  Gold is
    compacted between two batches whenever FOLD_AT of them are waiting.
    """
    gold = GoldStore(spark, layout.path("gold"), fold_at=FOLD_AT)
    if not gold.exists():
        gold.initialise(start)
    queries = medallion.start_medallion(spark, source, layout, gold, trigger)
    medallion.await_all(queries)
    return queries


def lake_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """What three runs of ``update_lake`` on one lake add to each layer: over the older half of
    the topic, over the whole topic, and over the same topic again."""
    work = new_work_folder(spark, "lake-runs")
    older, newer = _halves(read_table(spark, root, "posting_log"))
    source = TopicSource(log_path=f"{work}/topic")
    letters = f"{work}/dead-letters"
    layout = LakeLayout(root=f"{work}/lake", dead_letter_topic={"log_path": letters})
    start = read_table(spark, root, "serving_jobs").select(*GOLD_COLUMNS)
    gold = GoldStore(spark, layout.path("gold"))
    rows, held, last_batch = [], {"dead_letter": 0, "silver": 0}, -1
    for run, arrived in enumerate((older, newer, None), 1):
        if arrived is not None:
            land_topic(arrived, source.log_path, ordered=False, append=run > 1)
        # A run without a cap takes one batch, far fewer than the progress reports that a query keeps.
        queries = update_lake(spark, source, layout, start)
        messages = sum(p["numInputRows"] for p in queries["bronze"].recentProgress)
        now = {"dead_letter": spark.read.schema(log_schema()).parquet(letters).count(), "silver": medallion.read_silver(spark, layout).count()}
        changes = gold.changes().where(F.col("batch_id") > last_batch)
        upserted, newest = changes.agg(F.count_distinct("id"), F.max("batch_id")).first()
        rows += [(run, "bronze", messages), *((run, layer, now[layer] - held[layer]) for layer in now), (run, "gold", upserted)]
        held, last_batch = now, last_batch if newest is None else newest
    return spark.createDataFrame(rows, "run int, layer string, rows bigint")


def stream_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """How far each layer lags behind the topic, where Gold stopped after the older half and the others took all."""
    work = new_work_folder(spark, "lag")
    older, newer = _halves(read_table(spark, root, "posting_log"))
    source, layout = TopicSource(log_path=f"{work}/topic"), LakeLayout(root=f"{work}/lake")
    land_topic(older, source.log_path, ordered=False)
    medallion.await_all(medallion.start_medallion(spark, source, layout, _gold(spark, root, work)))
    land_topic(newer, source.log_path, ordered=False, append=True)
    medallion.await_all({layer: medallion.start_layer(spark, source, layout, layer) for layer in medallion.LAYERS if layer != "gold"})
    return lag.layer_lag(spark, source, layout)


def stream_restart_resume(spark: SparkSession, root: str, cap: int = RESTART_BATCH_CAP) -> DataFrame:
    """Run the layers, stop them after their first micro-batch, restart from the
    checkpoints and drain; returns the Silver rows written over both runs."""
    work = new_work_folder(spark, "restart")
    source = _landed(spark, root, "posting_log", work, cap)
    layout = LakeLayout(root=f"{work}/lake")
    gold = _gold(spark, root, work)
    with quick_local_checkpoints(spark, work):
        first = medallion.start_medallion(spark, source, layout, gold)
        medallion.stop_after_first_batch(first)
        medallion.await_all(medallion.start_medallion(spark, source, layout, gold))
    return medallion.read_silver(spark, layout)


def stream_batch_metrics(spark: SparkSession, root: str, cap: int = DEFAULT_BATCH_CAP) -> DataFrame:
    """Per micro-batch of the Silver stream: messages, valid, dead letters, rows accepted
    for Gold and an estimate of distinct ids, observed while the batch is written."""
    work = new_work_folder(spark, "batch-metrics")
    source = _landed(spark, root, "posting_log", work, cap)
    name = f"ingest_{abs(hash(work)) % 10_000_000}"
    layout = LakeLayout(root=f"{work}/lake", observe_as=name)
    with quick_local_checkpoints(spark, work):
        return BatchMetrics(name).follow(spark, lambda: medallion.start_layer(spark, source, layout, "silver"))


# -- running counts -----------------------------------------------------------------

def stream_company_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running Silver rows per company, kept by a stateful stream; the counts after draining."""
    work = new_work_folder(spark, "company-counts")
    source = _landed(spark, root, "posting_log", work)
    q = running.start_running_counts(running.company_counts(source.read_stream(spark)),
                                     f"{work}/counts", f"{work}/checkpoint")
    medallion.await_all({"counts": q})
    return running.read_running_counts(spark, f"{work}/counts", ["company_name"],
                                       "company_name string, job_count bigint")


def stream_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running events per skill, kept by a stateful stream; the counts after draining."""
    work = new_work_folder(spark, "skill-counts")
    source = _landed(spark, root, "skill_event_log", work)
    q = running.start_running_counts(running.skill_counts(source.read_stream(spark)),
                                     f"{work}/counts", f"{work}/checkpoint")
    medallion.await_all({"counts": q})
    return running.read_running_counts(spark, f"{work}/counts", ["skill"], "skill string, events bigint")
