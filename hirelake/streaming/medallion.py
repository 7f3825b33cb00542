"""The posting stream fanned out to the lake layers, each an independent, resumable query.

* Bronze: every message's payload as one text line, valid or not.
* Dead letters: messages that do not parse or lack an id, as JSON ``{raw, error}``.
* Silver: valid messages as typed rows with the eleven posting columns, repeats kept.
* Gold: per micro-batch, the last accepted message per id upserted into the
  serving table (``GoldStore``); empty batches are skipped, replays change nothing.
* Raw archive (optional): each decoded payload with its topic, partition,
  offset and timestamp, so Silver and Gold can be rebuilt in arrival order.

Each layer is its own streaming query with its own checkpoint, so each resumes
after its last committed batch; the file sinks are exactly-once through their
commit logs and the Gold writer skips batches it has already written.  The
queries share no state, so when one fails the others are stopped.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.json_text import decode_utf8
from hirelake.functions.timestamps import utc_date
from hirelake.operators.parse import dead_letters, parse_postings, silver_rows
from hirelake.schemas import POSTING_SCHEMA, SILVER_COLUMNS, with_fields
from hirelake.sinks.gold_store import GoldStore
from hirelake.sinks.topic import publish
from hirelake.sources.message_log import SEGMENT_MESSAGES, TopicSource

LAYERS = ("bronze", "dead_letter", "silver", "gold")
INGESTION_DATE = "ingestion_date"
DEAD_LETTER_TOPIC = "jobs.dlq"
RAW_ARCHIVE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, raw string"
DRAIN = {"availableNow": True}


@dataclass
class LakeLayout:
    """Folders of the layers and of their checkpoints under one root.

    Each folder can be overridden; an empty override counts as unset.  With
    ``dead_letter_topic`` (``{"kafka_options": {...}}`` or ``{"log_path": ...}``)
    dead letters go to a topic instead of their folder, marked by micro-batch, so
    that a batch repeated after a crash adds none (``sinks.topic.publish``).
    """

    root: str
    bronze: str | None = None
    dead_letter: str | None = None
    silver: str | None = None
    gold: str | None = None
    raw_archive: str | None = None
    checkpoints: str | None = None
    silver_by_ingestion_date: bool = False
    observe_as: str | None = None
    dead_letter_topic: dict | None = None

    def path(self, layer: str) -> str:
        given = getattr(self, layer)
        return given if given else f"{self.root.rstrip('/')}/{layer}/jobs"

    def checkpoint(self, layer: str) -> str:
        base = self.checkpoints if self.checkpoints else f"{self.root.rstrip('/')}/checkpoints/jobs"
        return f"{base.rstrip('/')}/{layer}"


# -- layer frames -------------------------------------------------------------------

def bronze_lines(messages: DataFrame) -> DataFrame:
    """The decoded payload of every message; a null payload gives an empty line."""
    return messages.select(F.coalesce(decode_utf8("value"), F.lit("")).alias("value"))


def dead_letter_values(messages: DataFrame) -> DataFrame:
    return dead_letters(parse_postings(messages, dedup=False))


def silver_values(messages: DataFrame, observe_as: str | None = None) -> DataFrame:
    parsed = parse_postings(messages, dedup=False)
    if observe_as:
        from hirelake.streaming.metrics import observe_ingest
        parsed = observe_ingest(parsed, observe_as)
    return silver_rows(parsed)


def silver_values_with_date(messages: DataFrame) -> DataFrame:
    """Silver rows with ``ingestion_date``, the UTC date of the message timestamp."""
    parsed = parse_postings(messages, dedup=False).where("valid")
    return parsed.select(*SILVER_COLUMNS, utc_date("timestamp").alias(INGESTION_DATE))


def raw_archive_values(messages: DataFrame) -> DataFrame:
    """Decoded payloads beside their arrival columns."""
    return messages.select("topic", "partition", "offset", "timestamp", decode_utf8("value").alias("raw"))


# -- starting and waiting -----------------------------------------------------------

def start_layer(spark: SparkSession, source: TopicSource, layout: LakeLayout, layer: str,
                gold: GoldStore | None = None, trigger: dict | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start the streaming query of one layer."""
    messages = source.read_stream(spark)
    trigger = trigger or DRAIN
    name = query_name or f"{layer}-{abs(hash(layout.root)) % 10_000_000}"
    if layer == "gold":
        if gold is None:
            raise ValueError("the gold layer needs a GoldStore")
        small = source.max_messages_per_batch is not None and source.max_messages_per_batch <= SEGMENT_MESSAGES
        writer = gold.candidates(messages).writeStream.foreachBatch(
            lambda df, batch_id: gold.upsert_candidates(df, batch_id, one_task=small))
    elif layer == "dead_letter" and layout.dead_letter_topic:
        writer = dead_letter_values(messages).writeStream.foreachBatch(
            lambda df, batch_id: publish(df, df.columns[0], DEAD_LETTER_TOPIC, batch=batch_name(spark, batch_id), **layout.dead_letter_topic))
    else:
        dated = layer == "silver" and layout.silver_by_ingestion_date
        if layer == "silver" and layout.observe_as and not dated:
            frame = silver_values(messages, layout.observe_as)
        else:
            frame = {
                "bronze": bronze_lines, "dead_letter": dead_letter_values, "raw_archive": raw_archive_values,
                "silver": silver_values_with_date if dated else silver_values,
            }[layer](messages)
        fmt = "text" if layer in ("bronze", "dead_letter") else "parquet"
        writer = frame.writeStream.format(fmt).option("path", layout.path(layer)).outputMode("append")
        if dated:
            writer = writer.partitionBy(INGESTION_DATE)
    return (writer.option("checkpointLocation", layout.checkpoint(layer))
            .trigger(**trigger).queryName(name).start())


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for the running micro-batch that stays the same when it is repeated; the query's id is kept in its checkpoint."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id:09d}"


def start_medallion(spark: SparkSession, source: TopicSource, layout: LakeLayout, gold: GoldStore,
                    trigger: dict | None = None, layers=LAYERS) -> dict[str, StreamingQuery]:
    return {layer: start_layer(spark, source, layout, layer, gold, trigger) for layer in layers}


def await_all(queries: dict[str, StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries.values()):
            for q in queries.values():
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            time.sleep(poll_seconds)
        for q in queries.values():
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()


def stop_after_first_batch(queries: dict[str, StreamingQuery], timeout_seconds: float = 600) -> None:
    """Stop each query once it has completed at least one micro-batch."""
    deadline = time.time() + timeout_seconds
    pending = dict(queries)
    while pending and time.time() < deadline:
        for layer, q in list(pending.items()):
            if q.exception() is not None:
                for other in queries.values():
                    other.stop()
                raise q.exception()
            if q.recentProgress or not q.isActive:
                q.stop()
                del pending[layer]
        time.sleep(0.05)
    for q in pending.values():
        q.stop()


# -- reading layers back ------------------------------------------------------------

def read_bronze(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return spark.read.text(layout.path("bronze"))


def read_dead_letters(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return spark.read.text(layout.path("dead_letter"))


def read_silver(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    schema = with_fields(POSTING_SCHEMA, (INGESTION_DATE, "date")) if layout.silver_by_ingestion_date else POSTING_SCHEMA
    return spark.read.schema(schema).parquet(layout.path("silver"))


def read_raw_archive(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return spark.read.schema(RAW_ARCHIVE_SCHEMA).parquet(layout.path("raw_archive"))


def layer_receipts(spark: SparkSession, source: TopicSource, layout: LakeLayout, gold: GoldStore) -> DataFrame:
    """Rows each layer received from a drained topic: messages, dead letters, Silver rows, distinct Gold ids upserted.

    Bronze has taken every message; its lines can be more, as a payload may hold line breaks.
    """
    counts = [
        ("bronze", source.read_batch(spark).count()),
        ("dead_letter", read_dead_letters(spark, layout).count()),
        ("silver", read_silver(spark, layout).count()),
        ("gold", gold.touched_ids().count()),
    ]
    return spark.createDataFrame(counts, "layer string, rows bigint")
