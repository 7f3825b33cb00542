"""Jobs that bring postings to the topic which the regular polls or the stream missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.dedup import latest_per_key
from hirelake.operators.parse import dead_letters, parse_postings
from hirelake.operators.repair import repaired
from hirelake.plans.ingestion import POSTING_TOPIC, message_key
from hirelake.schemas import MESSAGE_ID
from hirelake.session import new_work_folder, read_table
from hirelake.sinks.snapshots import Folder, Snapshots
from hirelake.sinks.topic import publish
from hirelake.sources import api_pages, crawls
from hirelake.streaming.medallion import DEAD_LETTER_TOPIC


def lost_postings(runs: DataFrame, pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Postings that a successful poll fetched and that no valid message has brought since: id, run_id, country, fetched_at, payload."""
    fetched = api_pages.fetched_postings(api_pages.request_plan(runs), pages, keep=("page_id", "requested_at"))
    named = fetched.withColumn("id", message_key(F.col("payload"))).where("id is not null")
    last = latest_per_key(named, ["id"], ["requested_at", "page_id", "position"], ["run_id", "country", "requested_at", "payload"])
    arrived = parse_postings(messages, dedup=False).where("valid").groupBy("id").agg(F.max("timestamp").alias("arrived"))
    lost = last.join(arrived, "id", "left").where("arrived is null or arrived < requested_at")
    return lost.select("id", "run_id", "country", F.col("requested_at").alias("fetched_at"), "payload")


def republish_lost_postings(spark: SparkSession, root: str, topic: dict | None = None) -> DataFrame:
    """Find fetched postings that never reached the posting topic and publish them again.

    ``topic`` says where to publish (``kafka_options`` or ``log_path``).  Once
    the messages are on the topic that ``posting_log`` exports, the job finds
    nothing more.
    """
    work = new_work_folder(spark, "lost-postings")
    found = lost_postings(read_table(spark, root, "poll_runs"), read_table(spark, root, "api_pages"), read_table(spark, root, "posting_log"))
    found.write.parquet(f"{work}/found")
    lost = spark.read.parquet(f"{work}/found")
    publish(lost, "payload", POSTING_TOPIC, **(topic or {"log_path": f"{work}/topic"}))
    return lost


def redrive_dead_letters(spark: SparkSession, root: str, state: str | None = None, topics: dict[str, dict] | None = None) -> DataFrame:
    """Take dead letters that still hold postings back into the posting topic, each once.

    New dead letters are published to the dead-letter topic and what can be
    repaired to the posting topic; then all are recorded in the table at
    ``state``.  A later run goes on from that record; one that follows a crash
    repeats batches under their old names, which adds no message.  Dead letters
    without a posting stay in the record with an empty list, for inspection.
    ``topics`` says where each of the two topics is.  Returns every posting
    taken back so far.
    """
    state = state or new_work_folder(spark, "redrive")
    record = Snapshots(spark, f"{state}/record")
    before = record.current()
    dead = parse_postings(read_table(spark, root, "posting_log"), dedup=False).where("not valid")
    fresh = dead if before is None else dead.join(record.read(before).select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    run = (before.number if before else 0) + 1
    # A repeated run publishes what the failed one had found; what has arrived since is for the next run.
    folder = f"{state}/runs/{run}"
    if not Folder(spark, folder).exists("_SUCCESS"):
        repaired(fresh.dropDuplicates(MESSAGE_ID)).write.mode("overwrite").parquet(folder)
    found = spark.read.parquet(folder)
    where = lambda topic: (topics or {}).get(topic) or {"log_path": f"{state}/{topic}"}
    publish(dead_letters(found.withColumn("valid", F.lit(False))), "value", DEAD_LETTER_TOPIC, batch=f"redrive-{run}", **where(DEAD_LETTER_TOPIC))
    publish(found.select(F.explode("postings.payload").alias("payload")), "payload", POSTING_TOPIC, batch=f"redrive-{run}", **where(POSTING_TOPIC))
    if before is None or not found.isEmpty():
        record.replace(found if before is None else record.read(before).unionByName(found))
    return record.read().select(*MESSAGE_ID, F.inline("postings"))


def backfill_crawl_to_topic(spark: SparkSession, root: str, topic: dict | None = None, resume_path: str | None = None) -> DataFrame:
    """Publish what backfill crawls found, each crawl's cursor chain walked to its end.

    Writes the cursor from which each interrupted crawl can go on to
    ``resume_path`` and returns the published postings.
    """
    work = new_work_folder(spark, "crawl-backfill")
    responses = read_table(spark, root, "crawl_pages")
    walk = crawls.crawl_walk(responses)
    crawls.resume_points(responses, walk).write.mode("errorifexists").parquet(resume_path or f"{work}/resume")
    crawls.crawled_postings(responses, walk, message_key).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    publish(found, "payload", POSTING_TOPIC, **(topic or {"log_path": f"{work}/topic"}))
    return found
