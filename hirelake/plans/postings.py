"""Batch jobs over the posting topic export (``posting_log``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.skills import required_skills, skill_names
from hirelake.functions.timestamps import iso8601_to_utc
from hirelake.operators import gold as gold_ops
from hirelake.operators import history, reports
from hirelake.operators.dedup import latest_per_key
from hirelake.operators.parse import (
    dead_letter_cause,
    parse_postings,
    parsed_postings_view,
    silver_rows,
)
from hirelake.operators.profile import field_profile
from hirelake.operators.sequence import with_global_sequence
from hirelake.schemas import ARRIVAL_ORDER, GOLD_COLUMNS, MESSAGE_ID, SILVER_COLUMNS
from hirelake.session import new_work_folder, read_folder, read_table
from hirelake.sinks.snapshots import Snapshots

DEFAULT_K = 10
DEFAULT_BATCH_SIZE = 1000


def posting_log(spark: SparkSession, root: str) -> DataFrame:
    """The posting topic export: one row per exported message, repeats included."""
    return read_table(spark, root, "posting_log")


def serving_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The serving table as it stood before the log starts, Gold columns only."""
    return read_table(spark, root, "serving_jobs").select(*GOLD_COLUMNS)


def _messages(spark, root, dedup=True):
    return parse_postings(posting_log(spark, root), dedup=dedup)


def _once_per_message(parsed: DataFrame, *columns) -> DataFrame:
    """Small columns of each message, computed before repeats are removed, so that no payload or text is shuffled."""
    return parsed.select(*MESSAGE_ID, *columns).dropDuplicates(MESSAGE_ID)


def latest_deliveries(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """The last valid delivery per id (by timestamp, partition, offset).

    Exported repeats are identical rows with identical arrival keys, so they
    cannot change which row is last: no repeat-removal shuffle is needed.
    ``cols`` limits the carried columns to what a report reads.
    """
    valid = _messages(spark, root, dedup=False).where("valid")
    keep = [c for c in (cols or SILVER_COLUMNS + MESSAGE_ID + ["timestamp"]) if c != "id"]
    for c in ARRIVAL_ORDER:
        if c not in keep:
            keep.append(c)
    return latest_per_key(valid.select("id", *keep), ["id"], ARRIVAL_ORDER)


# --- parsing, layers and projections -------------------------------------------------

def parse_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every message once, with its raw text beside the parsed posting fields."""
    return parsed_postings_view(_messages(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field that posting payloads hold, with its JSON types, to see what the posting schema drops."""
    return field_profile(posting_log(spark, root))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows (valid messages, repeats kept) computed in batch."""
    return silver_rows(_messages(spark, root))


def gold_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each valid message projected onto the serving-table columns."""
    valid = _messages(spark, root).where("valid")
    return gold_ops.gold_projection(valid).drop("timestamp")


def flat_view(spark: SparkSession, root: str) -> DataFrame:
    """Silver flattened as the lake's flat view: remote flag kept, time parsed."""
    return flatten_silver(silver(spark, root))


def flatten_silver(silver_df: DataFrame) -> DataFrame:
    """Silver rows as the flat view: company name lifted, publication time parsed, remote flag kept."""
    return silver_df.select(
        "id",
        F.col("title").alias("job_title"),
        F.col("location").alias("location_name"),
        iso8601_to_utc("published").alias("published_at"),
        F.col("description").alias("job_description"),
        "application_url", "has_remote", "salary_min", "salary_max", "salary_currency",
        F.col("company.name").alias("company_name"),
    )


def published_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct publication text of valid postings and its UTC instant."""
    valid = parse_postings(posting_log(spark, root), dedup=False, keep_arrival=False).where("valid")
    texts = valid.where(F.col("published").isNotNull()).select("published").distinct()
    return texts.select("published", iso8601_to_utc("published").alias("published_at"))


def dead_letter_causes(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters counted by cause: unreadable payload or missing id."""
    dead = _once_per_message(_messages(spark, root, dedup=False).where(~F.col("valid")), dead_letter_cause().alias("cause"))
    return dead.groupBy("cause").agg(F.count(F.lit(1)).alias("messages"))


def gold_contract_split(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Mark each projected posting accepted or quarantined (null title).

    Quarantined rows are written apart from Gold, to ``quarantine_path``.
    """
    projected = gold_projection(spark, root)
    marked = projected.select("topic", "partition", "offset", "id", gold_ops.accepted_flag().alias("accepted"))
    target = quarantine_path or new_work_folder(spark, "gold-quarantine")
    projected.where(~gold_ops.accepted_flag()).write.mode("errorifexists").parquet(target)
    return marked


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per id: its last valid delivery, Silver columns and arrival position."""
    latest = latest_deliveries(spark, root)
    return latest.select(*SILVER_COLUMNS, "topic", "partition", "offset", "timestamp")


def posting_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per id: deliveries, first and last message time, and distinct payload versions."""
    valid = _once_per_message(_messages(spark, root, dedup=False).where("valid"), "id", "timestamp", F.sha2("raw", 256).alias("version"))
    return reports.posting_delivery_stats(valid)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A quick look: ``n`` Silver rows (which rows is not specified)."""
    return silver(spark, root).limit(n)


# --- company reports -----------------------------------------------------------------

def _silver_company_id(spark, root, dedup=True):
    parsed = _messages(spark, root, dedup=False).where("valid").select("topic", "partition", "offset", "id", "company")
    return parsed.dropDuplicates(MESSAGE_ID) if dedup else parsed


def jobs_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per company name; repeats removed on the narrow projection only."""
    return reports.jobs_by_company(_silver_company_id(spark, root))


def top_companies(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` companies with most Silver rows, ties by name in UTF-8 byte order."""
    return reports.top_k(jobs_by_company(spark, root), "job_count", k)


def company_distinct_postings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting ids per company name (a posting under two spellings counts under each)."""
    return reports.company_distinct_postings(_silver_company_id(spark, root, dedup=False))


def top_companies_distinct(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` companies with most distinct postings, ties by name."""
    return reports.top_k(company_distinct_postings(spark, root), "postings", k)


# --- latest-delivery reports ---------------------------------------------------------

def remote_vs_onsite(spark: SparkSession, root: str) -> DataFrame:
    """Postings per remote flag (true, false or unknown) of their latest delivery."""
    return reports.remote_vs_onsite(latest_deliveries(spark, root, ["has_remote"]))


def salary_ranges_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Per currency of the latest deliveries: postings, salary extremes and median minimum."""
    latest = latest_deliveries(spark, root, ["salary_min", "salary_max", "salary_currency"])
    return reports.salary_ranges_by_currency(latest)


def posting_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Postings per UTC publication day of their latest delivery."""
    return reports.posting_trend_daily(latest_deliveries(spark, root, ["published"]))


def salary_min_above_max(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose latest delivery states a minimum salary above its maximum."""
    latest = latest_deliveries(spark, root, ["salary_min", "salary_max", "salary_currency", "company"])
    return reports.salary_min_above_max(latest)


def skill_flag_report(spark: SparkSession, root: str, text_col: str = "description") -> DataFrame:
    """Each Silver row's title beside its five skill flags."""
    valid = _messages(spark, root, dedup=False).where("valid")
    return reports.skill_flag_report(valid, text_col, MESSAGE_ID).dropDuplicates(MESSAGE_ID).drop(*MESSAGE_ID)


def skill_demand_by_company(spark: SparkSession, root: str, text_col: str = "description") -> DataFrame:
    """Per company: postings and postings requiring each tracked skill, by latest delivery."""
    latest = latest_deliveries(spark, root, ["company", text_col])
    return reports.skill_demand_by_company(latest, text_col)


def skill_cooccurrence(spark: SparkSession, root: str, text_col: str = "description") -> DataFrame:
    """Postings requiring each pair of tracked skills, all ten pairs."""
    return reports.skill_cooccurrence(latest_deliveries(spark, root, [text_col]), text_col)


def salary_by_skill(spark: SparkSession, root: str, text_col: str = "description") -> DataFrame:
    """Per skill and currency: postings and median minimum salary, by latest delivery."""
    latest = latest_deliveries(spark, root, ["salary_min", "salary_currency", text_col])
    return reports.salary_by_skill(latest, text_col)


def skill_trend_weekly(spark: SparkSession, root: str, text_col: str = "description") -> DataFrame:
    """Distinct postings per UTC week and skill among messages requiring it."""
    valid = _messages(spark, root, dedup=False).where("valid")
    return reports.skill_trend_weekly(valid, text_col)


# --- feed health ---------------------------------------------------------------------

def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Fault counts of the feed: missing and repeated ids, missing companies, bad dates, inverted salaries, missing titles."""
    return reports.quality_checks(_messages(spark, root, dedup=False))


def posting_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the postings that first reached the topic, and their median age then."""
    return reports.posting_freshness(_messages(spark, root, dedup=False).where("valid"))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of Bronze, Silver, dead letters and Gold after one merge, in one pass."""
    parsed = _messages(spark, root).select("valid", "id", "title")
    return reports.layer_counts(parsed, serving_jobs(spark, root).select("id"))


def batch_ingestion_metrics(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per batch of ``batch_size`` messages in arrival order: message, valid,
    dead-letter, distinct-id and Gold-row counts, all in one aggregation."""
    parsed = _messages(spark, root).select("timestamp", "partition", "offset", "id", "valid", "title")
    numbered = with_global_sequence(parsed, ARRIVAL_ORDER)
    batched = numbered.withColumn("batch_id", F.floor(F.col("seq") / F.lit(batch_size)).cast("bigint"))
    valid = F.col("valid")
    return batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("dead_letters"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("distinct_ids"),
        F.count_distinct(F.when(valid & F.col("title").isNotNull(), F.col("id"))).alias("gold_rows"),
    )


# --- serving table -------------------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def gold_updates(spark: SparkSession, root: str) -> DataFrame:
    """Last accepted valid delivery per id, projected onto the serving columns."""
    valid = _messages(spark, root, dedup=False).where("valid")
    return gold_ops.latest_updates(gold_ops.gold_projection(valid))


def write_gold_snapshot(gold: DataFrame, path: str) -> DataFrame:
    """Write a serving-table snapshot to a new folder (an existing one is refused) and read it back."""
    gold.select(*GOLD_COLUMNS).write.mode("errorifexists").parquet(path)
    return gold.sparkSession.read.parquet(path)


def gold_upsert_merge(spark: SparkSession, root: str, now: dt.datetime | None = None,
                      output_path: str | None = None) -> DataFrame:
    """Merge the latest valid postings into ``serving_jobs`` and write the result."""
    merged = gold_ops.upsert(serving_jobs(spark, root), gold_updates(spark, root), now or _now())
    return write_gold_snapshot(merged, output_path or new_work_folder(spark, "gold"))


def gold_incremental_fold(spark: SparkSession, root: str, t0: dt.datetime | None = None,
                          batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Gold after applying the log batch by batch, batch ``b`` stamped ``t0 + b`` seconds.

    Folding "last write wins" over consecutive batches equals taking, per id,
    the last accepted message overall, stamped with the clock of the batch it
    falls in; so the fold is computed in one pass over globally numbered
    messages instead of one job per batch.
    """
    t0 = t0 or _now()
    numbered = with_global_sequence(posting_log(spark, root).select(*MESSAGE_ID, "timestamp").dropDuplicates(MESSAGE_ID), ARRIVAL_ORDER)
    batch_of = numbered.select(
        *MESSAGE_ID, F.floor(F.col("seq") / F.lit(batch_size)).cast("bigint").alias("batch_id")
    )
    updates = gold_updates(spark, root)
    stamped = updates.join(batch_of, MESSAGE_ID, "left").withColumn("_clock", gold_ops.batch_clock(t0))
    return gold_ops.upsert(serving_jobs(spark, root), stamped, F.col("_clock"))


def gold_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per period in which a posting's serving values stayed the same."""
    return history.posting_versions(_messages(spark, root, dedup=False).where("valid"))


def gold_topic_audit(spark: SparkSession, root: str, table: DataFrame | None = None) -> DataFrame:
    """Which postings the serving table (default: ``serving_jobs``) lacks or holds out of date, by the posting topic."""
    held = serving_jobs(spark, root) if table is None else table
    return history.audit_against_updates(held, _messages(spark, root, dedup=False).where("valid"))


def gold_database_upsert(spark: SparkSession, root: str, jdbc_url: str, properties: dict[str, str],
                         table: str = "jobs_gold", stage: str | None = None, now: dt.datetime | None = None,
                         dialect: str = "merge", create: bool = False) -> DataFrame:
    """Merge the latest valid postings into the serving table of a database; returns it read back.

    With ``create`` the table is first created with its primary key and
    constraints and filled from ``serving_jobs``.  The stage table is named
    after the serving table unless given.
    """
    from hirelake.sinks import jdbc
    if create:
        jdbc.create_serving_table(spark, jdbc_url, table, properties, serving_jobs(spark, root), dialect)
    jdbc.upsert_batch(gold_updates(spark, root), jdbc_url, table, stage or f"{table}_stage",
                      properties, now or _now(), dialect)
    return spark.read.jdbc(jdbc_url, table, properties=properties).select(*GOLD_COLUMNS)


def recent_gold(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most recently updated serving rows; ties by id (UTF-8 byte order)."""
    return (
        serving_jobs(spark, root)
        .orderBy(F.col("updated_at").desc(), F.col("id").cast("binary").asc())
        .limit(k)
        .select("id", "job_title", "company_name", "location_name", "published", "updated_at")
    )


def skill_serving_table(spark: SparkSession, root: str, output_path: str | None = None,
                        jdbc_url: str | None = None, table: str = "job_skills",
                        properties: dict[str, str] | None = None, text_col: str = "description") -> DataFrame:
    """Skill-tagged Silver rows without their text, written once as the serving skill table.

    The table is replaced as a whole: a lake folder, or a JDBC table when
    ``jdbc_url`` is given (credentials in ``properties``, from the caller).
    """
    from hirelake.sinks.lake import replace_table
    valid = _messages(spark, root, dedup=False).where("valid")
    rows = reports.skill_serving_rows(valid.select(*MESSAGE_ID, *SILVER_COLUMNS), text_col).dropDuplicates(MESSAGE_ID).drop(*MESSAGE_ID)
    if jdbc_url is not None:
        replace_table(rows, jdbc_url=jdbc_url, table=table, properties=properties)
        return spark.read.jdbc(jdbc_url, table, properties=properties or {})
    path = output_path or new_work_folder(spark, "skill-serving")
    replace_table(rows, path=path)
    return spark.read.parquet(path)


def postings_with_skills(spark: SparkSession, root: str, output_path: str | None = None,
                         text_col: str = "description") -> DataFrame:
    """Each posting's latest delivery with the skills declared on the skill topic and those its text requires.

    The table at ``output_path`` is replaced in one step: readers see the rows
    of the last run that ended well.  The text is searched before the latest
    delivery is chosen, so that no text is shuffled.
    """
    from hirelake.plans.skill_events import skill_event_latest
    valid = _messages(spark, root, dedup=False).where("valid")
    found = valid.select("id", F.col("title").alias("job_title"), "company_name", required_skills(text_col).alias("text_skills"), *ARRIVAL_ORDER)
    latest = latest_per_key(found, ["id"], ARRIVAL_ORDER, ["job_title", "company_name", "text_skills"])
    declared = skill_event_latest(spark, root).select(F.col("job_id").alias("id"), F.array_sort(skill_names("skills")).alias("declared_skills"))
    table = Snapshots(spark, output_path or new_work_folder(spark, "postings-with-skills"))
    table.replace(latest.join(declared, "id", "left").select("id", "job_title", "company_name", "declared_skills", "text_skills"))
    return table.read()


# --- approximate reports and the classifier -----------------------------------------

def approx_daily_distinct_postings(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct postings delivered per UTC day (HyperLogLog++)."""
    from hirelake.operators import approx
    valid = _messages(spark, root, dedup=False).where("valid").select("id", "timestamp")
    return approx.approx_daily_distinct_postings(valid)


def approx_distinct_postings_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct postings per company name (HyperLogLog++)."""
    from hirelake.operators import approx
    return approx.approx_distinct_postings_by_company(_silver_company_id(spark, root, dedup=False))


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the minimum salary per currency, by latest delivery."""
    from hirelake.operators import approx
    return approx.approx_salary_quantiles(latest_deliveries(spark, root, ["salary_min", "salary_currency"]))


def approx_top_companies(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """Top companies by Silver rows.  The per-company count is already a
    small-state aggregation with map-side combining, so the counts are exact,
    which is within any stated error."""
    top = top_companies(spark, root, k)
    return top.select("company_name", F.col("job_count").alias("job_count_estimate"))


def remote_work_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Remote-work probability and prediction for every posting with a description."""
    from hirelake.operators.classify import remote_work_scores
    # Read three times: to weigh the words, to learn and to score.
    path = new_work_folder(spark, "latest-deliveries")
    latest_deliveries(spark, root, ["title", "description", "has_remote"]).write.parquet(path)
    return remote_work_scores(read_folder(spark, path))
