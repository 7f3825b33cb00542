"""Reports over Silver rows and over the latest delivery of each posting.

Every report is one aggregation with a map-side partial step; top-k reports
end in a ``TakeOrderedAndProject`` with an explicit tie-breaker, so their
output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.skills import TRACKED_SKILLS, skill_flag_columns
from hirelake.functions.timestamps import iso8601_to_utc, utc_date, week_start
from hirelake.operators.dedup import first_per_key
from hirelake.operators.sequence import medians
from hirelake.schemas import ARRIVAL_ORDER, MESSAGE_ID


def jobs_by_company(silver: DataFrame) -> DataFrame:
    """Silver rows per non-null company name, exact text (deliveries, not postings)."""
    return (
        silver.where(F.col("company.name").isNotNull())
        .groupBy(F.col("company.name").alias("company_name"))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def company_distinct_postings(silver: DataFrame) -> DataFrame:
    """Distinct posting ids per non-null company name."""
    return (
        silver.where(F.col("company.name").isNotNull())
        .groupBy(F.col("company.name").alias("company_name"))
        .agg(F.count_distinct("id").alias("postings"))
    )


def top_k(df: DataFrame, count_col: str, k: int = 10, name_col: str = "company_name") -> DataFrame:
    """The ``k`` rows with the largest count; ties by name ascending (UTF-8 byte order)."""
    return df.orderBy(F.col(count_col).desc(), F.col(name_col).cast("binary").asc()).limit(k)


def remote_vs_onsite(latest: DataFrame) -> DataFrame:
    """Postings per remote flag."""
    return latest.groupBy("has_remote").agg(F.count(F.lit(1)).alias("postings"))


def salary_ranges_by_currency(latest: DataFrame) -> DataFrame:
    """Per currency: postings with a salary, salary extremes and the median minimum."""
    return (
        latest.where(F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull())
        .groupBy("salary_currency")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("salary_min").alias("min_salary"),
            F.max("salary_max").alias("max_salary"),
            F.median("salary_min").cast("double").alias("median_salary_min"),
        )
    )


def posting_trend_daily(latest: DataFrame) -> DataFrame:
    """Postings per UTC day of their parsed publication time."""
    day = utc_date(iso8601_to_utc("published"))
    return (
        latest.select(day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def salary_min_above_max(latest: DataFrame) -> DataFrame:
    """Rows whose minimum salary is above the maximum."""
    return latest.where(F.col("salary_min") > F.col("salary_max")).select(
        "id", "salary_min", "salary_max", "salary_currency",
        F.col("company.name").alias("company_name"),
    )


def posting_delivery_stats(valid_messages: DataFrame) -> DataFrame:
    """Per id: deliveries, first and last message time, distinct payload versions.

    ``version`` is a digest of the payload, so that no payload is shuffled.
    """
    return valid_messages.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("version").alias("versions"),
    )


def message_faults() -> dict[str, Column]:
    """The faults of one parsed message, as flags."""
    from hirelake.operators.parse import dead_letter_cause

    valid = F.col("valid")
    return {
        "missing_id": ~valid & (dead_letter_cause() == "missing_id"),
        "missing_company": valid & F.col("company_name").isNull(),
        "invalid_date": valid & F.col("published").isNotNull() & iso8601_to_utc("published").isNull(),
        "min_above_max": valid & (F.col("salary_min") > F.col("salary_max")),
        "null_title": valid & F.col("title").isNull(),
    }


def quality_checks(parsed: DataFrame) -> DataFrame:
    """Data-quality fault counts of the posting feed, each message once.

    The faults are found before repeated messages are removed, so only flags
    and ids are shuffled.
    """
    faults = message_faults()
    flagged = parsed.select(*MESSAGE_ID, "valid", "id", *(fault.alias(name) for name, fault in faults.items())).dropDuplicates(MESSAGE_ID)
    valid = F.col("valid")
    return flagged.agg(
        F.count_if("missing_id").alias("missing_id"),
        (F.count_if(valid) - F.count_distinct(F.when(valid, F.col("id")))).alias("duplicate_id_rows"),
        *(F.count_if(name).alias(name) for name in faults if name != "missing_id"),
    )


def posting_freshness(valid: DataFrame) -> DataFrame:
    """How old postings are when they first reach the topic, by the UTC day of that first message.

    The age is in hours, negative when the publication lies later; postings
    without a readable publication time are counted as undated.
    """
    firsts = first_per_key(valid.select("id", "published", *ARRIVAL_ORDER), ["id"], ARRIVAL_ORDER, ["published", "timestamp"])
    hours = (F.unix_micros("timestamp") - F.unix_micros(iso8601_to_utc("published"))) / F.lit(3.6e9)
    aged = firsts.select(utc_date("timestamp").alias("day"), hours.alias("age"))
    days = aged.groupBy("day").agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("age").isNull()).alias("undated"))
    return days.join(medians(aged, "day", "age").withColumnRenamed("median", "median_age_hours"), "day", "left")


def with_skill_flags(df: DataFrame, text_col: str = "description") -> DataFrame:
    """The rows with the five ``requires_<skill>`` flags added."""
    return df.withColumns(skill_flag_columns(text_col))


def skill_flag_report(silver: DataFrame, text_col: str = "description", keep=()) -> DataFrame:
    """Title and the five skill flags of each row, after the columns to ``keep``."""
    flagged = with_skill_flags(silver, text_col)
    return flagged.select(
        *keep, F.col("title").alias("job_title"), *[f"requires_{n}" for n, _ in TRACKED_SKILLS]
    )


def skill_serving_rows(silver: DataFrame, text_col: str = "description") -> DataFrame:
    """Silver columns but the text, company flattened to its name, plus the five flags."""
    flagged = with_skill_flags(silver, text_col)
    kept = [c for c in silver.columns if c not in (text_col, "company")]
    return flagged.select(
        *kept, F.col("company.name").alias("company_name"),
        *[f"requires_{n}" for n, _ in TRACKED_SKILLS],
    )


def skill_demand_by_company(latest: DataFrame, text_col: str = "description") -> DataFrame:
    """Per company: postings and postings requiring each skill."""
    flagged = with_skill_flags(latest.where(F.col("company.name").isNotNull()), text_col)
    return flagged.groupBy(F.col("company.name").alias("company_name")).agg(
        F.count(F.lit(1)).alias("postings"),
        *[F.count_if(F.col(f"requires_{n}")).alias(n) for n, _ in TRACKED_SKILLS],
    )


def skill_cooccurrence(latest: DataFrame, text_col: str = "description") -> DataFrame:
    """All ten unordered pairs of tracked skills, zero counts included, in one pass."""
    flagged = with_skill_flags(latest, text_col)
    names = sorted(n for n, _ in TRACKED_SKILLS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    counts = flagged.agg(*[
        F.count_if(F.col(f"requires_{a}") & F.col(f"requires_{b}")).alias(f"{a}__{b}") for a, b in pairs
    ])
    rows = F.array(*[
        F.struct(F.lit(a).alias("skill_a"), F.lit(b).alias("skill_b"), F.col(f"{a}__{b}").alias("postings"))
        for a, b in pairs
    ])
    return counts.select(F.inline(rows))


def _skill_rows(flagged: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (input row, tracked skill whose flag is true)."""
    tags = F.array(*[F.when(F.col(f"requires_{n}"), F.lit(n)) for n, _ in TRACKED_SKILLS])
    return flagged.select(*keep, F.explode(F.array_compact(tags)).alias("skill"))


def salary_by_skill(latest: DataFrame, text_col: str = "description") -> DataFrame:
    """Per skill and currency: postings with a minimum salary and its median."""
    flagged = with_skill_flags(latest.where(F.col("salary_min").isNotNull()), text_col)
    return _skill_rows(flagged, ["id", "salary_currency", "salary_min"]).groupBy("skill", "salary_currency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.median("salary_min").cast("double").alias("median_salary_min"),
    )


def skill_trend_weekly(valid_messages: DataFrame, text_col: str = "description") -> DataFrame:
    """Distinct ids per (week, skill) with a flagged message that week."""
    flagged = with_skill_flags(
        valid_messages.select("id", "timestamp", text_col), text_col
    ).withColumn("week_start", week_start("timestamp"))
    return (
        _skill_rows(flagged, ["id", "week_start"])
        .groupBy("week_start", "skill")
        .agg(F.count_distinct("id").alias("postings"))
    )


def layer_counts(parsed: DataFrame, serving_ids: DataFrame) -> DataFrame:
    """Rows per layer: messages, Silver rows, dead letters, Gold after one upsert.

    The log and the serving ids are stacked and counted in a single aggregation.
    """
    log_rows = parsed.select(
        F.lit(True).alias("_msg"), F.col("valid"),
        F.when(F.col("valid") & F.col("title").isNotNull(), F.col("id")).alias("_gold_id"),
    )
    serving = serving_ids.select(F.lit(False).alias("_msg"), F.lit(False).alias("valid"), F.col("id").alias("_gold_id"))
    both = log_rows.unionByName(serving)
    return both.agg(
        F.count_if("_msg").alias("bronze_count"),
        F.count_if(F.col("_msg") & F.col("valid")).alias("silver_count"),
        F.count_if(F.col("_msg") & ~F.col("valid")).alias("dead_letter_count"),
        F.count_distinct("_gold_id").alias("gold_count"),
    )
