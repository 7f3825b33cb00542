"""The serving table (Gold): projection, table constraints and keyed upserts.

Gold holds one row per posting id.  An upsert replaces all nine value columns
of known ids (nulls included) and stamps ``updated_at``; new ids are inserted;
nothing is deleted.  Rows whose title is null violate the table's constraints and
are quarantined before they reach Gold (they stay in Silver).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.timestamps import iso8601_to_utc
from hirelake.operators.dedup import latest_per_key
from hirelake.schemas import ARRIVAL_ORDER, GOLD_COLUMNS, GOLD_VALUE_COLUMNS


def gold_projection(valid: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """Valid postings -> serving-table columns; ``published`` parsed, ``has_remote`` dropped."""
    arrival = [F.col(c) for c in ("topic", "partition", "offset")] if keep_arrival else []
    extra = [F.col("timestamp")] if keep_arrival and "timestamp" in valid.columns else []
    return valid.select(
        *arrival,
        F.col("id"),
        F.col("title").alias("job_title"),
        F.col("location").alias("location_name"),
        iso8601_to_utc("published").alias("published"),
        F.col("description").alias("job_description"),
        F.col("application_url"),
        F.col("company.name").alias("company_name"),
        F.col("salary_min"),
        F.col("salary_max"),
        F.col("salary_currency"),
        *extra,
    )


def accepted_flag() -> Column:
    """Gold accepts a row when its title is not null (an empty title is accepted)."""
    return F.col("job_title").isNotNull()


def split_by_constraints(projected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows of a projection."""
    return projected.where(accepted_flag()), projected.where(~accepted_flag())


def latest_updates(projected: DataFrame) -> DataFrame:
    """Accepted projected rows reduced to the last arrival per id, arrival kept."""
    accepted, _ = split_by_constraints(projected)
    return latest_per_key(
        accepted.select("id", *GOLD_VALUE_COLUMNS, "topic", *ARRIVAL_ORDER), ["id"], ARRIVAL_ORDER
    )


def upsert(target: DataFrame, updates: DataFrame, updated_at) -> DataFrame:
    """Merge ``updates`` (one row per id, value columns) into ``target`` by id.

    ``updated_at`` is a literal time or a column of ``updates`` (per-row clock).
    Known ids take every value column from the update, nulls included; new ids
    are inserted; target ids without an update keep their row.  One shuffle of
    each side on ``id`` (or a broadcast when the planner proves a side small).
    """
    stamp = updated_at if isinstance(updated_at, Column) else F.lit(updated_at).cast("timestamp")
    fresh = updates.select("id", *GOLD_VALUE_COLUMNS, stamp.alias("updated_at"))
    kept = target.select(*GOLD_COLUMNS).join(updates.select("id"), "id", "left_anti")
    return kept.unionByName(fresh)


def insert_missing(target: DataFrame, candidates: DataFrame, updated_at) -> DataFrame:
    """``target`` with those ``candidates`` (one row per id, value columns) whose id it lacks; no row of it changes."""
    stamp = F.lit(updated_at).cast("timestamp")
    new = candidates.join(target.select("id"), "id", "left_anti").select("id", *GOLD_VALUE_COLUMNS, stamp.alias("updated_at"))
    return target.select(*GOLD_COLUMNS).unionByName(new)


def batch_clock(t0: dt.datetime, batch_col: str = "batch_id") -> Column:
    """Clock of a numbered batch: ``t0`` plus one second per batch."""
    return F.timestamp_seconds(F.lit(t0).cast("timestamp").cast("double") + F.col(batch_col)).cast("timestamp")
