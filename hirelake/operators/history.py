"""The history of postings, and how the serving table compares with the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.gold import gold_projection, split_by_constraints
from hirelake.operators.dedup import latest_per_key
from hirelake.operators.sequence import BLOCK_ROWS, with_global_sequence, with_neighbour
from hirelake.schemas import ARRIVAL_ORDER, GOLD_VALUE_COLUMNS, MESSAGE_ID

#: Long texts travel and are compared as digests.
DIGESTED = ("job_description",)


def comparable(column: str) -> Column:
    """A value column for comparison: long texts as their SHA-256 digest, all others as they are."""
    return F.sha2(column, 256) if column in DIGESTED else F.col(column)


def _digest() -> Column:
    """One digest of all nine values; it tells null from empty text, and 0.0 equals -0.0."""
    exact = {"published": F.unix_micros("published"), "salary_min": F.col("salary_min") + F.lit(0.0), "salary_max": F.col("salary_max") + F.lit(0.0)}
    return F.sha2(F.to_json(F.struct(*(exact.get(c, F.col(c)).alias(c) for c in GOLD_VALUE_COLUMNS))), 256)


def posting_versions(valid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per period in which a posting's values stayed the same.

    ``valid`` holds valid parsed messages with their arrival columns; those
    with a null title are left out, as they never reach the serving table.
    Messages are taken per id in arrival order.  Only their ids, positions and
    digests are sorted, in ranges of (id, arrival), so that a posting with a
    large share of all messages is spread over many tasks.  The values are
    then fetched for the first message of each version.
    """
    accepted, _ = split_by_constraints(gold_projection(valid))
    order = ["id", *ARRIVAL_ORDER, "topic"]
    # Exported repeats are equal in all of these columns.
    messages = accepted.select(*order, _digest().alias("digest")).dropDuplicates(MESSAGE_ID)
    placed = with_neighbour(with_global_sequence(messages, order), ["id", "digest"], "before", -1, "seq", block_rows)
    starts = placed.where(~F.struct("id", "digest").eqNullSafe(F.col("before"))).select("seq", *order)
    total = placed.count()
    numbered = with_neighbour(with_global_sequence(starts, ["seq"], "place"), ["seq", "id", "timestamp"], "after", 1, "place", block_rows)
    first = numbered.groupBy("id").agg(F.min("place").alias("first"))
    versions = numbered.join(first, "id").select(
        *MESSAGE_ID, (F.col("place") - F.col("first") + 1).alias("version"), F.col("timestamp").alias("valid_from"),
        F.when(F.col("after.id") == F.col("id"), F.col("after.timestamp")).alias("valid_to"),
        (F.coalesce(F.col("after.seq"), F.lit(total)) - F.col("seq")).alias("deliveries"))
    values = accepted.select(*MESSAGE_ID, "id", *GOLD_VALUE_COLUMNS)
    return (versions.join(values, MESSAGE_ID).dropDuplicates(MESSAGE_ID)
            .select("id", "version", "valid_from", "valid_to", "deliveries", *GOLD_VALUE_COLUMNS))


def audit_against_updates(table: DataFrame, valid: DataFrame) -> DataFrame:
    """Compare the serving table with the latest accepted message of each posting, in both directions.

    One row per id found on either side: 'missing' from the table, 'no_message'
    on the topic, 'stale' with the names of the columns that differ, or
    'current'.  Two nulls are equal, and NaN equals NaN.
    """
    accepted, _ = split_by_constraints(gold_projection(valid))
    side = lambda rows, *more: rows.select("id", *more, *(comparable(c).alias(c) for c in GOLD_VALUE_COLUMNS))
    expected = latest_per_key(side(accepted, *ARRIVAL_ORDER), ["id"], ARRIVAL_ORDER, GOLD_VALUE_COLUMNS)
    pack = lambda rows, name: rows.select("id", F.struct(*GOLD_VALUE_COLUMNS).alias(name))
    both = pack(side(table), "held").join(pack(expected, "sent"), "id", "full")
    differs = F.array_compact(F.array(*(
        F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"sent.{c}")), F.lit(c)) for c in GOLD_VALUE_COLUMNS)))
    paired = F.col("held").isNotNull() & F.col("sent").isNotNull()
    both = both.withColumn("differing", F.when(paired, differs).otherwise(F.array().cast("array<string>")))
    status = (F.when(F.col("held").isNull(), "missing").when(F.col("sent").isNull(), "no_message")
              .when(F.size("differing") > 0, "stale").otherwise("current"))
    return both.select("id", status.alias("status"), "differing")
