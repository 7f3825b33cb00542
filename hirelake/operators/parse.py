"""Decoding and validating posting and skill-topic messages.

A message is valid when its payload is read as one JSON object with a
non-null ``id``; everything else is a dead letter.  Parsing uses the JSON
reader's lenient rules: a wrongly typed field is null, any non-null value in a
text field becomes its JSON text, keys match case-sensitively, a repeated
key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.json_text import decode_utf8, is_json_object, parses_as_object
from hirelake.schemas import (
    DEAD_LETTER_ERROR,
    MESSAGE_ID,
    POSTING_SCHEMA,
    SILVER_COLUMNS,
    SKILL_EVENT_SCHEMA,
)


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset); exported repeats count once."""
    return log.dropDuplicates(MESSAGE_ID)


#: Quoted words such as "NaN" or "Infinity" are text, not numbers.
NUMBERS = {"allowNonNumericNumbers": "false"}


def parsed_once(log: DataFrame, keep: list[str], schema) -> DataFrame:
    """``keep`` columns plus ``raw`` (decoded payload) and ``job`` (its parse), computed once per row.

    The decode and parse run inside a generator over a one-element array.
    Filters on parsed fields cannot move below a generator, so the optimizer
    does not substitute the parse into each filter and projection (which
    would parse a payload once per field used), and a filter cannot move the
    parse below an exchange that spreads the rows for parallel parsing.
    """
    raw = decode_utf8("value")
    one = F.array(F.struct(raw.alias("raw"), F.from_json(raw, schema, NUMBERS).alias("job")))
    return log.select(*[F.col(c) for c in keep], F.inline(one))


def parse_postings(log: DataFrame, dedup: bool = True, keep_arrival: bool = True) -> DataFrame:
    """Message-log rows -> arrival columns, ``raw`` text, the parsed fields and ``valid``.

    ``company`` stays a struct (as Silver stores it); ``company_name`` is its name.
    Parsing happens before the repeat removal so that only the columns a caller
    keeps travel through that shuffle.  Callers that are insensitive to repeats
    (latest per id, distinct counts) pass ``dedup=False`` and skip the shuffle.
    """
    cols = ["topic", "partition", "offset", "timestamp"] if keep_arrival else []
    parsed = parsed_once(log, cols, POSTING_SCHEMA).select(
        *[F.col(c) for c in (["topic", "partition", "offset", "timestamp"] if keep_arrival else [])],
        "raw",
        *[F.col(f"job.{c}").alias(c) for c in SILVER_COLUMNS],
    )
    parsed = parsed.withColumns({
        "company_name": F.col("company.name"),
        "valid": F.col("id").isNotNull(),
    })
    if dedup and keep_arrival:
        parsed = parsed.dropDuplicates(MESSAGE_ID)
    return parsed


def parsed_postings_view(parsed: DataFrame) -> DataFrame:
    """The public parse_postings columns: arrival id, raw text and flat parsed fields."""
    return parsed.select(
        "topic", "partition", "offset", "raw", "id", "title", "location", "published",
        "description", "application_url", "has_remote", "salary_min", "salary_max",
        "salary_currency", "company_name",
    )


def valid_postings(parsed: DataFrame) -> DataFrame:
    """Silver rows: valid messages with the eleven typed columns (repeats kept)."""
    return parsed.where("valid")


def silver_rows(parsed: DataFrame) -> DataFrame:
    return valid_postings(parsed).select(*SILVER_COLUMNS)


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Invalid messages as JSON ``{raw, error}``; a null payload gives ``{error}`` only."""
    return parsed.where(~F.col("valid")).select(
        F.to_json(F.struct(F.col("raw"), F.lit(DEAD_LETTER_ERROR).alias("error"))).alias("value")
    )


def dead_letter_cause(raw_col: str = "raw"):
    """'not_object' for a payload that does not parse as one JSON object, else 'missing_id'."""
    return F.when(parses_as_object(F.col(raw_col), NUMBERS), F.lit("missing_id")).otherwise(F.lit("not_object"))


def parse_skill_events(log: DataFrame) -> DataFrame:
    """Skill-topic messages -> ``job_id``, ``title``, ``skills`` with no validity filter.

    A payload that is not one JSON object gives an all-null row; ``skills`` that
    is not a list is null; the producer's timestamp and other keys are dropped.
    """
    return parse_skill_events_with_arrival(log, keep=[])


def parse_skill_events_with_arrival(log: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    parsed = parsed_once(log, list(keep), SKILL_EVENT_SCHEMA)
    obj = is_json_object("raw")
    return parsed.select(
        *keep, *[F.when(obj, F.col("job")[c]).alias(c) for c in ("job_id", "title", "skills")],
    )
