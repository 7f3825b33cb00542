"""Strict ISO-8601 parsing and UTC calendar helpers, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date alone, or date and hh:mm:ss joined by T or a space,
# with an optional fraction of a second and an optional Z or +hh:mm / -hh:mm offset.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
_HAS_TIME = r"^\d{4}-\d{2}-\d{2}[T ]"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso8601_to_utc(text) -> Column:
    """ISO-8601 text as a UTC instant; null for any other layout or an impossible date.

    Text without an offset is read as UTC.  The layout is checked first, because
    Spark's own cast also accepts partial forms such as a bare year.
    """
    t = _col(text)
    normalised = (
        F.when(~t.rlike(_HAS_TIME), F.concat(t, F.lit("T00:00:00Z")))
        .when(~t.rlike(_HAS_ZONE), F.concat(t, F.lit("Z")))
        .otherwise(t)
    )
    return F.when(t.rlike(ISO_8601_PATTERN), normalised.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def week_start(ts) -> Column:
    """The Monday (UTC) of the week holding an instant."""
    day = utc_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days back to Monday = (dow + 5) % 7
    return F.date_sub(day, ((F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("int"))
