"""Keep one row per key, chosen by an explicit order.

Both operators are one hash/sort aggregation with a partial (map-side) step,
so a hot key that holds a large share of the rows is reduced to one row per
map task before the shuffle and never gathers in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.schemas import ARRIVAL_ORDER


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, value_cols=None) -> DataFrame:
    keys = list(keys)
    value_cols = [c for c in (value_cols or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        agg(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",),
                   order: Sequence[str] = ARRIVAL_ORDER, value_cols=None) -> DataFrame:
    """The row with the greatest ``order`` per key (the last arrival by default).

    Null keys form one group of their own, as in a GROUP BY.
    """
    return _pick(df, keys, order, F.max_by, value_cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols=None) -> DataFrame:
    """The row with the smallest ``order`` per key; null keys form one group."""
    return _pick(df, keys, order, F.min_by, value_cols)
