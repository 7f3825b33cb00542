"""Bounded training samples that depend on the rows alone, not on how they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 5) -> DataFrame:
    """About `size` rows (all, if there are fewer) and never more than a quarter over, chosen by a hash of their key."""
    total = rows.count()
    if total <= size:
        return rows
    share = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < int(1_000_000 * size / total) + 1
    return rows.where(share).limit(size * 5 // 4)
