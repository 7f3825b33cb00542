"""Approximate reports: fixed-size sketches merged map-side, never raw values.

Distinct counts use HyperLogLog++ at 1% relative standard deviation (its
linear-counting range is exact in practice below a few thousand values);
quantiles use the Greenwald-Khanna summary behind ``percentile_approx`` at
accuracy 10,000, i.e. a rank error of at most 0.01% of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.timestamps import utc_date

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group_col, id_col: str = "id", out: str = "postings_estimate") -> DataFrame:
    """Estimated distinct ``id_col`` values per group, merged map-side."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(id_col, DISTINCT_RSD).alias(out))


def approx_daily_distinct_postings(valid: DataFrame) -> DataFrame:
    """Estimated distinct ids per UTC day of message time."""
    return approx_distinct_by(valid.withColumn("day", utc_date("timestamp")), "day")


def approx_distinct_postings_by_company(silver: DataFrame) -> DataFrame:
    """Estimated distinct ids per non-null company name."""
    named = silver.where(F.col("company.name").isNotNull()).select(
        F.col("company.name").alias("company_name"), "id"
    )
    return approx_distinct_by(named, "company_name")


def approx_salary_quantiles(latest: DataFrame) -> DataFrame:
    """Per currency: postings and approximate quartiles of the minimum salary."""
    q = F.percentile_approx("salary_min", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = (
        latest.where(F.col("salary_min").isNotNull())
        .groupBy("salary_currency")
        .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
    )
    return out.select(
        "salary_currency", "postings",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )
