"""Approximate reports stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from hirelake.functions.timestamps import utc_date
from hirelake.plans import postings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_daily_distinct(spark, root):
    est = {r["day"]: r["postings_estimate"] for r in postings.approx_daily_distinct_postings(spark, root).collect()}
    valid = postings._messages(spark, root, dedup=False).where("valid")
    exact = {r["day"]: r["n"] for r in valid.groupBy(utc_date("timestamp").alias("day"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[d], exact[d]) for d in exact)


def test_distinct_by_company(spark, root):
    est = {r[0]: r[1] for r in postings.approx_distinct_postings_by_company(spark, root).collect()}
    exact = {r[0]: r[1] for r in postings.company_distinct_postings(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[c], exact[c]) for c in exact)


def test_salary_quantiles_rank_error(spark, root):
    latest = postings.latest_deliveries(spark, root, ["salary_min", "salary_currency"]).where(
        F.col("salary_min").isNotNull())
    groups = {}
    for r in latest.select("salary_currency", "salary_min").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in postings.approx_salary_quantiles(spark, root).collect():
        values = sorted(groups[r["salary_currency"]])
        n = len(values)
        assert r["postings"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            allowed = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= allowed


def test_top_companies_cover_the_leaders(spark, root):
    est = {r[0]: r[1] for r in postings.approx_top_companies(spark, root).collect()}
    exact = sorted(((r[1], r[0]) for r in postings.jobs_by_company(spark, root).collect()), reverse=True)
    silver_rows = postings.silver(spark, root).count()
    tenth = exact[min(9, len(exact) - 1)][0]
    counts = {c: n for n, c in exact}
    assert len(est) == min(10, len(exact))
    assert all(abs(est[c] - counts[c]) <= 0.005 * silver_rows for c in est)
    assert all(c in est for n, c in exact if n > tenth + 0.01 * silver_rows)
