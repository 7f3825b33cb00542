"""Physical plans: no Python in the hot path, pruned scans, partial aggregation before shuffles."""

import pytest

from hirelake.plans import  postings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(postings.jobs_by_company(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "key" not in scan.split("ReadSchema")[1]
    recent = _plan(postings.recent_gold(spark, sf001))
    scan = [line for line in recent.splitlines() if "FileScan parquet" in line][0]
    assert "job_description" not in scan and "salary_min" not in scan


def test_hot_keys_are_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(postings.dedup_by_key(spark, sf001))
    assert "partial_max_by" in plan
    plan = _plan(postings.jobs_by_company(spark, sf001))
    assert "partial_count" in plan


def test_payload_parsed_once(spark, sf001):
    plan = _plan(postings.jobs_by_company(spark, sf001))
    assert plan.count("from_json") == 1


def test_a_preview_is_a_few_silver_rows(spark, odd):
    rows = postings.preview_rows(spark, odd, 7)
    silver = postings.silver(spark, odd)
    assert rows.columns == silver.columns and rows.count() == 7
    assert {r.id for r in rows.collect()} <= {r.id for r in silver.select("id").collect()}


def test_quarantined_postings_are_written_apart(spark, odd, work_dir):
    marked = postings.gold_contract_split(spark, odd, f"{work_dir}/quarantine")
    refused = spark.read.parquet(f"{work_dir}/quarantine")
    assert refused.where("job_title is not null").count() == 0
    assert refused.count() == marked.where("not accepted").count() > 0
