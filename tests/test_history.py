"""Posting history, the serving table's audit and the poll monitor, each against a plain loop."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from hirelake.operators.history import audit_against_updates, posting_versions
from hirelake.operators.parse import parse_postings
from hirelake.plans import postings
from hirelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA, GOLD_VALUE_COLUMNS
from tests.helpers import T0, message_log


def test_versions_equal_a_loop_over_each_posting(spark):
    # Made-up postings: one id has most messages, values go back and forth, and producer times tie or run late.
    random = np.random.default_rng(1)
    salary = [None, 0.0, -0.0, 5.5]
    items = []
    for _ in range(700):
        items.append({"id": "hot" if random.random() < 0.7 else str(random.integers(5)), "title": [None, "", "T", "T2"][int(random.choice([0, 1, 2, 3], p=[.1, .1, .5, .3]))],
                      "salary_min": salary[int(random.integers(4))] if random.random() < 0.3 else 1, "description": "x", "company": {"name": None}})
    stamps = [T0 + dt.timedelta(seconds=int(i // 3 - 40 * (random.random() < 0.05))) for i in range(700)]
    log = message_log(spark, [json.dumps(p) for p in items], timestamps=stamps)
    log = log.union(log.where("offset % 50 = 0"))
    found = posting_versions(parse_postings(log, dedup=False).where("valid"), block_rows=64).collect()

    expected = []
    order = sorted((i for i in range(700) if items[i]["title"] is not None), key=lambda i: (items[i]["id"], stamps[i], i))
    for i in order:
        value, last = (items[i]["title"], items[i]["salary_min"]), expected[-1] if expected else None
        if last and last["id"] == items[i]["id"] and last["value"] == value:
            last["deliveries"] += 1
            continue
        version = 1
        if last and last["id"] == items[i]["id"]:
            last["to"], version = stamps[i], last["version"] + 1
        expected.append({"id": items[i]["id"], "version": version, "from": stamps[i], "to": None, "deliveries": 1, "value": value})
    assert sum(v["id"] == "hot" for v in expected) > 3 * 64
    assert sorted((r.id, r.version, r.valid_from, r.valid_to or T0, r.deliveries, r.job_title, r.salary_min or 0) for r in found) == sorted(
        (v["id"], v["version"], v["from"], v["to"] or T0, v["deliveries"], v["value"][0], v["value"][1] or 0) for v in expected)


def test_history_ends_with_the_serving_table(spark, odd):
    versions = postings.gold_history(spark, odd)
    last = versions.where("valid_to is null").select("id", *GOLD_VALUE_COLUMNS)
    updates = postings.gold_updates(spark, odd).select("id", *GOLD_VALUE_COLUMNS)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(last) == rows(updates)
    accepted = parse_postings(postings.posting_log(spark, odd)).where("valid and title is not null").count()
    assert versions.agg(F.sum("deliveries")).first()[0] == accepted


def test_audit_names_what_differs(spark):
    # Made-up postings.
    log = message_log(spark, [json.dumps(p) for p in (
        {"id": "same", "title": "A", "salary_min": 1}, {"id": "new", "title": "B"}, {"id": "old", "title": "C", "description": "now", "salary_max": 2},
        {"id": "same", "title": None}, {"id": "old", "title": "C", "description": "later", "salary_max": None})])
    row = lambda ident, title, text=None, low=None, high=None: (ident, title, None, None, text, None, None, low, high, None, T0)
    table = spark.createDataFrame([row("same", "A", low=1.0), row("old", "C", "now", high=2.0), row("alone", "D", low=float("nan"))], GOLD_SCHEMA)
    found = {r.id: (r.status, r.differing) for r in audit_against_updates(table, parse_postings(log, dedup=False).where("valid")).collect()}
    assert found == {"same": ("current", []), "new": ("missing", []), "old": ("stale", ["job_description", "salary_max"]), "alone": ("no_message", [])}


def test_audit_finds_nothing_after_the_merge(spark, odd):
    before = {r.status for r in postings.gold_topic_audit(spark, odd).select("status").distinct().collect()}
    after = postings.gold_topic_audit(spark, odd, postings.gold_upsert_merge(spark, odd)).select("status").distinct().collect()
    assert "missing" in before and {r.status for r in after} == {"current", "no_message"}
