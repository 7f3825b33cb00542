"""Keyed dedup and the serving-table upsert."""

import datetime as dt

from pyspark.sql import functions as F

from hirelake.operators import gold
from hirelake.operators.dedup import first_per_key, latest_per_key
from hirelake.operators.parse import parse_postings
from hirelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from tests.helpers import message_log

NOW1 = dt.datetime(2026, 5, 1, 0, 0, 0)
NOW2 = dt.datetime(2026, 5, 2, 0, 0, 0)


def _updates(spark, payloads, start_offset=0):
    parsed = parse_postings(message_log(spark, payloads, start_offset=start_offset))
    return gold.latest_updates(gold.gold_projection(parsed.where("valid")))


def _empty(spark):
    return spark.createDataFrame([], GOLD_SCHEMA)


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), (None, 5, "n1"), (None, 4, "n2"), ("b", 1, None)],
        "k string, o int, v string")
    last = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["o"]).collect()}
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert last == {"a": "y", None: "n1", "b": None}
    assert first == {"a": "x", None: "n2", "b": None}


def test_upsert_later_arrival_wins_and_nulls_overwrite(spark):
    # Made-up postings.
    b1 = _updates(spark, ['{"id":"1","title":"A","salary_min":10}', '{"id":"1","title":"B","salary_min":20}',
                          '{"id":"2","title":"C"}'])
    g1 = gold.upsert(_empty(spark), b1, NOW1)
    rows = {r["id"]: r for r in g1.collect()}
    assert rows["1"]["job_title"] == "B" and rows["1"]["salary_min"] == 20.0
    b2 = _updates(spark, ['{"id":"1","title":"D","published":"2020-01-01"}', '{"id":"3"}'], start_offset=10)
    g2 = gold.upsert(g1, b2, NOW2)
    rows = {r["id"]: r for r in g2.collect()}
    assert set(rows) == {"1", "2"}                      # the null-title row is quarantined
    assert rows["1"]["job_title"] == "D" and rows["1"]["salary_min"] is None
    assert rows["1"]["published"] == dt.datetime(2020, 1, 1) and rows["1"]["updated_at"] == NOW2
    assert rows["2"]["updated_at"] == NOW1               # untouched id keeps its row


def test_upsert_is_idempotent(spark):
    b1 = _updates(spark, ['{"id":"1","title":"A"}', '{"id":"2","title":"C"}'])
    once = gold.upsert(_empty(spark), b1, NOW1)
    twice = gold.upsert(once, b1, NOW1)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert twice.select(F.count_distinct("id")).first()[0] == twice.count()


def test_split_by_constraints(spark):
    parsed = parse_postings(message_log(spark, ['{"id":"1","title":""}', '{"id":"2"}']))
    ok, bad = gold.split_by_constraints(gold.gold_projection(parsed.where("valid")))
    assert [r["id"] for r in ok.collect()] == ["1"] and [r["id"] for r in bad.collect()] == ["2"]
    assert ok.columns[:len(GOLD_COLUMNS) - 1] != []


def test_null_title_keeps_earlier_row(spark):
    # Made-up postings: id 1 accepted first, then delivered again without a title.
    b1 = _updates(spark, ['{"id":"1","title":"A","salary_min":10}'])
    g1 = gold.upsert(_empty(spark), b1, NOW1)
    b2 = _updates(spark, ['{"id":"1","salary_min":99}'], start_offset=10)
    g2 = {r["id"]: r for r in gold.upsert(g1, b2, NOW2).collect()}
    assert g2["1"]["job_title"] == "A" and g2["1"]["salary_min"] == 10.0 and g2["1"]["updated_at"] == NOW1


def test_empty_batch_writes_nothing(spark, tmp_path):
    from hirelake.sinks.gold_store import GoldStore

    store = GoldStore(spark, str(tmp_path / "gold")).initialise(_empty(spark))
    empty = message_log(spark, ['{"id":"1","title":"A"}']).limit(0)
    assert not store.upsert_batch(empty, 0, NOW1)
    assert not store.batch_done(0) and store.read().count() == 0
