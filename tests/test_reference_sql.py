"""Each job with reference SQL returns what that SQL returns in DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from hirelake.plans import  postings, streams
import json
ORDERED = {"top_companies", "top_companies_distinct", "approx_top_companies", "recent_gold"}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_gold_merge_equals_reference(spark, data_dir, table_set):
    from hirelake.plans.reference_sql import GOLD_UPSERT_MERGE_AT

    root = os.path.join(data_dir, table_set)
    now = dt.datetime(2030, 1, 2, 3, 4, 5)
    got = [tuple(_norm(v) for v in r) for r in postings.gold_upsert_merge(spark, root, now=now).collect()]
    cols, rows = _duck(root, GOLD_UPSERT_MERGE_AT.replace("{now}", now.isoformat(sep=" ")))
    expected = [tuple(_norm(v) for v in r) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_gold_fold_equals_reference(spark, data_dir, table_set):
    from hirelake.plans.reference_sql import GOLD_INCREMENTAL_FOLD_AT

    root = os.path.join(data_dir, table_set)
    t0 = dt.datetime(2030, 1, 2, 3, 4, 5)
    got = [tuple(_norm(v) for v in r) for r in postings.gold_incremental_fold(spark, root, t0=t0).collect()]
    cols, rows = _duck(root, GOLD_INCREMENTAL_FOLD_AT.replace("{t0}", t0.isoformat(sep=" ")))
    expected = [tuple(_norm(v) for v in r) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_dedup_by_key_equals_reference(spark, data_dir, table_set):
    from hirelake.plans.reference_sql import DEDUP_BY_KEY

    root = os.path.join(data_dir, table_set)
    df = postings.dedup_by_key(spark, root)

    def flat(v):
        if isinstance(v, dict):
            return tuple(v.values())
        if hasattr(v, "asDict"):
            return tuple(v)
        return _norm(v)

    got = sorted((tuple(flat(v) for v in r) for r in df.collect()), key=repr)
    cols, rows = _duck(root, DEDUP_BY_KEY)
    assert cols == df.columns
    assert got == sorted((tuple(flat(v) for v in r) for r in rows), key=repr)


def test_kafka_starting_offsets(spark):
    from hirelake.sources.message_log import kafka_starting_offsets
    starts = spark.createDataFrame([("skills.stream", 0, 5), ("skills.stream", 2, 9)],
                                   "topic string, partition int, start_offset bigint")
    assert json.loads(kafka_starting_offsets(starts)) == {"skills.stream": {"0": 5, "2": 9}}
