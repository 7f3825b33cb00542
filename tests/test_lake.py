"""Lake folders and catalog tables: Bronze table, dated Silver, rebuilds, skill serving table."""

import datetime as dt
import os

from pyspark.sql import functions as F
from hirelake.plans import postings
from hirelake.schemas import GOLD_COLUMNS
from tests.helpers import message_log

NOW = dt.datetime(2030, 1, 1)


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_recent_gold(spark, odd):
    got = postings.recent_gold(spark, odd).collect()
    serving = sorted(postings.serving_jobs(spark, odd).collect(),
                     key=lambda r: (-r["updated_at"].timestamp(), r["id"].encode()))
    assert [r["id"] for r in got] == [r["id"] for r in serving[:10]]


def test_skill_serving_table_replaced_once(spark, odd, work_dir):
    path = os.path.join(work_dir, "skills")
    first = postings.skill_serving_table(spark, odd, output_path=path)
    n = first.count()
    second = postings.skill_serving_table(spark, odd, output_path=path)
    assert second.count() == n == postings.silver(spark, odd).count()
    assert "description" not in second.columns and "company_name" in second.columns


def test_gold_upsert_merge_keeps_table_constraints(spark, odd):
    merged = postings.gold_upsert_merge(spark, odd, now=NOW)
    assert merged.select(F.count_distinct("id")).first()[0] == merged.count()
    assert merged.where(F.col("id").isNull() | F.col("job_title").isNull() | F.col("updated_at").isNull()).count() == 0
    again = postings.gold_upsert_merge(spark, odd, now=NOW)
    assert _rows(merged) == _rows(again)
    fold = postings.gold_incremental_fold(spark, odd, t0=NOW)
    value_cols = GOLD_COLUMNS[:-1]
    assert _rows(fold, value_cols) == _rows(merged, value_cols)


def test_message_log_helper(spark):
    assert message_log(spark, ["{}"]).count() == 1
