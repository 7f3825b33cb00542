"""Older dump files merged into the serving table, postings with their skills, and the lake's catalog."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from hirelake.plans import  postings
from hirelake.streaming.medallion import LakeLayout
from tests.helpers import T0, message_log

NOW = dt.datetime(2030, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _dumps(spark, *contents, kind="json"):
    return spark.createDataFrame([(i, f"f{i}.{kind}", T0 + dt.timedelta(hours=i), c) for i, c in enumerate(contents)],
                                 "file_id long, path string, saved_at timestamp, content string")


def test_required_skills_are_sorted_whole_words(spark):
    texts = ["T-SQL and python, AWS/GCP", "JavaScript, PySpark", None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = frame.select("i", postings.required_skills("text").alias("s")).orderBy("i").collect()
    assert [r.s for r in found] == [["aws", "python", "sql"], [], None, []]
