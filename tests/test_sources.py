"""Request plans, older dump files and Bronze lines on small rows built here, odd rows included."""

import datetime as dt
import json
from hirelake.streaming.medallion import bronze_lines
from tests.helpers import message_log

T = dt.datetime(2026, 3, 1)


def _dumps(spark, files):
    rows = [(i, path, T + dt.timedelta(minutes=i), content) for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, path string, saved_at timestamp, content string")


def test_bronze_lines_law(spark):
    # Made-up payloads, including a null value and invalid UTF-8.
    payloads = ['{"id":"1"}', None, "", "text", b'{"id":"2","t":"\xff"}']
    lines = [r["value"] for r in bronze_lines(message_log(spark, payloads)).collect()]
    assert len(lines) == len(payloads)
    assert sorted(x for x in lines if x) == sorted(['{"id":"1"}', "text", '{"id":"2","t":"�"}'])
    assert lines.count("") == 2
