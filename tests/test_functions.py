"""Column functions: ISO-8601 parsing, UTC calendar helpers and skill matching."""

import datetime as dt
from hirelake.functions.timestamps import iso8601_to_utc, utc_date, week_start


def test_iso8601(spark):
    cases = [
        ("2026-04-03T23:58:12.123+02:00", dt.datetime(2026, 4, 3, 21, 58, 12, 123000)),
        ("2026-04-03T10:00:00Z", dt.datetime(2026, 4, 3, 10, 0, 0)),
        ("2026-04-03 10:00:00", dt.datetime(2026, 4, 3, 10, 0, 0)),
        ("2026-04-03T10:00:00-01:30", dt.datetime(2026, 4, 3, 11, 30, 0)),
        ("2026-04-03", dt.datetime(2026, 4, 3)),
        ("2026-02-30T00:00:00Z", None),
        ("2026-W14-5", None),
        ("", None),
        ("not-a-date", None),
        ("2026", None),
        ("2026-04-03T10:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(iso8601_to_utc("t")).collect()]
    assert got == [c[1] for c in cases]


def test_utc_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 23, 59),), (dt.datetime(2026, 3, 9, 0, 0),)], "ts timestamp")
    rows = df.select(utc_date("ts").alias("d"), week_start("ts").alias("w")).collect()
    assert [r["d"] for r in rows] == [dt.date(2026, 3, 8), dt.date(2026, 3, 9)]
    assert [r["w"] for r in rows] == [dt.date(2026, 3, 2), dt.date(2026, 3, 9)]
