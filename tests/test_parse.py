"""Posting-message parsing: validity, lenient field rules and dead letters."""

import json

from pyspark.sql import functions as F

from hirelake.functions.timestamps import iso8601_to_utc
from hirelake.operators import reports
from hirelake.operators.parse import dead_letter_cause, dead_letters, parse_postings, parse_skill_events
from hirelake.schemas import DEAD_LETTER_ERROR
from tests.helpers import message_log

# Made-up payloads covering the lenient parsing rules; none is real data.
CASES = [
    ('{"id":"1","title":"a"}', "1", True),
    ('{"id":12,"title":"t","title":"u"}', "12", True),          # number id, repeated key
    ('{"id":"","title":"x"}', "", True),                          # empty id is valid
    ("{'id':'4'}", "4", True),                                    # single quotes
    ('{"id":"5"} trailing', "5", True),                           # text after the object
    ('{"Id":"8"}', None, False),                                  # wrong-case key
    ('{"id":null}', None, False),
    ("{}", None, False),
    ('[{"id":"2"}]', None, False),                                # top-level array
    ("null", None, False),
    ("", None, False),
    ('{"id":"3"', None, False),                                   # truncated
    ("plain text", None, False),
    (None, None, False),                                          # null value
]


def test_validity_rules(spark):
    log = message_log(spark, [c[0] for c in CASES])
    rows = parse_postings(log).orderBy("offset").collect()
    assert [r["id"] for r in rows] == [c[1] for c in CASES]
    assert [r["valid"] for r in rows] == [c[2] for c in CASES]


def test_field_rules(spark):
    payload = ('{"id":"9","salary_min":"50000","salary_max":70000,"has_remote":"true",'
               '"company":"Acme","location":{"a":1},"title":"T\\u00e9st"}')
    r = parse_postings(message_log(spark, [payload, '{"id":"10","company":{}}'])).orderBy("offset").collect()
    assert r[0]["valid"] and r[0]["salary_min"] is None and r[0]["salary_max"] == 70000.0
    assert r[0]["has_remote"] is None and r[0]["company"] is None and r[0]["company_name"] is None
    assert json.loads(r[0]["location"]) == {"a": 1}
    assert r[0]["title"] == "Tést"
    assert r[1]["company"] is not None and r[1]["company_name"] is None


def test_repeated_messages_count_once(spark):
    log = message_log(spark, ['{"id":"1"}', '{"id":"2"}'])
    doubled = log.unionByName(log)
    assert parse_postings(doubled).count() == 2


def test_invalid_utf8_is_replaced(spark):
    log = message_log(spark, [b'{"id":"1","title":"a\xffb"}'])
    r = parse_postings(log).first()
    assert r["title"] == "a�b"


def test_dead_letters_and_causes(spark):
    log = message_log(spark, [c[0] for c in CASES])
    parsed = parse_postings(log)
    dead = dead_letters(parsed).collect()
    assert len(dead) == sum(1 for c in CASES if not c[2])
    values = [json.loads(r["value"]) for r in dead]
    assert all(v["error"] == DEAD_LETTER_ERROR for v in values)
    assert sum(1 for v in values if "raw" not in v) == 1        # the null message value
    causes = {r["cause"]: r["n"] for r in parsed.where(~F.col("valid"))
              .groupBy(dead_letter_cause().alias("cause")).agg(F.count("*").alias("n")).collect()}
    assert causes == {"missing_id": 3, "not_object": 6}
    # Law: every message is either a Silver row or a dead letter.
    assert parsed.where("valid").count() + len(dead) == len(CASES)


def test_skill_event_parsing(spark):
    # Made-up skill events.
    payloads = [
        '{"job_id":"a","title":"x","skills":["Python"," sql ",12,null,{"k":1}],"timestamp":1}',
        '{"job_id":7,"skills":"python"}',
        '{"job_id":"b"',
        "[1,2]",
    ]
    rows = parse_skill_events(message_log(spark, payloads, topic="skills.stream")).collect()
    assert rows[0]["skills"] == ["Python", " sql ", "12", None, '{"k":1}']
    assert rows[1]["job_id"] == "7" and rows[1]["skills"] is None
    assert rows[2]["job_id"] is None and rows[3]["job_id"] is None and rows[3]["skills"] is None


def test_quoted_numbers_and_trailing_line_breaks_are_no_values(spark):
    # Made-up messages with deliberately wrong types.
    rows = [(bytearray(f'{{"id":"1","salary_min":"{word}"}}'.encode()), "t", 0, i, None) for i, word in enumerate(("NaN", "Infinity", "7"))]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.salary_min for r in parse_postings(log).collect()] == [None] * 3
    texts = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",), ("2026-03-02\n",)], "t string")
    assert [r[0] is None for r in texts.select(iso8601_to_utc("t")).collect()] == [False, True, True]


def test_a_payload_with_a_raw_tab_is_unreadable_not_nameless(spark):
    # Made-up payloads: the first has an id, but a raw tab in its title makes it unreadable.
    log = message_log(spark, ['{"id":"1","title":"a\tb"}', '{"title":"x"}', '{"id":null} tail', "null", "[1]", '{"id":"2"', None])
    dead = parse_postings(log).where("not valid")
    causes = {r.offset: r.cause for r in dead.select("offset", dead_letter_cause().alias("cause")).collect()}
    assert causes == {0: "not_object", 1: "missing_id", 2: "missing_id", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object"}
    assert reports.quality_checks(parse_postings(log)).first().missing_id == 2
