"""Crawls, lost postings, repaired dead letters and freshness, each against a plain version."""

import json
import os
from statistics import median

import numpy as np
import pytest

from hirelake.functions.timestamps import iso8601_to_utc
from hirelake.operators.chains import chain_places
from hirelake.operators.parse import parse_postings
from hirelake.operators.repair import repaired_postings
from hirelake.plans import postings, recovery
from hirelake.session import read_table
from hirelake.sources import crawls
from tests.helpers import message_log


def test_chain_places_with_loops_and_loose_ends(spark):
    chains = {1: list(range(37)), 2: [0, 1, 2, 3, 1], 3: [5, 5], 4: [9]}
    links = [(c, a, b) for c, nodes in chains.items() for a, b in zip(nodes, nodes[1:])] + [(4, 1, 2), (5, 1, 2)]
    found = chain_places(spark.createDataFrame(links, "chain int, node int, next int"),
                         spark.createDataFrame([(c, nodes[0]) for c, nodes in chains.items()], "chain int, node int"))
    assert sorted(map(tuple, found.collect())) == sorted((c, n, nodes.index(n) + 1) for c, nodes in chains.items() for n in set(nodes))


def _usable(row):
    try:
        body = json.loads(row.body)
    except ValueError:
        return None
    return body if row.status == 200 and isinstance(body, dict) and isinstance(body.get("data", []), list) else None


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_crawls_are_walked_to_their_end(spark, data_dir, tables):
    responses = read_table(spark, os.path.join(data_dir, tables), "crawl_pages").where("body is not null")
    pages, places, cut = {}, {}, {}
    for row in sorted(responses.collect(), key=lambda r: (r.requested_at, r.response_id)):
        if (body := _usable(row)) is not None:
            pages[row.crawl_id, row.cursor] = row.response_id, (body.get("pagination") or {}).get("next_page") or None
    for crawl in {r.crawl_id for r in responses.select("crawl_id").distinct().collect()}:
        cursor, seen = None, []
        while (crawl, cursor) in pages and cursor not in seen:
            seen.append(cursor)
            places[crawl, len(seen)] = pages[crawl, cursor][0]
            cursor = pages[crawl, cursor][1]
            if cursor is None:
                break
        else:
            if cursor not in seen:
                cut[crawl] = cursor
    walk = crawls.crawl_walk(responses)
    assert {(r.crawl_id, r.page_no): r.response_id for r in walk.collect()} == places and max(n for _, n in places) >= 20
    assert {r.crawl_id: r.cursor for r in crawls.resume_points(responses, walk).collect()} == cut


def test_what_a_dead_letter_holds():
    # Made-up payloads.
    assert repaired_postings('[{"id":1,"a":"é"},{"id":null},[],{"Id":2},{"id":"x","id":"y"}]') == [(0, '{"id":1,"a":"\\u00e9"}'), (4, '{"id":"y"}')]
    assert repaired_postings('{"a":1,"Id":"7"}') == [(0, '{"a":1,"id":"7"}')]
    assert repaired_postings('{"id":null,"ID":3}') == [(0, '{"id":3}')]
    for raw in ('{"Id":1,"ID":2}', '{"Id":null}', '{"job_id":1}', '{"Id":1} x', "{'Id':1}", '{"Id":NaN}', '{"Id":"a\tb"}', '{"Id":1', "", None, "null", "7", "[" * 100_000):
        assert repaired_postings(raw) == []


def test_dead_letters_are_taken_back_once(spark, odd, work_dir):
    state = os.path.join(work_dir, "state")
    found = sorted(map(tuple, recovery.redrive_dead_letters(spark, odd, state).collect()))
    dead = parse_postings(postings.posting_log(spark, odd)).where("not valid").collect()
    assert found == sorted((r.topic, r.partition, r.offset, i, text) for r in dead for i, text in repaired_postings(r.raw)) and found
    again = message_log(spark, [payload for *_, payload in found])
    assert parse_postings(again).where("not valid").count() == 0
    counts = lambda: [spark.read.parquet(f"{state}/{topic}").count() for topic in ("jobs.raw", "jobs.dlq")]
    assert counts() == [len(found), len(dead)]
    assert sorted(map(tuple, recovery.redrive_dead_letters(spark, odd, state).collect())) == found and counts() == [len(found), len(dead)]
    # A run that died before it was recorded is repeated under the same names.
    with open(os.path.join(state, "record/versions/1.json"), "w"):
        pass
    assert sorted(map(tuple, recovery.redrive_dead_letters(spark, odd, state).collect())) == found and counts() == [len(found), len(dead)]


def test_freshness_by_first_arrival(spark, odd):
    firsts = {}
    valid = parse_postings(postings.posting_log(spark, odd)).where("valid").withColumn("at", iso8601_to_utc("published"))
    for r in sorted(valid.select("id", "timestamp", "partition", "offset", "at").collect(), key=lambda r: tuple(r)[1:4]):
        firsts.setdefault(r.id, r)
    days = {}
    for r in firsts.values():
        days.setdefault(r.timestamp.date(), []).append(None if r["at"] is None else (r.timestamp - r["at"]).total_seconds() / 3600)
    for row in postings.posting_freshness(spark, odd).collect():
        ages = days.pop(row.day)
        dated = [a for a in ages if a is not None]
        assert (row.postings, row.undated) == (len(ages), len(ages) - len(dated))
        assert row.median_age_hours is None if not dated else abs(row.median_age_hours - median(dated)) < 1e-6
    assert not days
