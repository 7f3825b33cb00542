"""The lake Gold store: batch cuts, batch order and replays do not change the result."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake.operators import gold
from hirelake.operators.parse import parse_postings
from hirelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from hirelake.sinks.gold_store import GoldStore
from tests.helpers import T0, message_log

CLOCK = dt.datetime(2030, 1, 1)

# Made-up postings: a few ids, titles sometimes null, salaries sometimes null.
posting = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", "c", "d"]),
    "title": st.one_of(st.none(), st.sampled_from(["T1", "T2", "T3"])),
    "salary_min": st.one_of(st.none(), st.integers(1, 9)),
})


def _log(spark, items):
    # Timestamps go backwards now and then, as late producer times do.
    stamps = [T0 + dt.timedelta(seconds=(i * 7) % 11) for i in range(len(items))]
    return message_log(spark, [json.dumps(p) for p in items], timestamps=stamps)


def _values(df):
    return sorted(tuple(r) for r in df.select(*GOLD_COLUMNS[:-1]).collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=st.lists(posting, min_size=1, max_size=12), cuts=st.lists(st.integers(0, 12), max_size=3),
       reverse=st.booleans())
def test_any_cut_and_order_gives_one_merge(spark, tmp_path_factory, items, cuts, reverse):
    log = _log(spark, items)
    start = spark.createDataFrame([("a", "old", None, None, None, None, None, None, None, None, T0)], GOLD_SCHEMA)
    one = gold.upsert(start, gold.latest_updates(gold.gold_projection(parse_postings(log).where("valid"))), CLOCK)

    store = GoldStore(spark, str(tmp_path_factory.mktemp("gold"))).initialise(start)
    bounds = sorted({0, len(items), *[min(c, len(items)) for c in cuts]})
    batches = [(i, lo, hi) for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]
    for batch_id, lo, hi in (reversed(batches) if reverse else batches):
        store.upsert_batch(log.where(f"offset >= {lo} AND offset < {hi}"), batch_id, CLOCK)
    got = store.read()
    assert _values(got) == _values(one)
    assert got.select("id").distinct().count() == got.count()

    before = _values(store.read())
    for batch_id, lo, hi in batches:       # a replay of every batch changes nothing
        assert not store.upsert_batch(log.where(f"offset >= {lo} AND offset < {hi}"), batch_id, CLOCK)
    assert _values(store.read()) == before


def test_compaction_reads_the_same(spark, tmp_path_factory):
    # Made-up postings in two batches.
    items = [{"id": "a", "title": "T1"}, {"id": "b", "title": "T2"}, {"id": "a", "title": "T3"},
             {"id": "c", "title": None}, {"id": "b", "title": "T4", "salary_min": 3}]
    log = _log(spark, items)
    start = spark.createDataFrame([("z", "kept", None, None, None, None, None, None, None, None, T0)], GOLD_SCHEMA)
    store = GoldStore(spark, str(tmp_path_factory.mktemp("gold"))).initialise(start)
    store.upsert_batch(log.where("offset < 2"), 0, CLOCK)
    store.upsert_batch(log.where("offset >= 2"), 1, CLOCK)
    compacted = store.compact(str(tmp_path_factory.mktemp("gold2")))
    assert sorted(map(tuple, compacted.read().collect())) == sorted(map(tuple, store.read().collect()))
    # Later batches keep applying on top of the compacted snapshot.
    later = message_log(spark, [json.dumps({"id": "a", "title": "T9"})], start_offset=100,
                        timestamps=[T0 + dt.timedelta(hours=1)])
    compacted.upsert_batch(later, 2, CLOCK)
    assert {r["id"]: r["job_title"] for r in compacted.read().collect()}["a"] == "T9"
