"""Tables replaced in one step: compaction of the serving table, and what readers see meanwhile."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hirelake.plans import postings, streams
from hirelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA, POSTING_SCHEMA
from hirelake.sinks import gold_store
from hirelake.sinks.compaction import CompactedFolder
from hirelake.sinks.gold_store import GoldStore, merged_ranges
from hirelake.sinks.snapshots import Snapshots, fingerprint
from hirelake.sources.message_log import TopicSource, land_topic
from hirelake.streaming import medallion
from hirelake.streaming.medallion import LakeLayout
from tests.helpers import T0, message_log

CLOCK = dt.datetime(2030, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _store(spark, path, **options):
    start = spark.createDataFrame([("z", "kept", *[None] * 8, T0), ("a", "old", *[None] * 8, T0)], GOLD_SCHEMA)
    return GoldStore(spark, path, **options).initialise(start)


def _batch(spark, number, *items):
    # Made-up postings; later batches arrive later.
    stamps = [T0 + dt.timedelta(hours=number, seconds=i) for i in range(len(items))]
    return message_log(spark, [json.dumps({"id": i, "title": t}) for i, t in items], start_offset=100 * number, timestamps=stamps)


def test_compaction_between_batches_changes_no_row(spark, work_dir):
    plain, folded = _store(spark, f"{work_dir}/plain"), _store(spark, f"{work_dir}/folded")
    batches = [_batch(spark, n, *items) for n, items in enumerate([
        [("a", "1"), ("b", "2")], [("b", "3"), ("c", None)], [("d", "4"), ("a", "5")]])]
    for n, batch in enumerate(batches):
        for store in (plain, folded):
            assert store.upsert_batch(batch, n, CLOCK + dt.timedelta(days=n))
        if n != 1:
            reader, before = folded.read(), _rows(folded.read())
            version = folded.fold_changes()
            assert _rows(reader) == before == _rows(folded.read()) == _rows(folded.read(snapshot_only=True))
            assert version.notes["batches"] == [[0, n]]
    assert _rows(folded.read()) == _rows(plain.read())
    assert folded.fold_changes() == folded.version() and folded.version().number == 2
    # A batch that was folded in is not applied again, nor is it read twice.
    assert not folded.upsert_batch(batches[0], 0, CLOCK) and folded.waiting_batches() == []
    assert folded.compacted.superseded() == [p for p in folded.compacted.superseded() if p != folded.version().path] != []


def test_a_snapshot_that_differs_is_not_used(spark, work_dir, monkeypatch):
    store = _store(spark, f"{work_dir}/gold")
    store.upsert_batch(_batch(spark, 0, ("a", "1")), 0, CLOCK)
    before, prints = _rows(store.read()), iter([(1, 1, 1), (2, 2, 2)])
    monkeypatch.setattr(gold_store, "fingerprint", lambda table: next(prints))
    with pytest.raises(RuntimeError, match="differs"):
        store.fold_changes()
    assert store.version().number == 0 and _rows(store.read()) == before


def test_a_store_folds_by_itself(spark, work_dir):
    store = _store(spark, f"{work_dir}/gold", fold_at=2)
    for n in range(5):
        store.upsert_batch(_batch(spark, n, ("a", str(n))), n, CLOCK)
    assert store.version().notes["batches"] == [[0, 3]] and store.waiting_batches() == [4]
    assert {r.id: r.job_title for r in store.read().collect()} == {"a": "4", "z": "kept"}


def test_compacted_stream_equals_one_merge(spark, odd):
    found = streams.gold_compaction(spark, odd)
    merged = postings.gold_upsert_merge(spark, odd)
    values = GOLD_COLUMNS[:-1]
    assert _rows(found.select(values)) == _rows(merged.select(values))
    untouched = postings.serving_jobs(spark, odd).join(postings.gold_updates(spark, odd), "id", "left_anti")
    assert untouched.select(GOLD_COLUMNS).exceptAll(found).isEmpty()


def test_readers_see_the_old_or_the_new_table(spark, work_dir):
    table = Snapshots(spark, f"{work_dir}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), source="first")
    old = table.read()
    with pytest.raises(Exception):
        table.replace(spark.range(5).select(F.raise_error(F.lit("the run fails")).alias("id")))
    assert table.read().count() == 3 and table.current().notes == {"source": "first"}
    table.replace(spark.range(7))
    # A writer that died left an empty record.
    open(os.path.join(work_dir, "table/versions/3.json"), "w").close()
    assert (old.count(), table.read().count(), table.current().number) == (3, 7, 2)
    assert table.replace(spark.range(8)).number == 4 and table.read().count() == 8


def test_fingerprints_tell_rows_apart(spark):
    frame = lambda *rows: fingerprint(spark.createDataFrame(rows, "a string, b string"))
    assert frame(("x", None), ("y", "z")) == frame(("y", "z"), ("x", None))
    assert len({frame(("x", None)), frame((None, "x")), frame(("x", "")), frame(("x", None), ("x", None)), frame()}) == 5
    assert merged_ranges([[5, 5], [0, 2], [3, 3], [7, 9], [8, 8]]) == [[0, 3], [5, 5], [7, 9]]


def test_compacted_silver_equals_the_stream(spark, odd):
    assert _rows(streams.silver_compaction(spark, odd)) == _rows(postings.silver(spark, odd))


def test_a_stream_goes_on_after_its_files_were_compacted(spark, work_dir):
    source, layout = TopicSource(log_path=f"{work_dir}/topic"), LakeLayout(root=f"{work_dir}/lake")
    silver = CompactedFolder(spark, layout.path("silver"), POSTING_SCHEMA)
    for n in range(4):
        # Made-up postings, among them repeats, a null company and one whose name is null.
        items = [{"id": str(n), "company": None}, {"id": "x", "company": {}}, {"id": "x", "company": {}}, {"no": n}]
        land_topic(message_log(spark, [json.dumps(p) for p in items], start_offset=10 * n), source.log_path, 2, ordered=False, append=n > 0)
        medallion.await_all({"silver": medallion.start_layer(spark, source, layout, "silver")})
        before, reader = _rows(silver.read()), silver.read()
        assert before == _rows(medallion.read_silver(spark, layout)) and len(before) == 3 * (n + 1)
        if n != 1:
            version = silver.compact()
            assert _rows(reader) == before == _rows(silver.read()) and silver.waiting_files(version) == []
    assert silver.compact() == version and version.number == 3
    assert len(silver.snapshots.read().inputFiles()) < len(medallion.read_silver(spark, layout).inputFiles())
