"""Streaming jobs equal their batch counterparts, across batch cuts and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.operators.parse import parse_postings
from hirelake.plans import postings, streams
from hirelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from hirelake.session import read_table
from hirelake.sources.message_log import MESSAGE_COLUMNS, TopicSource, land_topic, start_offsets_at


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def small_topic(spark, work_dir):
    """A folder of tables with 30 made-up messages and an empty serving table."""
    from hirelake.schemas import MESSAGE_LOG_SCHEMA

    rows = [(None, f'{{"id":"{i % 7}","title":"a"}}'.encode(), "t", 0, i, dt.datetime(2026, 1, 1)) for i in range(30)]
    spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).write.parquet(f"{work_dir}/posting_log.parquet")
    spark.createDataFrame([], GOLD_SCHEMA).write.parquet(f"{work_dir}/serving_jobs.parquet")
    return work_dir


def test_replay_equals_table_without_repeats(spark, root):
    got = streams.stream_replay_earliest(spark, root, cap=300)
    table = read_table(spark, root, "posting_log").dropDuplicates(["topic", "partition", "offset"])
    assert _rows(got) == _rows(table.select(*MESSAGE_COLUMNS))


def test_rate_limit_laws(spark, root, work_dir):
    cap = 200
    sizes = streams.rate_limited_batches(spark, root, cap=cap).collect()
    total = parse_postings(read_table(spark, root, "posting_log")).count()
    assert all(1 <= r["messages"] <= cap for r in sizes)
    assert sum(r["messages"] for r in sizes) == total
    assert len(sizes) >= -(-total // cap)
    assert sorted(r["batch_id"] for r in sizes) == list(range(len(sizes)))


def test_landed_segments_keep_offsets_in_order(spark, root, work_dir):
    path = f"{work_dir}/topic"
    land_topic(read_table(spark, root, "posting_log"), path, 40)
    seen = []

    def record(batch, batch_id):
        seen.extend((batch_id, r["partition"], r["lo"], r["hi"]) for r in
                    batch.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())

    q = (TopicSource(log_path=path, max_messages_per_batch=40).read_stream(spark).writeStream
         .foreachBatch(record).option("checkpointLocation", f"{work_dir}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    last_hi = {}
    for batch_id, part, lo, hi in sorted(seen):
        assert lo > last_hi.get(part, -1)
        last_hi[part] = hi


def test_layers_equal_batch_results(spark, root):
    receipts = {r["layer"]: r["rows"] for r in streams.stream_postings_to_lake(spark, root, cap=300).collect()}
    counts = postings.layer_counts(spark, root).first()
    assert receipts["bronze"] == counts["bronze_count"]
    assert receipts["silver"] == counts["silver_count"]
    assert receipts["dead_letter"] == counts["dead_letter_count"]
    assert receipts["bronze"] == receipts["silver"] + receipts["dead_letter"]
    updates = postings.gold_updates(spark, root)
    assert receipts["gold"] == updates.count()


def test_silver_and_dead_letters(spark, root):
    silver = streams.stream_silver_layer(spark, root)
    assert _rows(silver) == _rows(postings.silver(spark, root))
    dead = streams.stream_dead_letter_layer(spark, root)
    parsed = postings._messages(spark, root)
    assert dead.count() == parsed.where(~F.col("valid")).count()
    bronze = streams.stream_bronze_layer(spark, root)
    assert bronze.count() == parsed.count()


def test_gold_stream_equals_batch_merge(spark, root):
    streamed = streams.stream_gold_upsert(spark, root)
    merged = postings.gold_upsert_merge(spark, root, now=dt.datetime(2030, 1, 1))
    value_cols = GOLD_COLUMNS[:-1]
    assert _rows(streamed, value_cols) == _rows(merged, value_cols)
    serving = read_table(spark, root, "serving_jobs")
    newest = serving.agg(F.max("updated_at")).first()[0]
    touched = streamed.join(serving.select("id", F.col("updated_at").alias("old")), "id", "left")
    changed = touched.where(F.col("old").isNull() | (F.col("updated_at") != F.col("old")))
    assert changed.where(F.col("updated_at") <= F.lit(newest)).count() == 0


def test_runs_on_one_lake_add_only_what_is_new(spark, root):
    runs = {(r["run"], r["layer"]): r["rows"] for r in streams.lake_job_runs(spark, root).collect()}
    counts = postings.layer_counts(spark, root).first()
    assert all(runs[n, "bronze"] == runs[n, "silver"] + runs[n, "dead_letter"] for n in (1, 2, 3))
    assert runs[1, "bronze"] > 0 and runs[2, "bronze"] > 0 and all(runs[3, layer] == 0 for layer in ("bronze", "dead_letter", "silver", "gold"))
    assert runs[1, "silver"] + runs[2, "silver"] == counts["silver_count"]
    assert runs[1, "dead_letter"] + runs[2, "dead_letter"] == counts["dead_letter_count"]


def test_a_batch_without_a_cap_reads_many_segments_in_many_tasks(spark, root, work_dir):
    from hirelake.streaming import medallion

    land_topic(read_table(spark, root, "posting_log"), f"{work_dir}/topic", 40, ordered=False)
    layout = medallion.LakeLayout(root=f"{work_dir}/lake")
    query = medallion.start_layer(spark, TopicSource(log_path=f"{work_dir}/topic"), layout, "silver")
    medallion.await_all({"silver": query})
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert len(medallion.read_silver(spark, layout).inputFiles()) > 1


def test_sizes_of_batches_take_one_job_each(spark, root, monkeypatch):
    from hirelake.streaming import metrics

    followed, wait = [], metrics.await_all
    monkeypatch.setattr(metrics, "await_all", lambda queries: (followed.extend(queries.values()), wait(queries)))
    sizes = streams.rate_limited_batches(spark, root, cap=300).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(str(followed[0].runId))
    assert len(sizes) > 1 and len(jobs) == len(sizes)


def test_landing_shuffles_messages_once(spark, root, work_dir):
    context = spark.sparkContext
    log = read_table(spark, root, "posting_log", spread=False)
    context.setJobGroup(work_dir, "landing")
    try:
        land_topic(log, f"{work_dir}/topic", 300, ordered=False)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # One job for the shuffle, one for the files.
    assert len(context.statusTracker().getJobIdsForGroup(work_dir)) == 2


def test_receipts_count_messages_not_lines(spark, work_dir):
    from hirelake.schemas import MESSAGE_LOG_SCHEMA

    # Made-up messages; one has line breaks between its fields.
    values = ['{"id":"1",\n"title":\n"a"}', '{"id":"2"}', "no json"]
    rows = [(None, v.encode(), "t", 0, i, dt.datetime(2026, 1, 1)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).write.parquet(f"{work_dir}/posting_log.parquet")
    spark.createDataFrame([], GOLD_SCHEMA).write.parquet(f"{work_dir}/serving_jobs.parquet")
    found = {r["layer"]: r["rows"] for r in streams.stream_postings_to_lake(spark, work_dir).collect()}
    assert found == {"bronze": 3, "silver": 2, "dead_letter": 1, "gold": 1}


def test_restart_gives_one_run_result(spark, root):
    silver = streams.stream_restart_resume(spark, root, cap=100)
    assert _rows(silver) == _rows(postings.silver(spark, root))


def test_both_runs_of_a_restart_write_local_checkpoints_the_quick_way(spark, small_topic, monkeypatch):
    from hirelake import session
    from hirelake.streaming import medallion

    used, start = [], medallion.start_medallion
    monkeypatch.setattr(medallion, "start_medallion", lambda *given: (used.append(spark.conf.get(session.CHECKPOINT_WRITER, None)), start(*given))[1])
    assert streams.stream_restart_resume(spark, small_topic, cap=10).count() == 30
    assert used == [session.PLAIN_CHECKPOINT_WRITER] * 2


def test_tail_starts_after_time(spark, root):
    log = read_table(spark, root, "skill_event_log")
    t = log.agg(F.percentile_approx("timestamp", 0.3)).first()[0]
    got = streams.stream_tail_latest(spark, root, start_time=t)
    starts = start_offsets_at(log, t)
    expected = log.dropDuplicates(["topic", "partition", "offset"]).join(starts, ["topic", "partition"]).where(
        F.col("offset") >= F.col("start_offset")).select(*MESSAGE_COLUMNS)
    assert _rows(got) == _rows(expected)
    appended = streams.skill_event_stream_append(spark, root, start_time=t)
    assert appended.count() == expected.count()
    assert appended.columns == ["job_id", "title", "skills"]


def test_stream_batch_metrics(spark, root):
    metrics = streams.stream_batch_metrics(spark, root, cap=300).collect()
    parsed = postings._messages(spark, root)
    assert [r["batch_id"] for r in metrics] == list(range(len(metrics)))
    assert sum(r["messages"] for r in metrics) == parsed.count()
    assert sum(r["valid"] for r in metrics) == parsed.where("valid").count()
    assert all(r["messages"] == r["valid"] + r["dead_letters"] and 1 <= r["messages"] <= 300 for r in metrics)
    assert sum(r["accepted"] for r in metrics) == parsed.where("valid AND title IS NOT NULL").count()


@pytest.mark.parametrize("job", [streams.rate_limited_batches, streams.stream_batch_metrics])
def test_capped_streams_write_local_checkpoints_the_quick_way(spark, small_topic, monkeypatch, job):
    from hirelake import session
    from hirelake.streaming import metrics

    used, wait = [], metrics.await_all
    monkeypatch.setattr(metrics, "await_all", lambda queries: (used.append(spark.conf.get(session.CHECKPOINT_WRITER, None)), wait(queries)))
    assert job(spark, small_topic, cap=10).count() == 3
    assert used == [session.PLAIN_CHECKPOINT_WRITER]
    assert spark.conf.get(session.CHECKPOINT_WRITER, None) is None


def test_small_gold_batches_are_not_shuffled(spark, small_topic):
    from hirelake.sinks.gold_store import GoldStore
    from hirelake.streaming import medallion

    land_topic(read_table(spark, small_topic, "posting_log"), f"{small_topic}/topic", 10)
    gold = GoldStore(spark, f"{small_topic}/gold").initialise(read_table(spark, small_topic, "serving_jobs"))
    source = TopicSource(log_path=f"{small_topic}/topic", max_messages_per_batch=10)
    query = medallion.start_layer(spark, source, medallion.LakeLayout(root=f"{small_topic}/lake"), "gold", gold)
    medallion.await_all({"gold": query})
    batches = query.lastProgress["batchId"] + 1
    # One job to see whether the batch is empty, one to write it.
    assert batches == 3 and len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 2 * batches


def test_layout_overrides():
    from hirelake.streaming.medallion import LakeLayout

    layout = LakeLayout(root="s3a://lake/", silver="s3a://other/silver", bronze="", checkpoints="")
    assert layout.path("bronze") == "s3a://lake/bronze/jobs"
    assert layout.path("silver") == "s3a://other/silver"
    assert layout.checkpoint("gold") == "s3a://lake/checkpoints/jobs/gold"
    assert LakeLayout(root="/l", checkpoints="/c/").checkpoint("bronze") == "/c/bronze"
