"""How far the layers lag behind their topic, and which fields the payloads hold."""

from pyspark.sql import functions as F

from hirelake.operators.profile import field_profile
from hirelake.plans import postings, streams
from hirelake.sources.message_log import TopicSource, land_topic
from hirelake.streaming import medallion
from hirelake.streaming.lag import layer_lag
from hirelake.streaming.medallion import LakeLayout
from tests.helpers import T0, message_log


def test_lag_of_layers_that_ran_stopped_or_never_started(spark, work_dir):
    # Made-up payloads; the second is a dead letter.
    log = message_log(spark, ['{"id":"1"}', "broken", '{"id":"2"}', '{"id":"3"}'])
    source, layout = TopicSource(log_path=f"{work_dir}/topic"), LakeLayout(root=f"{work_dir}/lake")
    run = lambda layer: medallion.await_all({layer: medallion.start_layer(spark, source, layout, layer)})
    land_topic(log.where("offset < 2"), source.log_path, ordered=False)
    run("silver")
    run("bronze")
    land_topic(log.where("offset >= 2"), source.log_path, ordered=False, append=True)
    run("bronze")
    for _ in range(2):
        lag = {r.layer: (r.topic, r.partition, r.taken, r.waiting, r.waiting_since)
               for r in layer_lag(spark, source, layout, ("bronze", "silver", "dead_letter")).collect()}
        third = T0.replace(second=2)
        assert lag == {"bronze": ("jobs.raw", 0, 4, 0, None), "silver": ("jobs.raw", 0, 2, 2, third),
                       "dead_letter": ("jobs.raw", 0, 0, 4, T0)}
    run("silver")
    assert medallion.read_silver(spark, layout).count() == 3


def test_lag_of_the_whole_topic(spark, odd):
    log = postings.posting_log(spark, odd).dropDuplicates(["topic", "partition", "offset"]).toPandas()
    lag = streams.stream_lag_monitor(spark, odd).toPandas().set_index(["layer", "topic", "partition"])
    assert len(lag) == 4 * len(log.groupby(["topic", "partition"]))
    for (topic, partition), own in log.groupby(["topic", "partition"]):
        newer = own[own.offset > (own.offset.min() + own.offset.max()) / 2]
        for layer in medallion.LAYERS:
            row, waiting = lag.loc[(layer, topic, partition)], newer if layer == "gold" else newer[:0]
            assert (row.taken, row.waiting) == (len(own) - len(waiting), len(waiting))
            assert row.waiting_since == waiting.timestamp.min() or waiting.empty and row.isna().waiting_since


def test_fields_of_payloads(spark):
    # Made-up payloads with nested, repeated and oddly quoted fields.
    log = message_log(spark, [
        '{"id":"1","company":{"name":null,"site":{"url":"u","tags":[{"a":1}]}},"n":1}',
        "{'id':7,'it\\'s':\"a 'b'\",'q':'say \"x\"'} trailing",
        '{"id":"1","id":true,"company":{}}',
        '{"n":' + "9" * 900 + "}", "[1]", "", None, '{"id":', '{"a":"\t"}', "{}",
    ])
    rows = {(tuple(r.path), r.json_type): (r.messages, (r.first_seen - T0).seconds, (r.last_seen - T0).seconds, r.in_schema)
            for r in field_profile(log.union(log.where(F.col("offset") < 2))).collect()}
    assert rows == {
        (("id",), "string"): (1, 0, 0, True), (("id",), "number"): (1, 1, 1, True), (("id",), "boolean"): (1, 2, 2, True),
        (("company",), "object"): (2, 0, 2, True), (("company", "name"), "null"): (1, 0, 0, True),
        (("company", "site"), "object"): (1, 0, 0, False), (("company", "site", "url"), "string"): (1, 0, 0, False),
        (("company", "site", "tags"), "array"): (1, 0, 0, False), (("n",), "number"): (2, 0, 3, False),
        (("it's",), "string"): (1, 1, 1, False), (("q",), "string"): (1, 1, 1, False),
    }
    assert field_profile(log.limit(0)).count() == 0
