"""The remote-work classifier scores every posting and meets its hold-out accuracy."""

from pyspark.sql import functions as F

from hirelake.operators.classify import holdout_accuracy
from hirelake.plans import postings


def test_classifier_scores_and_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = postings.remote_work_classifier(spark, root).cache()
    latest = postings.latest_deliveries(spark, root, ["description"]).where(F.col("description").isNotNull())
    assert scores.count() == latest.count() == scores.select("id").distinct().count()
    assert scores.where((F.col("remote_probability") < 0) | (F.col("remote_probability") > 1)).count() == 0
    acc = holdout_accuracy(scores).first()
    if acc["labelled"] >= 100:
        assert acc["accuracy"] >= 0.8
    assert scores.where(F.col("predicted") != (F.col("remote_probability") >= 0.5)).count() == 0
