"""Remote-work classifier: predicts ``has_remote`` from title and description.

Features are hashed word and word-pair counts (4,096 buckets each) weighted by
IDF; a logistic regression is trained on labelled postings outside the
hold-out, then every posting is scored.  The featurised training set is
persisted before the optimiser's iterations, so each iteration reads cached
vectors instead of recomputing the latest deliveries and tokens.  Training and
scoring are distributed and the model is a fixed-size weight vector.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 12
MAX_ITERATIONS = 10
HOLDOUT_LAST_CHARS = ("0", "5")


def holdout_flag(id_col: str = "id"):
    """Hold-out ids: those whose last character is 0 or 5."""
    return F.substring(F.col(id_col), -1, 1).isin(*HOLDOUT_LAST_CHARS)


def feature_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    tf1 = HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=NUM_FEATURES)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=NUM_FEATURES)
    counts = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf")
    weights = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    return Pipeline(stages=[tokens, bigrams, tf1, tf2, counts, weights])


def classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="target", maxIter=MAX_ITERATIONS,
                              regParam=0.01, elasticNetParam=0.0)


def remote_work_scores(latest: DataFrame) -> DataFrame:
    """Score every posting with a non-null description: id, label, in_holdout,
    remote_probability, predicted."""
    docs = latest.where(F.col("description").isNotNull()).select(
        "id",
        F.col("has_remote").alias("label"),
        holdout_flag().alias("in_holdout"),
        F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.col("description")).alias("text"),
    )
    train = docs.where(~F.col("in_holdout") & F.col("label").isNotNull()).withColumn(
        "target", F.col("label").cast("double")
    )
    featuriser = feature_pipeline().fit(train)
    features = featuriser.transform(train).select("features", "target").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = classifier().fit(features)
    finally:
        features.unpersist()
    scored = model.transform(featuriser.transform(docs))
    p = vector_to_array("probability")[1]
    return scored.select("id", "label", "in_holdout", p.alias("remote_probability"),
                         (p >= 0.5).alias("predicted"))


def holdout_accuracy(scores: DataFrame) -> DataFrame:
    held = scores.where(F.col("in_holdout") & F.col("label").isNotNull())
    return held.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
