"""The stages of the corpus pipeline on made-up documents with nulls and columns named like the stages' own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["kept", "n_words", "boilerplate", "copies", "pick", "size", "component_id", "n_shingles", "document", "key", "id", "_text", "part", "copy"]


def _documents(spark):
    random = np.random.default_rng(9)
    words = lambda n: " ".join("".join(random.choice(list("aeinorst"), 5)) for _ in range(n))
    texts = [words(60) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", "short", "again and " * 50, texts[2] + " password=abcdef123456"]
    rows = [(i, text, [None, "a", "b"][i % 3], 0) for i, text in enumerate(texts)] + [(None, words(50), "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return docs.withColumns({name: F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in CLASHING})


def test_stages_keep_columns_that_clash(spark):
    docs = given = _documents(spark)
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), schema=stage(spark, docs, "").schema)
        rows = docs.collect()
        own = [c for c in CLASHING if c != "copy" or name != "source weights"]
        assert sorted(docs.columns) == sorted(given.columns)
        assert all(r[c] == f"{c} {'none' if r.doc_id is None else r.doc_id}" for r in rows for c in own)
        ids[name] = {r.doc_id for r in rows}
    assert ids["quality rules"] == {None, 46, *range(42)} and ids["near duplicates"] == {None, *range(40)} == ids["secrets"]
    assert {r.copy for r in rows} <= {1, 2} and ids["source weights"] <= ids["secrets"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stages_take_empty_tables(spark, stage):
    docs = _documents(spark).limit(0)
    assert stage(spark, docs, "").count() == 0


def test_secrets_are_replaced(spark):
    docs = _documents(spark)
    text = {r.doc_id: r.text for r in corpus_pipeline.secrets(spark, docs, "").collect()}[46]
    assert "abcdef123456" not in text and text.endswith("<assign>")
