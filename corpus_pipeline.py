"""Prepares documents for training in five stages: quality rules, near duplicates, secrets, source weights, pieces.

Each stage keeps all columns of its input, whatever their names, and takes null and empty texts and empty tables, which give
empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import jaccard_join, piece_encoding, quality_rules, secret_scan, source_mix
from hirelake.llm.graphs import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without lines that their host repeats everywhere."""
    return quality_rules.cleaned(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay.

    Rows that repeat a doc_id are one document, of which one row stays.
    """
    others = jaccard_join.similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return docs.withColumn("text", secret_scan.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them, numbered by the column copy, which replaces one of that name."""
    copies = source_mix.mix_copies(docs).where("copies > 0").select("doc_id", "pick", "copies").distinct()
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    own = F.col("document")
    same = own["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.lit(0), own["doc_id"], own["text"]) == F.col("pick"))
    kept = [own[c].alias(c) for c in docs.columns if c != "copy"]
    return packed.join(copies, same).select(*kept, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document's text, chosen anew for each copy."""
    return piece_encoding.encoded(docs, piece_encoding.model_bytes(), by=("doc_id", "copy"))


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("secrets", secrets),
          ("source weights", source_weights), ("pieces", pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each writes its result to the shared work folder, where the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
