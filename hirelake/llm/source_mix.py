"""Mixes documents so that each source gives the number of words that its weight asks for.

Targets come from weights and are capped at a number of repeats.  The budget that is left after whole repeats of a source is
a subset-sum problem over document lengths: documents are counted by exact length, a share of every length is taken, and a
bounded knapsack over the lengths fits the last few thousand words.  Seeded hashes then choose that many documents of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.graphs import stored
from hirelake.llm.words import n_words

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of all targets together, against all words there are.
SHARE = 1.5
MOST_REPEATS = 2
#: Words that the knapsack fits, rather than the proportional step before it.
KNAPSACK_WORDS = 4096
#: Documents of one source and length are ranked in so many parts, so that copies of one text share no task.
PARTS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size and target of each source of (source, size); one row per source is sorted in one task."""
    every = W.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
    sources = sources.withColumn("cap", F.lit(float(most)) * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    # The sources that fill up first come first; the others share what these leave.
    order = W.orderBy("full_at", F.asc_nulls_last("source"))
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(every)
    target = F.when(F.col("full_at") > F.col("level"), F.col("weight") * level).otherwise(F.col("cap"))
    return sources.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near below the budget as can be found."""
    budget = min(budget, int(lengths @ counts))
    if budget <= 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.floor(counts * (max(0, budget - KNAPSACK_WORDS) / (lengths @ counts))).astype(np.int64)
    rest = budget - int(lengths @ taken)
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), max(0, rest - KNAPSACK_WORDS) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # Bit n of `sums` says whether n words can be reached; the states before each item lead back to the choice.
    sums, mask, items = 1, (1 << (rest + 1)) - 1, []
    for i in np.flatnonzero((lengths <= rest) & (counts > taken)):
        free, many = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while free and not sums >> rest & 1:
            many = min(many, free)
            items.append((i, many, sums))
            sums |= sums << many * int(lengths[i]) & mask
            free, many = free - many, many * 2
    at = sums.bit_length() - 1
    for i, many, before in reversed(items):
        if not before >> at & 1:
            taken[i] += many
            at -= many * int(lengths[i])
    return taken


def mix_copies(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """One row per document: doc_id, size (its words), source_size, target (its source's words in the mix) and copies.

    Null sources form one source.  Documents without words get no copy.  Repeated rows are documents of their own.  The
    same rows and seed give the same mix.  Other columns of docs are ignored.
    """
    pick = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), pick.alias("pick")), "document-sizes")
    sized = sized.withColumn("part", F.shiftrightunsigned("pick", 56))
    sources = stored(source_targets(sized, **options), "source-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select("source", "source_size", "target", whole.cast("int").alias("whole"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        return rows[["source", "size"]].assign(more=fit_budget(lengths, counts, int(round(rows["budget"].iloc[0]))))

    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    counts = sized.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    by_length = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    budgets = sources.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    fitted = by_length.join(budgets, same(by_length, budgets, "source")).select(by_length["source"], "size", "n", "budget")
    fitted = fitted.groupBy("source").applyInPandas(fit, "source string, size long, more long").where("more > 0")
    before = F.sum("n").over(W.partitionBy("source", "size").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts = counts.withColumn("before", F.coalesce(before, F.lit(0)))
    parts = parts.join(fitted, same(parts, fitted, "source", "size")).select(
        parts["source"], parts["size"], "part", (F.col("more") - F.col("before")).alias("more")).where("more > 0")
    ranked = sized.withColumn("rank", F.row_number().over(W.partitionBy("source", "size", "part").orderBy("pick", "doc_id")))
    chosen = ranked.join(parts, same(ranked, parts, "source", "size", "part"), "left").select(
        ranked["doc_id"], ranked["source"], ranked["size"], "pick", F.coalesce(F.col("rank") <= F.col("more"), F.lit(False)).cast("int").alias("one"))
    return chosen.join(sources, same(chosen, sources, "source")).select(
        "doc_id", "pick", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + F.col("one")).otherwise(0).alias("copies"))


def source_mix(spark, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    mixed = mix_copies(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
