"""Shows how five document filters overlap, for every order in which they can be applied.

A byte transducer reads each text once: its table gives, for a state and a byte, whether a word begins or ends there and
whether a code point, a capital or a symbol is counted.  The words that it finds go into a hash table that compares the
bytes of equal hashes, so counts of different words are exact.  Spark then adds up documents that fail the same filters.

The filters: A, under 100 words; B, under 80 different words in 100; C, over 10 capitals in 100 code points; D, a symbol of
``#$%&*|``; E, the same text as a document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.words import WHITE, mix, text_slices

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOLS = 100, 80, 10, "#$%&*|"

#: Closes each text; the byte does not occur in UTF-8.
END = 0xFF
BETWEEN, INSIDE = 0, 1
BEGINS, ENDS, POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what happens at each byte in each state."""
    after, happens = np.full(256, INSIDE, np.uint8), np.zeros((2, 256), np.uint8)
    after[[*WHITE.encode(), END]] = BETWEEN
    happens[BETWEEN, after == INSIDE] |= BEGINS
    happens[INSIDE, after == BETWEEN] |= ENDS
    happens[:, [b for b in range(256) if b != END and b & 0xC0 != 0x80]] |= POINT
    happens[:, ord("A"):ord("Z") + 1] |= CAPITAL
    happens[:, list(SYMBOLS.encode())] |= SYMBOL
    return after, happens


AFTER, HAPPENS = _tables()
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words are hashed and compared eight bytes at a time up to this length; the few longer ones one by one.
_LONG = 64


class WordTable:
    """An open hash table of word spans; equal words of one text share an entry, and equal hashes are checked by their bytes."""

    def __init__(self, data: bytes, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.text, self.starts, self.lengths = data, text, starts, ends - starts
        padded = data + bytes(8)
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        hashes = mix(text.astype(np.uint64) * np.uint64(_LONG) + self.lengths.astype(np.uint64))
        for at in range(0, _LONG, 8):
            some = np.flatnonzero(self.lengths > at)
            if not len(some):
                break
            hashes[some] = mix(hashes[some] ^ self._part(some, at))
        for i in np.flatnonzero(self.lengths > _LONG):
            hashes[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(self._word(i), digest_size=8).digest(), "little"))
        size = 1 << int(2 * len(starts)).bit_length()
        self.entries = np.full(size, -1, np.int64)
        waiting, slots = np.arange(len(starts)), (hashes & np.uint64(size - 1)).astype(np.int64)
        while len(waiting):
            free = self.entries[slots] < 0
            self.entries[slots[free]] = waiting[free]
            other = ~self._same(waiting, self.entries[slots])
            waiting, slots = waiting[other], (slots[other] + 1) & (size - 1)

    def _word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.lengths[i]]

    def _part(self, words: np.ndarray, at: int) -> np.ndarray:
        return self.eights[self.starts[words] + at] & _MASKS[np.minimum(self.lengths[words] - at, 8)]

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self.text[a] == self.text[b]) & (self.lengths[a] == self.lengths[b])
        for at in range(0, _LONG, 8):
            some = np.flatnonzero(same & (self.lengths[a] > at) & (a != b))
            if not len(some):
                break
            same[some] = self._part(a[some], at) == self._part(b[some], at)
        for i in np.flatnonzero(same & (self.lengths[a] > _LONG) & (a != b)):
            same[i] = self._word(a[i]) == self._word(b[i])
        return same

    def different(self, n_texts: int) -> np.ndarray:
        """How many different words each text has."""
        return np.bincount(self.text[self.entries[self.entries >= 0]], minlength=n_texts)


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """For each text: words, different words, capitals, code points and symbols."""
    if not texts:
        return dict.fromkeys(("words", "different", "capitals", "points", "symbols"), np.empty(0, np.int64))
    data = b"".join(t + b"\xff" for t in texts)
    codes = np.frombuffer(data, np.uint8)
    at = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    states = np.concatenate([[BETWEEN], AFTER[codes[:-1]]])
    found = HAPPENS[states, codes]
    total = lambda event: np.add.reduceat((found & event) != 0, at, dtype=np.int64)
    starts, ends = np.flatnonzero(found & BEGINS), np.flatnonzero(found & ENDS)
    owner = np.searchsorted(at, starts, side="right") - 1
    return {"words": np.bincount(owner, minlength=len(texts)), "different": WordTable(data, owner, starts, ends).different(len(texts)),
            "capitals": total(CAPITAL), "points": total(POINT), "symbols": total(SYMBOL)}


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch["text"].cast(pa.binary())
        for start, end in text_slices(batch["text"]):
            texts = [t or b"" for t in column.slice(start, end - start).to_pylist()]
            n = text_counts(texts)
            failed = [n["words"] < LEAST_WORDS, 100 * n["different"] < LEAST_DIFFERENT_PERCENT * n["words"],
                      100 * n["capitals"] > MOST_CAPITALS_PERCENT * n["points"], n["symbols"] > 0]
            rows = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["part"], pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(failed)), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], names=["doc_id", "part", "failed", "digest"])


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, failed (one bit for each filter, A the lowest), with n, n_good and n_toxic of them.

    A part is a value of lang; null and the empty string are one.  Null texts are empty.  Each row of docs is a document;
    without an id it is no copy and has none.  A document with several labels is good or toxic if one of them says so.
    """
    said = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    read = texts.mapInArrow(_failures, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")
    marked = read.join(said, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    # Copies are counted before they meet, so that a text with any number of them is a few rows.
    rows = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_nameless"), first.alias("first"))
    groups = groups.withColumn("least", F.min("first.doc_id").over(W.partitionBy("digest")))
    original = F.col("n_nameless") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    copied = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E")))
    split = F.array(F.struct(F.col("failed").alias("failed"), original.alias("n")), F.struct(copied.alias("failed"), (F.col("n") - original).alias("n")))
    return groups.select("part", "good", "toxic", F.inline(split)).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))


def orders() -> list[tuple[int, int, str, int]]:
    """Every step of every order of the filters: the filters before it and its own, as bits, the order and the step's number."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [(sum(bits[f] for f in order[:step]), bits[order[step]], "".join(order), step + 1)
            for order in permutations(FILTERS) for step in range(len(FILTERS))]


def filter_steps(cells: DataFrame) -> DataFrame:
    """What each step of each order does to each part, from the counts of failed_filters.

    kept: left after the step; removed; redundant: fail its filter, but were removed before; unique_fails: fail its filter
    alone; good_lost and toxic_lost: of the removed; shapley: removed by its filter, added up over all orders.
    """
    steps = orders()
    cases = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in sorted({s[:2] for s in steps})))
    bits = lambda mask: F.col("failed").bitwiseAND(F.col(mask)) != 0
    total = lambda where, n="n": F.sum(F.when(where, F.col(n)).otherwise(0)).cast("long")
    removed = bits("own") & ~bits("before")
    done = cells.select("*", F.inline(cases)).groupBy("part", "before", "own").agg(
        total(~bits("own") & ~bits("before")).alias("kept"), total(removed).alias("removed"), total(bits("own") & bits("before")).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(removed, "n_good").alias("good_lost"), total(removed, "n_toxic").alias("toxic_lost"))
    places = F.element_at(F.array(*(F.lit(factorial(n) * factorial(len(FILTERS) - 1 - n)) for n in range(len(FILTERS)))), F.bit_count("before") + 1)
    done = done.withColumn("shapley", F.sum(F.col("removed") * places).over(W.partitionBy("part", "own")).cast("long"))
    table = cells.sparkSession.createDataFrame(steps, "before int, own int, filter_order string, step int")
    return done.join(F.broadcast(table), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark, root: str) -> DataFrame:
    """How the five filters act on each language's documents, in every order."""
    return filter_steps(failed_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")))
