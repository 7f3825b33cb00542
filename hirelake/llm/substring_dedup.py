"""Removes passages that an earlier document already holds, by windows of neighbouring words.

Works level by level.  Windows of about half the wanted length are compared first, and only where one occurs in several
documents are windows of up to twice its length built and compared, until the wanted length is reached.  On the first
level one window stands for all longer ones around it: the one with the smallest hash, which equal passages agree on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.graphs import shared_keys
from hirelake.llm.words import runs, text_slices, word_hashes

WINDOW = 13
#: Windows of up to this many words are compared without a shorter level before them.
SHORTEST = 8


def levels(window: int) -> list[int]:
    """Window lengths to compare: each is at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    out = hashes[:len(hashes) - width + 1].copy()
    for i in range(1, width):
        np.minimum(out, hashes[i:len(hashes) - width + 1 + i], out=out)
    return out


def _windows(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, the hashes of its words, and where each text's words start."""
    for start, end in text_slices(texts):
        raw = texts.slice(start, end - start).cast(pa.binary()).fill_null(b"").to_pylist()
        hashes, at = word_hashes(raw)
        yield start, hashes, at


def _first_level(docs: DataFrame, length: int, longer: int) -> DataFrame:
    """(key, id): the windows of `length` words that stand for those of `longer` words."""
    def keys(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for start, hashes, at in _windows(batch.column("text"), longer):
                if len(hashes) < longer:
                    continue
                least = _least(runs(hashes, length), longer - length + 1)
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(least)]
                good = np.arange(len(least)) + longer <= at[owner + 1]
                least, owner = least[good], owner[good]
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(least[new].view(np.int64)), ids.take(pa.array(owner[new] + start))], names=["key", "id"])

    return docs.where("doc_id is not null").mapInArrow(keys, "key long, id long")


def _next_level(docs: DataFrame, known: DataFrame, length: int, shorter: int, sampled: bool) -> DataFrame:
    """(key, id): the windows of `length` words that the repeated shorter windows of the same document extend to."""
    def keys(batches):
        for batch in batches:
            # Filtered here, as a filter in the plan would keep the levels from sharing the exchange of the texts.
            batch = batch.filter(batch.column("keys").is_valid())
            ids, lists = batch.column("doc_id"), batch.column("keys")
            for start, hashes, at in _windows(batch.column("text"), length):
                out, owner = [], []
                for i in range(len(at) - 1):
                    own = hashes[at[i]:at[i + 1]]
                    if len(own) < length:
                        continue
                    short, repeated = runs(own, shorter), np.asarray(lists[start + i].values).view(np.uint64)
                    if sampled:
                        whole = np.isin(_least(short, length - shorter + 1), repeated)
                    else:
                        both = np.isin(short, repeated)
                        whole = both[:len(own) - length + 1] & both[length - shorter:]
                    out.append(np.unique(runs(own, length)[whole]))
                    owner.append(np.full(len(out[-1]), start + i))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), ids.take(pa.array(np.concatenate(owner)))], names=["key", "id"])

    return _with_keys(docs, known).mapInArrow(keys, "key long, id long")


def _with_keys(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Each document with the list of its repeated windows; all levels share one exchange of the texts."""
    lists = known.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("key").alias("keys"))
    return docs.join(lists.hint("shuffle_hash"), "doc_id", "left")


def _kept(texts: pa.Array, lists: pa.Array, window: int) -> Iterator[tuple[int, list[bytes]]]:
    """The number of words of each text, and its words outside the listed windows."""
    for start, end in text_slices(texts):
        raw = texts.slice(start, end - start).cast(pa.binary()).fill_null(b"").to_pylist()
        for i, text in enumerate(raw, start):
            words = text.split()
            if not lists[i].is_valid:
                yield len(words), words
                continue
            hashes, _ = word_hashes([text])
            repeated = np.isin(runs(hashes, window), np.asarray(lists[i].values).view(np.uint64))
            change = np.zeros(len(words) + 1, np.int64)
            change[:len(repeated)] += repeated
            change[window:window + len(repeated)] -= repeated
            covered = np.cumsum(change[:-1]) > 0
            yield len(words), [words[j] for j in np.flatnonzero(~covered)]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by one space.

    A word goes if a window of `window` words covers it whose words also follow each other in a document with a smaller
    doc_id.  All windows are judged on the texts as given.  Null texts have no words.  Rows without a doc_id stay whole and
    count for no other; rows that share a doc_id count as one document.  Other columns of docs are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lengths = levels(window)
    rows = _first_level(docs, lengths[0], lengths[min(1, len(lengths) - 1)])
    docs = docs.repartition("doc_id")
    for level, length in enumerate(lengths[1:]):
        rows = _next_level(docs, shared_keys(rows), length, lengths[level], sampled=level == 0)
    repeated = shared_keys(rows).where("id > first")

    def clean(batches):
        for batch in batches:
            found = list(_kept(batch.column("text"), batch.column("keys"), window))
            total, left = np.array([n for n, _ in found], np.int64), np.array([len(w) for _, w in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total), pa.array(total - left), pa.array([b" ".join(w).decode() for _, w in found], pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return _with_keys(docs, repeated).mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_removed(spark, root: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and a digest of what is left."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
