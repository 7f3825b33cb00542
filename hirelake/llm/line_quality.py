"""Scores documents for quality by labelling each of their lines good or bad.

A linear-chain conditional random field reads a text's lines in order.  What it sees of a line are a few shares (capitals,
symbols, repeats and the like) of the line itself and of the lines beside it.  Forward and backward passes give the chance
that each line is good, and a document's quality is their mean, weighted by the lines' length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.samples import bounded_sample
from hirelake.llm.words import mix, runs, text_slices, word_hashes

#: Labelled texts of either class to learn from, and the most lines that such a text may have.
SAMPLE, SAMPLE_LINES = 1_500, 2_000
#: Documents are called good from this score on.
GOOD_FROM = 0.7
STEPS, RATE, DECAY = 200, 0.05, 1e-3
#: Words of a run that counts as repeated if the text holds it twice.
RUN = 4

_OTHER, _LETTER, _CAPITAL, _DIGIT, _MARK, _SHOUT, _SYMBOL = range(7)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[ord("a"):ord("z") + 1] = _KINDS[0xC3:0xF5] = _LETTER
_KINDS[ord("A"):ord("Z") + 1] = _CAPITAL
_KINDS[ord("0"):ord("9") + 1] = _DIGIT
_KINDS[list(b".,;:'\"()-")] = _MARK
_KINDS[list(b"!?")] = _SHOUT
_KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = _SYMBOL
FEATURES = 11


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all lines with a word, each line's length in bytes, and the text that it belongs to.

    A text without words has one empty line.
    """
    lines, owner = [], []
    for i, text in enumerate(texts):
        full = [line for line in text.split(b"\n") if line.strip()] or [b""]
        lines += full
        owner += [i] * len(full)
    owner, sizes = np.array(owner, np.int64), np.array([len(line) for line in lines], np.int64)
    kinds = np.bincount(np.repeat(np.arange(len(lines)) * 7, sizes) + _KINDS[np.frombuffer(b"".join(lines), np.uint8)], minlength=7 * len(lines)).reshape(-1, 7)
    hashes, at = word_hashes(lines)
    n = np.diff(at)
    line = np.repeat(np.arange(len(lines)), n)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    # Runs are told apart by their text; one that reaches into the next text has no twin but by chance.
    keys = runs(hashes ^ mix(owner[line].astype(np.uint64) + np.uint64(1)), RUN)
    copied = np.zeros(len(hashes))
    if len(keys):
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        copied[:len(keys)] = times[which] > 1
    share = lambda x: np.bincount(line, x, len(lines)) / np.maximum(n, 1)
    shown = np.maximum(kinds[:, 1:].sum(axis=1), 1)
    letters = np.maximum(kinds[:, _LETTER] + kinds[:, _CAPITAL], 1)
    closed = [line.rstrip()[-1:] in (b".", b"!", b"?", b":", b'"') for line in lines]
    own = np.column_stack([
        np.log1p(n) / 4, np.minimum(sizes / np.maximum(n, 1), 40) / 10, kinds[:, _CAPITAL] / letters, kinds[:, _DIGIT] / shown, kinds[:, _MARK] / shown,
        kinds[:, _SHOUT] / shown, kinds[:, _SYMBOL] / shown, share(again), share(copied), closed, n == 0])
    return own, sizes, owner


def with_neighbours(own: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Adds the features of the line before and after in the same text, zeros where there is none, and a constant."""
    joined = (owner[1:] == owner[:-1])[:, None]
    blank = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([blank, own[:-1] * joined]), np.vstack([own[1:] * joined, blank]), np.ones((len(own), 1))])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, one for each place of the last axis."""
    return a[:, :1] * b[:1] + a[:, 1:] * b[1:]


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """For each place, the product of all matrices up to it, up to a factor; spans double in each turn."""
    out, span = steps, 1
    while span < longest:
        out = np.concatenate([out[..., :span], _product(out[..., :-span], out[..., span:])], axis=2)
        out /= out.sum(axis=(0, 1))
        span *= 2
    return out


class LineField:
    """The random field: weights of a good line's features, and of each pair of neighbouring labels (0 bad, 1 good)."""

    def __init__(self):
        self.weights, self.pairs, self.shift = np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0

    def marginals(self, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each line to be good, and of each pair of labels of a line and the one before it (zeros for first lines)."""
        good = np.clip(features @ self.weights, -30, 30)
        own, first = np.exp(np.stack([-good / 2, good / 2])), np.r_[True, owner[1:] != owner[:-1]]
        # Both rows of a first line's matrix are equal, so that a text's chances don't depend on the text before it.
        steps = np.where(first, 1, np.exp(self.pairs)[:, :, None]) * own
        longest = int(np.bincount(owner).max(initial=1))
        ahead = _products(steps, longest)[0]
        turned = _products(steps.transpose(1, 0, 2)[..., ::-1], longest)[..., ::-1].sum(axis=0)
        behind = np.hstack([turned[:, 1:], np.ones((2, 1))])
        both = ahead * behind
        pairs = np.hstack([np.ones((2, 1)), ahead[:, :-1]])[:, None] * steps * behind
        return both[1] / both.sum(axis=0), np.where(first, 0, pairs / pairs.sum(axis=(0, 1)))

    def quality(self, own: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """For each text, the log-odds of the mean chance of its lines, weighted by length."""
        good, _ = self.marginals(with_neighbours(own, owner), owner)
        weight = np.maximum(sizes, 1)
        mean = np.clip(np.bincount(owner, good * weight) / np.bincount(owner, weight), 1e-9, 1 - 1e-9)
        return np.log(mean / (1 - mean)) - self.shift


def train(own: np.ndarray, sizes: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> LineField:
    """A field for texts with labels 0 and 1, from the features of their lines.

    Lines start with their text's label.  Bad texts also have good lines: after a first round, those that the field takes for
    good are relabelled, except for the worst line of each bad text.
    """
    field = LineField()
    if not len(labels) or labels.min() == labels.max():
        field.shift = 0.0 if not len(labels) else 4.0 - 8.0 * labels.max()
        return field
    features, truth = with_neighbours(own, owner), labels[owner].astype(float)
    # Both classes weigh the same.
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))[owner]
    weight /= weight.sum()
    inner = np.r_[False, owner[1:] == owner[:-1]]
    for turn in range(2):
        if turn:
            good, _ = field.marginals(features, owner)
            worst = np.full(len(labels), np.inf)
            np.minimum.at(worst, owner, good)
            truth = np.where((labels[owner] == 0) & (good > 0.5) & (good > worst[owner]), 1.0, truth)
        seen = np.zeros((2, 2, len(truth)))
        seen[truth[np.flatnonzero(inner) - 1].astype(int), truth[inner].astype(int), np.flatnonzero(inner)] = 1
        moments = [np.zeros(field.weights.size + 4), np.zeros(field.weights.size + 4)]
        for step in range(1, STEPS + 1):
            good, pairs = field.marginals(features, owner)
            slope = np.concatenate([((truth - good) * weight) @ features - DECAY * field.weights, ((seen - pairs) @ weight).ravel() - DECAY * field.pairs.ravel()])
            moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
            move = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            field.weights, field.pairs = field.weights + move[:-4], field.pairs + move[-4:].reshape(2, 2)
    # The log-odds that separate the texts best become the score from which they are called good.
    value = field.quality(own, sizes, owner)
    order = np.argsort(value, kind="stable")
    wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1 / labels.sum(), -1 / (1 - labels).sum()))])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    best = int(best[len(best) // 2])
    border = (value[order[max(best - 1, 0)]] + value[order[min(best, len(order) - 1)]]) / 2
    field.shift = float(border - np.log(GOOD_FROM / (1 - GOOD_FROM)))
    return field


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are kept for tests."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    column = batch["text"].cast(pa.binary())
    for start, end in text_slices(batch["text"]):
        yield start, end, [t or b"" for t in column.slice(start, end - start).to_pylist()]


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in _slices(batch):
            own, sizes, owner = line_features(texts)
            at = np.searchsorted(owner, np.arange(end - start + 1))
            features = pa.ListArray.from_arrays(pa.array(at * FEATURES, pa.int32()), pa.array(own.ravel()))
            lengths = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sizes))
            rows = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["quality"], features, lengths], names=["doc_id", "quality", "features", "sizes"])


def learn(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> LineField:
    """Learns from up to about `size` labelled documents of either class; held-out ones and null labels are never read.

    Only the features of the lines leave the executors.  Texts of more than SAMPLE_LINES lines are not learned from.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = bounded_sample(usable.where("quality = 1"), "doc_id", size).union(bounded_sample(usable.where("quality = 0"), "doc_id", size))
    short = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < SAMPLE_LINES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = short.join(F.broadcast(chosen), "doc_id").mapInArrow(_sample_lines, f"doc_id {kind}, quality int, features array<double>, sizes array<long>").collect()
    # An order that depends on the rows alone, so that reruns learn the same.
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.quality, r.sizes, r.features))
    if not rows:
        return LineField()
    owner = np.repeat(np.arange(len(rows)), [len(r.sizes) for r in rows])
    return train(np.concatenate([r.features for r in rows]).reshape(-1, FEATURES), np.concatenate([r.sizes for r in rows]), owner, np.array([r.quality for r in rows]))


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 and predicted, 1 from a score of GOOD_FROM on.

    Null and blank texts are scored as one empty line.  Equal texts get equal scores.  Other columns of docs are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in _slices(batch):
                # Sums differ in their last digits with a text's place among others.
                value = np.round(_sigmoid(field.quality(*line_features(texts))), 12)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, end - start), pa.array(value)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def quality_by_lines(spark, root: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return quality_scores(docs, learn(docs, spark.read.parquet(f"{root}/labels.parquet")))
