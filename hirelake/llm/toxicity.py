"""Scores whole texts for toxicity with a bidirectional gated recurrent network.

Each word enters by an embedding of its own and by those of its character trigrams, beside how much likelier it and its
longer parts are in toxic training texts.  A text is read in overlapping windows; attention pools a window's states, and the most toxic window gives
the text's score.  The network is trained with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.samples import bounded_sample

WINDOW, STRIDE = 32, 24
#: States of each direction, sizes of the learned parts of an input, and hash buckets of words and of character trigrams.
STATES, EMBEDDED, WORD_BUCKETS, EMBEDDED_BUCKETS = 8, 6, 1 << 16, 1 << 12
#: Labelled texts of either class to learn from.
SAMPLE, ROUNDS, STEPS, BATCH = 1_000, 3, 60, 128
#: Step sizes: what stands for single words learns slowly, as it could learn the training texts by heart.
RATE, SLOW_RATE = 0.01, 0.0005
#: Texts are called toxic from this score on.
TOXIC_FROM = 0.7
MOST_KNOWN = 300_000
#: Longer runs, as in scripts without spaces, enter as several words of so many bytes, which share OVERLAP bytes with the next.
LONGEST, OVERLAP = 24, 6


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_words(text: str | None) -> list[bytes]:
    words = [w.strip(b".,;:!?\"'()") for w in (text or "").lower().encode().split()]
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i:i + LONGEST] for w in words for i in range(0, max(1, len(w) - OVERLAP), LONGEST - OVERLAP)]


def word_inputs(word: bytes) -> tuple[int, list[int], list[int]]:
    """Buckets of a word, of its character trigrams, and of its parts of six characters (shorter words: the whole)."""
    marked = b"<" + word + b">"
    return zlib.crc32(word) % WORD_BUCKETS, [zlib.crc32(marked[i:i + 3]) % EMBEDDED_BUCKETS for i in range(len(marked) - 2)] or [0], [
        zlib.crc32(marked[i:i + 6]) % WORD_BUCKETS for i in range(max(1, len(marked) - 5))]


class Network:
    """Parameters, forward and backward pass. Word 0 of a vocabulary is the blank that fills short windows."""

    def __init__(self, odds: np.ndarray, seed: int = 1):
        random, size = np.random.default_rng(seed), 2 + 2 * EMBEDDED
        normal = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.odds, self.shift = odds.astype(np.float32), 0.0
        self.p = {"word": normal(EMBEDDED_BUCKETS, EMBEDDED), "trigram": normal(EMBEDDED_BUCKETS, EMBEDDED), "attend": normal(2 * STATES), "out": normal(2 * STATES), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": normal(size, 3 * STATES), f"u{side}": normal(STATES, 3 * STATES), f"c{side}": np.zeros(3 * STATES, np.float32)}

    def embed(self, buckets: list[tuple[int, list[int], list[int]]]) -> np.ndarray:
        words = np.array([w for w, _, _ in buckets])
        parts, first = np.concatenate([b for _, _, b in buckets]), np.cumsum([0, *(len(b) for _, _, b in buckets[:-1])])
        grams, at = np.concatenate([g for _, g, _ in buckets]), np.cumsum([0, *(len(g) for _, g, _ in buckets[:-1])])
        means = np.add.reduceat(self.p["trigram"][grams], at) / np.array([len(g) for _, g, _ in buckets])[:, None]
        return np.column_stack([self.odds[0, words], np.maximum.reduceat(self.odds[1, parts], first), self.p["word"][words % EMBEDDED_BUCKETS], means]).astype(np.float32)

    def project(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of either direction."""
        return {side: np.vstack([np.zeros((1, 3 * STATES), np.float32), x @ self.p[f"w{side}"] + self.p[f"c{side}"]]) for side in "fb"}

    def forward(self, ids: np.ndarray, gates: dict[str, np.ndarray], trace: dict | None = None) -> np.ndarray:
        """Logits of windows of word numbers."""
        n, s, length = len(ids), STATES, ids.shape[1]
        states = np.empty((length, n, 2 * s), np.float32)
        for k, side in enumerate("fb"):
            h, steps = np.zeros((n, s), np.float32), []
            for t in range(length) if side == "f" else range(length - 1, -1, -1):
                x, u = gates[side][ids[:, t]], h @ self.p[f"u{side}"]
                zr = _sigmoid(x[:, :2 * s] + u[:, :2 * s])
                z, r = zr[:, :s], zr[:, s:]
                new = np.tanh(x[:, 2 * s:] + r * u[:, 2 * s:])
                if trace is not None:
                    steps.append((t, h, z, r, new, u[:, 2 * s:]))
                h = new + z * (h - new)
                states[t, :, k * s:k * s + s] = h
            if trace is not None:
                trace[side] = steps
        score = states @ self.p["attend"] - 1e4 * ((ids == 0) & (ids[:, :1] != 0)).T
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, ids: np.ndarray, buckets: list, labels: np.ndarray) -> dict[str, np.ndarray]:
        trace: dict = {}
        x, s = self.embed(buckets), STATES
        error = (_sigmoid(self.forward(ids, self.project(x), trace)) - labels)[:, None] / len(ids)
        g = {"out": (trace["pooled"] * error).sum(0), "bias": error.sum(0)}
        back = error * self.p["out"]
        dscore = trace["weight"] * np.einsum("ns,tns->tn", back, trace["states"] - trace["pooled"])
        dstates = trace["weight"][:, :, None] * back + dscore[:, :, None] * self.p["attend"]
        g["attend"] = np.einsum("tn,tns->s", dscore, trace["states"])
        dx = np.zeros_like(x)
        for k, side in enumerate("fb"):
            u, dh, dgates = self.p[f"u{side}"], 0, np.zeros((len(x) + 1, 3 * s), np.float32)
            g[f"u{side}"] = np.zeros_like(u)
            for t, h, z, r, new, un in reversed(trace[side]):
                dh = dh + dstates[t, :, k * s:k * s + s]
                dn = dh * (1 - z) * (1 - new**2)
                da = np.hstack([dh * (h - new) * z * (1 - z), dn * un * r * (1 - r), dn])
                np.add.at(dgates, ids[:, t], da)
                du = np.hstack([da[:, :2 * s], dn * r])
                g[f"u{side}"] += h.T @ du
                dh = dh * z + du @ u.T
            g[f"w{side}"], g[f"c{side}"] = x.T @ dgates[1:], dgates[1:].sum(0)
            dx += dgates[1:] @ self.p[f"w{side}"].T
        g["word"], g["trigram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["trigram"])
        np.add.at(g["word"], [w % EMBEDDED_BUCKETS for w, _, _ in buckets], dx[:, 2:2 + EMBEDDED])
        counts = np.array([len(b) for _, b, _ in buckets])
        np.add.at(g["trigram"], np.concatenate([b for _, b, _ in buckets]), np.repeat(dx[:, 2 + EMBEDDED:] / counts[:, None], counts, axis=0))
        return g


class Scorer:
    """Scores texts; remembers what each known word adds to the gates."""

    def __init__(self, network: Network):
        self.network, self.rank = network, {}
        self.gates = network.project(np.empty((0, 2 + 2 * EMBEDDED), np.float32))

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows of word numbers over all texts, and where each text's windows start."""
        if len(self.rank) > MOST_KNOWN:
            self.__init__(self.network)
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.rank]
        if new:
            self.rank |= {w: i for i, w in enumerate(new, len(self.rank) + 1)}
            more = self.network.project(self.network.embed([word_inputs(w) for w in new]))
            self.gates = {side: np.vstack([self.gates[side], more[side][1:]]) for side in "fb"}
        out, at = [], [0]
        for words in texts:
            n = max(1, -(-(len(words) - WINDOW + STRIDE) // STRIDE))
            ids = np.zeros((n - 1) * STRIDE + WINDOW, np.int32)
            ids[:len(words)] = [self.rank[w] for w in words]
            out.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STRIDE])
            at.append(at[-1] + n)
        return np.concatenate(out), np.array(at)

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        ids, at = self.windows(texts)
        scores = np.concatenate([self.network.forward(ids[i:i + 4096], self.gates) for i in range(0, len(ids), 4096)])
        return np.maximum.reduceat(scores, at[:-1]) - self.network.shift


def train(texts: list[str], labels: list[int]) -> Network:
    """A network for texts with labels 0 and 1.

    In each round the most toxic window so far stands for its text, and one other window for each text of class 0.  Half of
    every batch is toxic.
    """
    words, y = [text_words(t) for t in texts], np.array(labels, np.float32)
    inputs = {w: word_inputs(w) for own in words for w in own}
    seen = np.zeros((2, 2, WORD_BUCKETS))
    for own, label in zip(words, labels):
        seen[label, 0, list({inputs[w][0] for w in own})] += 1
        seen[label, 1, list({b for w in set(own) for b in inputs[w][2]})] += 1
    expected = seen.sum(0) * y.mean() if len(y) else seen[0]
    # Below two deviations it may be chance: a rare word would only tell which training text it comes from.
    network = Network(np.clip((seen[1] - expected) / np.sqrt(expected + 1) - 2, 0, 6) / 3)
    if not len(y) or y.min() == y.max():
        network.shift = 0.0 if len(y) and y.max() else 4.0
        return network
    random, moments, step = np.random.default_rng(2), {k: (0.0, 0.0) for k in network.p}, 0
    known, buckets = list(inputs), list(inputs.values())
    scorer = Scorer(network)
    scorer.rank = {w: i for i, w in enumerate(known, 1)}
    likely = np.concatenate([[0.0], network.embed(buckets)[:, :2].max(axis=1)])
    ids, at = scorer.windows(words)
    first = likely[ids].max(axis=1)
    held = np.arange(len(y)) % 5 == 4
    for turn in range(ROUNDS):
        gates = network.project(network.embed(buckets))
        scores = first if not turn else np.concatenate([network.forward(ids[i:i + 4096], gates) for i in range(0, len(ids), 4096)])
        top = np.array([a + scores[a:b].argmax() for a, b in zip(at, at[1:])])
        other = random.integers(at[:-1], at[1:])
        toxic, clean = top[~held & (y == 1)], np.concatenate([top[~held & (y == 0)], other[~held & (y == 0)]])
        if not len(toxic) or not len(clean):
            break
        truth = np.repeat(np.array([1, 0], np.float32), BATCH // 2)
        for _ in range(STEPS):
            rows = np.concatenate([random.choice(toxic, BATCH // 2), random.choice(clean, BATCH // 2)])
            own, local = np.unique(ids[rows], return_inverse=True)
            if own[0] != 0:
                own, local = np.concatenate([[0], own]), local + 1
            if len(own) == 1:
                continue
            grads = network.gradients(local.reshape(-1, WINDOW), [buckets[i - 1] for i in own[1:]], truth)
            step += 1
            for name, g in grads.items():
                m, v = moments[name]
                moments[name] = m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                network.p[name] -= ((SLOW_RATE if name == "word" else RATE) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    # The logit that separates held-out texts best becomes the score from which texts are called toxic.
    final = Scorer(network).logits(words)
    use = held if 0 < y[held].sum() < held.sum() else np.ones(len(y), bool)
    order = np.argsort(-final[use])
    truth, value = y[use][order], final[use][order]
    f1 = 2 * np.cumsum(truth) / (np.arange(1, len(truth) + 1) + truth.sum())
    best = int(np.flatnonzero(f1 == f1.max())[-1])
    network.shift = float((value[best] + value[min(best + 1, len(value) - 1)]) / 2 - np.log(TOXIC_FROM / (1 - TOXIC_FROM)))
    return network


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are kept for tests."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Network:
    """Trains on up to about `size` labelled documents of either class; held-out ones and null labels are never read."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = bounded_sample(usable.where("toxic = 1"), "doc_id", size).union(bounded_sample(usable.where("toxic = 0"), "doc_id", size))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.toxic, r.text or ""))
    return train([r.text for r in rows], [int(r.toxic) for r in rows])


def toxic_scores(docs: DataFrame, network: Network) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 and predicted, 1 from a score of TOXIC_FROM on.

    Null and empty texts are scored as a blank window.  Equal texts get equal scores.  Other columns of docs are ignored.
    """
    scorer: list[Scorer] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(Scorer(network))
        out = [np.empty(0)]
        for start in range(0, len(texts), 500):
            out.append(_sigmoid(scorer[0].logits([text_words(t) for t in texts.slice(start, 500).to_pylist()]).astype(float)))
        return pa.array(np.concatenate(out))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxicity_by_document(spark, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return toxic_scores(docs, learn(docs, spark.read.parquet(f"{root}/labels.parquet")))
