"""Finds e-mail addresses, network addresses, payment cards and phone numbers in whole texts.

Generators propose spans of four kinds, strict ones and looser ones that overlap.  What a strict format and its check
accept is always reported.  Boosted trees judge the looser candidates by their format, by the words before them and by the
check of their kind on their usual spelling.  They learn from a bounded sample, where such evidence tells the examples from
the rest.  A candidate counts only above the score from which nearly all held-out loose ones of its kind have the evidence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.samples import bounded_sample
from hirelake.llm.secret_scan import spans_text

KINDS = ["email", "ip", "card", "phone"]
#: Where a group is optional, only matches with it count: a run of letters or digits that leads nowhere is read once and left
#: behind whole, instead of once from each of its characters.
STRICT = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+", r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?+",
    r"[0-9](?:[\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]
#: Looser forms: spelled-out address signs, ports and ranges, dotted or slashed card numbers, phone numbers without a plus.
LOOSE = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]++( ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]++)++)?+",
    r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?::[0-9]+)?", r"[0-9]{4}(?:[./_][0-9]{4}){2,3}[0-9]{0,3}", r"\(?[0-9]{2,5}\)?(?:[ /.-][0-9]{2,5}){2,4}")]
CONTEXT = [re.compile(p, re.I) for p in (r"mail|contact|write", r"host|server|addr|\bip\b", r"card|visa|pay", r"phone|\btel|\bcall\b|\bmobile|\bcell\b|\bfax")]
AT, DOT = (re.compile(rf" ?[\[(]{word}[\])] ?", re.I) for word in ("at", "dot"))
DATE = re.compile(r"\(?(?:(?:19|20)[0-9]{2}[ /.-][0-9]{2}[ /.-][0-9]{2}|[0-9]{2}[ /.-][0-9]{2}[ /.-](?:19|20)[0-9]{2})(?![0-9])")
SAMPLE_DOCUMENTS = 20_000
#: Share of held-out candidates above the threshold that a strict check must confirm.
PRECISION = 0.98
TREES, DEPTH, RATE = 30, 3, 0.3


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def confirmed(kind: int, span: str) -> bool:
    """Whether a span of a strict format also passes the check of its kind."""
    digits = re.sub("[^0-9]", "", span)
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def matches(pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    return (m for m in pattern.finditer(text) if m.lastindex or not pattern.groups)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each confirmed match, leftmost and without overlap within a kind."""
    kinds = [0] * ("@" in text) + [1, 2] + [3] * ("+" in text)
    return [(k, m.start(), m.end()) for k in kinds for m in matches(STRICT[k], text) if confirmed(k, m[0])]


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    kinds = [0] * ("(" in text or "[" in text) + [1, 2, 3]
    return [(k, m.start(), m.end()) for k in kinds for m in matches(LOOSE[k], text)]


def apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the taken ones."""
    taken = sorted(taken, key=lambda s: s[1])
    starts, reach = [s[1] for s in taken], list(accumulate((s[2] for s in taken), max))
    return [s for s in spans if not (before := bisect_left(starts, s[2])) or reach[before - 1] <= s[1]]


def holds(kind: int, span: str) -> bool:
    """Whether a candidate of any form passes the check of its kind once it is spelled as usual."""
    if kind == 0:
        span = DOT.sub(".", AT.sub("@", span))
        found = STRICT[0].fullmatch(span)
        return bool(found and found[1]) and span.rsplit(".", 1)[1].isalpha()
    if kind == 1:
        span = span.replace(" ", "").split(":")[0]
    return confirmed(kind, span) and not (kind == 3 and DATE.match(span))


def evident(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a candidate holds; a phone number without a plus also needs a word for phones before it."""
    return holds(kind, text[start:end]) and (kind != 3 or text[start] == "+" or bool(CONTEXT[3].search(text[max(0, start - 40):start])))


def failed_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the strict formats that fail their check; of the numbers, only those as long as a card's."""
    return [(k, m.start(), m.end()) for k in (1, 2, 3) for m in matches(STRICT[k], text)
            if not confirmed(k, m[0]) and (k != 2 or 13 <= sum(c.isdigit() for c in m[0]) <= 19)]


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Format and context of a candidate, and whether it holds."""
    span, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall("[0-9]+", span)
    around = [text[start - 1:start].isalnum(), text[end:end + 1].isalnum()]
    return [kind, len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            span.count("."), span.count(" "), span.count("-"), sum(c.isalpha() for c in span), *map(int, around),
            *(int(bool(words.search(before))) for words in CONTEXT), int(groups[0][0] == "0") if groups else 0,
            int(span[0] == "+"), int(holds(kind, span))]


class BoostedTrees(NamedTuple):
    """Trees as rows of (feature, border, value) in heap order; a feature of -1 ends a branch."""

    trees: list[list[tuple[int, float, float]]]
    threshold: float
    #: The threshold for loose candidates of each kind.
    of_kind: tuple[float, ...] = ()

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), int)
            feature, border, value = (np.array(c) for c in zip(*tree))
            for _ in range(DEPTH):
                inner = feature[node] >= 0
                right = rows[np.arange(len(rows)), np.maximum(feature[node], 0)] > border[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Gradient boosting for the log loss; every fifth row is held out to set the threshold."""
    held = np.arange(len(rows)) % 5 == 4
    x, y, model = rows[~held], labels[~held].astype(float), BoostedTrees([], 1.0)
    if not len(x) or y.min() == y.max():
        return BoostedTrees([], 1.1)
    total = np.zeros(len(x))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p) + 1e-9
        tree, members = [], {0: np.ones(len(x), bool)}
        for node in range(2 ** (DEPTH + 1) - 1):
            own = members.get(node)
            if own is None or not own.any():
                tree.append((-1, 0.0, 0.0))
                continue
            g, w, best = gradient[own], weight[own], (1e-6, -1, 0.0)
            value = RATE * g.sum() / (w.sum() + 1)
            if node < 2**DEPTH - 1:
                for f in range(x.shape[1]):
                    order = np.argsort(x[own, f], kind="stable")
                    column, gs, ws = x[own, f][order], np.cumsum(g[order]), np.cumsum(w[order])
                    cut = np.flatnonzero(column[1:] != column[:-1])
                    if len(cut):
                        gain = gs[cut] ** 2 / (ws[cut] + 1) + (gs[-1] - gs[cut]) ** 2 / (ws[-1] - ws[cut] + 1) - gs[-1] ** 2 / (ws[-1] + 1)
                        best = max(best, (float(gain.max()), f, float(column[cut[gain.argmax()]])))
            tree.append((best[1], best[2], value))
            if best[1] >= 0:
                right = x[:, best[1]] > best[2]
                members[2 * node + 1], members[2 * node + 2] = own & ~right, own & right
        model.trees.append(tree)
        total = np.log((s := model.score(x).clip(1e-9, 1 - 1e-9)) / (1 - s))
    scores, truth = model.score(rows[held]), labels[held]
    order = np.argsort(-scores)
    precise = np.cumsum(truth[order]) / np.arange(1, len(order) + 1) >= PRECISION
    precise &= np.diff(scores[order], append=-1) != 0  # equal scores pass together
    return model._replace(threshold=float(scores[order][np.flatnonzero(precise).max()]) if precise.any() else 1.1)


def loose_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """Halfway between the scores that keep the precision and the next lower one; 0.5 or more if no example was held out."""
    if not truth.any():
        return max(0.5, float(np.nextafter(scores.max(initial=0), 2)))
    order = np.argsort(-scores)
    scores, truth = scores[order], truth[order]
    precise = (np.cumsum(truth) / np.arange(1, len(truth) + 1) >= PRECISION) & (np.diff(scores, append=-1) != 0)
    if not precise.any():
        return 1.1
    last = int(np.flatnonzero(precise).max())
    return float(scores[last] + (scores[last + 1] if last + 1 < len(scores) else 0)) / 2


def learn(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> BoostedTrees:
    """Trees from the candidates of a sample of documents; only the candidates' features reach the driver."""
    def examples(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").fill_null("").to_pylist():
                strict = strict_spans(text)
                found += [[*features(text, *s), 0, 1] for s in strict]
                found += [[*features(text, *s), 0, 0] for s in failed_spans(text)]
                found += [[*features(text, *s), 1, int(evident(text, *s))] for s in apart(loose_spans(text), strict)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["row"])

    sample = bounded_sample(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", documents)
    rows = [r.row for r in sample.select("text").mapInArrow(examples, "row array<int>").limit(4 * documents).collect()]
    if not rows:
        return BoostedTrees([], 1.1)
    data = np.array(sorted(rows), float)
    data = data[np.random.default_rng(3).permutation(len(data))]
    x, loose, y = data[:, :-2], data[:, -2] == 1, data[:, -1]
    model = fit_trees(x, y)
    held = loose & (np.arange(len(x)) % 5 == 4)
    scores = model.score(x)
    return model._replace(of_kind=tuple(loose_threshold(scores[own], y[own]) for own in (held & (x[:, 0] == k) for k in range(len(KINDS)))))


def personal_spans(text: Column, model: BoostedTrees) -> Column:
    """Personal data in a text as array<struct<kind, start, end, strict>>, by kind, then start; null texts have none.

    Where a model found nothing to learn from, the evidence decides on loose candidates.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.fill_null("").to_pylist():
            strict = strict_spans(value)
            found, more = [(*s, True) for s in strict], apart(loose_spans(value), strict)
            if more:
                good = [evident(value, *s) for s in more]
                if model.trees:
                    good = model.score(np.array([features(value, *s) for s in more], float)) >= np.array([model.of_kind[k] for k, _, _ in more])
                found += [(*s, False) for s, g in zip(more, good) if g]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "strict": strict} for k, a, b, strict in sorted(found)])
        return pa.array(out, pa.list_(kind))

    return spans(text.cast("string"))


def personal_data_by_document(spark, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the strictly checked spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), learn(docs)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text(strict), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))
