"""Filter overlaps against a plain count, whitening against exact sums, and line quality against all labellings."""

from fractions import Fraction
from itertools import permutations, product
import re

import numpy as np
import pytest

from hirelake.llm import filter_audit, line_quality, whitening


def _plain_steps(docs, labels):
    """The audit by its definition, one document at a time."""
    good, toxic = ({d for d, *marks in labels if marks[i] == 1 and d is not None} for i in (0, 1))
    rows = []
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": any(d is not None and doc is not None and d < doc and (t or "") == text for d, t, _ in docs)}.items() if fails}
        rows.append((lang or "", failed, doc in good, doc in toxic))
    out = {}
    for part in {r[0] for r in rows}:
        own, taken = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for i, name in enumerate(order):
                fails = [r for r in own if name in r[1]]
                removed = [r for r in fails if not r[1] & set(order[:i])]
                taken[name] += len(removed)
                out[part, "".join(order), i + 1] = [
                    sum(not r[1] & set(order[:i + 1]) for r in own), len(removed), len(fails) - len(removed), sum(r[1] == {name} for r in own),
                    sum(r[2] for r in removed), sum(r[3] for r in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(taken[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def _steps(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    said = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_steps(filter_audit.failed_filters(frame, said)).collect()}


def test_filter_steps_equal_a_plain_count(spark):
    random = np.random.default_rng(3)
    texts = [None, "", " \t\n", "word " * 120, " ".join(map(str, range(130))), "ÄÖ É # " * 30, "A" * 70 + " " + "A" * 71, " ".join(f"W{i}" for i in range(150)),
             " ".join(f"{'long' * 20}{i % 90}" for i in range(110)), "a b c", " ".join(f"x{i}" for i in range(100)) + " |"]
    docs = [(i, texts[int(random.integers(len(texts)))], [None, "", "en", "de"][i % 4]) for i in range(160)]
    docs += [docs[5], docs[7], (None, "word " * 120, "en"), (None, None, None)]
    labels = [(i, [0, 1, None][i % 3], [1, 0][i % 2]) for i in range(0, 160, 2)] + [(4, 0, 0), (None, 1, 1), (900, 1, 1)]
    assert _steps(spark, docs, labels) == _plain_steps(docs, labels)
    assert _steps(spark, [], labels) == {}


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "mix", lambda h: np.zeros_like(h))
    texts = [b"a b a c", b"", b"abcdefghi abcdefghj abcdefghi", b"a a"]
    counts = filter_audit.text_counts(texts)
    assert counts["different"].tolist() == [3, 0, 2, 1] and counts["words"].tolist() == [4, 0, 3, 2]


def test_whitened_values(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 5000).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, vectors[8].tolist())]
    odd = [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6)]
    found = whitening.whitened(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 4).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == 4 * n and {r.n for r in found} == {n} and {r.component for r in found} == {1, 2, 3, 4}
    deviation = {r.vec_id: int(r.deviation) for r in found}
    assert all(deviation[i] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for (i, _), v in zip(rows, x))
    centred = np.array([[float(Fraction(int(a)) - Fraction(int(s), n)) for a, s in zip(v, sums)] for v in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        own = {r.vec_id: r for r in found if r.component == k + 1}
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([own[i].whitened for i, _ in rows])
        assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-8)
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9) and own[0].identity_error < 1e-9


def test_whitening_without_variance_and_with_unequal_lengths(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    assert whitening.whitened(frame([])).count() == 0
    assert whitening.whitened(frame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")])).count() == 0
    line = whitening.whitened(frame([(i, [float(i), 2.0 * i, 0.0], "x") for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
    with pytest.raises(Exception, match="one length"):
        whitening.whitened(frame([(1, [1.0, 2.0], "x"), (2, [1.0], "x")]))


@pytest.mark.parametrize("values", [[5, 3, 3, 3, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0], [1e6, 1, 1e-3, 0, 0]])
def test_components_of_close_and_equal_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))
    matrix = turn @ np.diag(values).astype(float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_components(matrix, 5)
    full = [v for v in values if v]
    assert np.allclose(found, full, rtol=1e-9, atol=1e-12 * values[0])
    assert np.allclose(axes @ axes.T, np.eye(len(full)), atol=1e-12) and np.allclose(axes @ matrix, found[:, None] * axes, atol=1e-12 * values[0])
    assert whitening.negative_eigenvalues(matrix - 0.75 * np.eye(5)) == sum(v < 0.75 for v in values)


def test_line_chances_equal_the_sum_over_all_labellings():
    random = np.random.default_rng(4)
    owner = np.array([0] * 5 + [1] + [2] * 3)
    field = line_quality.LineField()
    features = random.normal(size=(len(owner), field.weights.size))
    field.weights, field.pairs = random.normal(size=field.weights.size), random.normal(size=(2, 2))
    good, pairs = field.marginals(features, owner)
    for text in range(3):
        own = np.flatnonzero(owner == text)
        score = features[own] @ field.weights
        chances = {y: np.exp(sum(score * y) + sum(field.pairs[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=len(own))}
        total = sum(chances.values())
        for i, line in enumerate(own):
            assert good[line] == pytest.approx(sum(c for y, c in chances.items() if y[i]) / total)
            if i:
                assert pairs[1, 0, line] == pytest.approx(sum(c for y, c in chances.items() if y[i - 1:i + 1] == (1, 0)) / total)


def test_line_quality_on_held_out_texts(spark):
    # Made-up texts: plain sentences, and the same with shouted or repeated lines, some of them long.
    random = np.random.default_rng(6)
    word = lambda: "".join(random.choice(list("aeinorst"), random.integers(2, 8)))
    line = lambda: " ".join(word() for _ in range(int(random.integers(5, 30)))).capitalize() + "."
    rows, labels = [], []
    for i in range(600):
        lines = [line() for _ in range(int(random.integers(1, 12)))]
        if i % 3 == 0:
            lines = [x.upper().replace(" ", "!! ") if i % 2 else " ".join([word()] * 40) if k else x for k, x in enumerate(lines + lines)]
        rows.append((i, "\n".join(lines), i))
        labels.append((i, int(i % 3 != 0), None))
    rows += [(None, "A plain line.", 1), (1000, None, 1), (1001, "", 1), (1002, "\n \n", 1), (1003, "a plain word here. " * 50_000, 1), (3, rows[3][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    said = spark.createDataFrame(labels + [(5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    field = line_quality.learn(docs, said)
    found = line_quality.quality_scores(docs, field).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    tested = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(tested) > 100 and np.mean([r.predicted == (r.doc_id % 3 != 0) for r in tested]) > 0.97
    assert len({r.score for r in found if r.doc_id == 3}) == 1 and len({r.score for r in found if r.doc_id in (1000, 1001, 1002)}) == 1
    empty = docs.limit(0)
    assert line_quality.quality_scores(empty, line_quality.learn(empty, said)).count() == 0
