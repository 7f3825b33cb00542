"""Whitens embeddings: turns them onto the leading components of their covariance and scales each to variance 1.

Entries become whole numbers first, so that sums over any number of rows are exact.  The eigenvalues are found by spectrum
slicing: the signs in an LDLᵀ factorisation of the shifted covariance tell how many eigenvalues lie above the shift.  Such
counts isolate each eigenvalue, Rayleigh quotient iteration then converges to it, and the counts vouch for its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Larger entries would not stay exact.
LARGEST = 2.0**40
_EPS = float(np.finfo(float).eps)


def negative_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are below 0, by LDLᵀ with pivots of one or two rows."""
    a, found = np.array(matrix, float), 0
    while len(a):
        size, diagonal = len(a), np.abs(a.diagonal())
        beside = np.abs(a)
        np.fill_diagonal(beside, 0)
        i, (p, q) = int(diagonal.argmax()), divmod(int(beside.argmax()), size)
        single = diagonal[i] >= (1 + 17**0.5) / 8 * beside[p, q]
        if single and not diagonal[i]:
            break
        rows = [i] if single else [p, q]
        # A pivot of two rows is only taken where its determinant is negative: one eigenvalue on either side of 0.
        found += bool(a[i, i] < 0) if single else 1
        rest = np.ones(size, bool)
        rest[rows] = False
        border = a[rest][:, rows]
        a = a[rest][:, rest] - border @ np.linalg.solve(a[np.ix_(rows, rows)], border.T)
    return found


def _quotient_iteration(matrix: np.ndarray, shift: float, known: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift and its unit vector, at right angles to the known ones (rows)."""
    vector = np.random.default_rng(len(known)).normal(size=len(matrix))
    value, least = shift, np.inf
    for turn in range(30):
        system = matrix - value * np.eye(len(matrix))
        try:
            step = np.linalg.solve(system, vector)
        except np.linalg.LinAlgError:
            step = np.linalg.solve(system + 4 * _EPS * scale * np.eye(len(matrix)), vector)
        step /= np.linalg.norm(step)
        for _ in range(2):
            step -= known.T @ (known @ step)
            step /= np.linalg.norm(step)
        vector = step
        if turn < 2:
            continue  # the first steps keep the shift, so that the vector belongs to what lies near it
        value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error <= 2 * _EPS * scale or error >= least and error <= 1e3 * _EPS * scale:
            break
        least = min(least, error)
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows; fewer than `most` if the rank is lower."""
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((0, size))
    above: dict[float, int] = {}

    def count(shift: float) -> int:
        if shift not in above:
            above[shift] = size - negative_eigenvalues(matrix - shift * np.eye(size))
        return above[shift]

    floor, slack = size * _EPS * scale, 8 * size * _EPS * scale
    above[1.001 * scale] = 0
    values, vectors = [], np.empty((0, size))
    for k in range(min(most, count(floor))):
        low = max(s for s, n in above.items() if n > k)
        high = min(s for s, n in above.items() if n <= k)
        while True:
            narrow = high - low <= slack
            if narrow or (count(low) == k + 1 and count(high) == k):
                value, vector = _quotient_iteration(matrix, (low + high) / 2, vectors, scale)
                # Outside of the interval it is a neighbour's value; equal ones, which no shift parts, all lie within the slack.
                if narrow or low <= value <= high:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) > k else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A batch of vectors as rows of whole numbers."""
    lengths = np.diff(np.asarray(column.offsets))
    if len(set(lengths.tolist())) > 1:
        raise ValueError(f"vectors must have one length, not {sorted(set(lengths.tolist()))}")
    entries = np.asarray(column.flatten()).astype(float)
    if len(entries) and np.abs(entries).max() > LARGEST:
        raise ValueError(f"entries must be within {LARGEST:g} of 0")
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(column), -1) + SHIFT


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sums, place by place, of what a function gives for each batch; as many numbers as it gives, whatever the rows."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of_batch(whole_numbers(batch["embedding"]))
                if total is not None and len(total) != len(own):
                    raise ValueError("vectors must have one length")
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), len(total))), pa.array(np.arange(len(total))), pa.array(total)], names=["size", "place", "value"])

    parts = vectors.select("embedding").mapInArrow(totals, f"size long, place long, value {kind}")
    rows = parts.groupBy("size", "place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    if len({r.size for r in rows}) > 1:
        raise ValueError("vectors must have one length")
    return np.array([r.value for r in rows], np.int64 if kind == "long" else float)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """For each vector and component: vec_id, component (from 1), n (vectors), deviation, whitened, explained and identity_error.

    deviation, a decimal, is the squared distance from the mean times n², exact.  explained is the component's share of all
    variance, identity_error the largest entry in which the covariance of the whitened values departs from the identity.

    Vectors that are null or empty or hold null or non-finite entries take no part.  Each row counts, repeated ones too, and a
    null vec_id stays null.  Without variance (equal vectors, a single one, or none) there are no components and no rows; a
    lower rank gives fewer components.  Vectors of different lengths and entries over LARGEST are errors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sums = _summed(usable, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(sums[-1]), sums[:-1]
    # Whole numbers next to the mean: what is left is small, and its products add up exactly.
    middle = np.array([round(int(s) / n) for s in sums])
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], float)

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(float)
        return (near.T @ near).ravel()

    covariance = (_summed(usable, products, "double").reshape(len(sums), -1) - np.outer(rest, rest / n)) / n
    values, axes = leading_components(covariance, components)
    scaled = axes.T / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance)
    rest_whole, numbers = rest.astype(np.int64), np.arange(1, len(values) + 1, dtype=np.int32)
    rest_squares = sum(int(r) ** 2 for r in rest_whole)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = whole_numbers(batch["embedding"]) - middle
            squares, along = (near**2).sum(axis=1).tolist(), (near @ rest_whole).tolist()
            deviation = pa.array([Decimal(n * n * s - 2 * n * a + rest_squares) for s, a in zip(squares, along)], pa.decimal128(38, 0))
            row, size = pa.array(np.repeat(np.arange(len(near)), len(values))), len(near) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(row), pa.array(np.tile(numbers, len(near))), pa.array(np.full(size, n)), deviation.take(row),
                 pa.array(((near - rest / n) @ scaled).ravel()), pa.array(np.tile(explained, len(near))), pa.array(np.full(size, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(turned, schema)


def whitened_embeddings(spark, root: str) -> DataFrame:
    """All embeddings on the 32 leading components of their covariance."""
    out = whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
    return out.withColumn("deviation", F.col("deviation").cast("long"))
