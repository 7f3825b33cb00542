"""Nearest vectors by inner product, with multiprobe hashing on random projections.

A stated set of queries meets all vectors in blocks.  Within a block, vectors are scaled to one length by an extra
coordinate, so that the largest inner product is the smallest distance, and hashed into tables by projections on normal
(2-stable) vectors, cut into cells.  A query visits its own cell and perturbed ones in the order of their estimated
success.  What all tables give is ranked by the exact inner product.

The nearest of evenly spread vectors in many dimensions are hardly nearer than the rest, so their tables have to give a large
part of a block for nine in ten of the nearest; clustered vectors need less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.graphs import key_groups

TABLES, PROJECTIONS, WIDTH, PROBES = 12, 10, 3.0, 12
INDEX_BLOCK, QUERY_BLOCK = 20_000, 10_000
#: Queries whose scores are held at once.
CHUNK = 256


class ProbedTables:
    """Hash tables over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        norms = np.linalg.norm(vectors, axis=1)
        scaled = vectors / norms.max()
        scaled = np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (norms / norms.max()) ** 2))])
        self.size, self.tables = len(vectors), []
        for _ in range(TABLES):
            line, shift = random.normal(size=(scaled.shape[1], PROJECTIONS)), random.uniform(0, WIDTH, PROJECTIONS)
            places = np.floor((scaled @ line + shift) / WIDTH).astype(np.int64)
            sizes = places.max(axis=0) - places.min(axis=0) + 1
            _, first, member = np.unique(np.ravel_multi_index((places - places.min(axis=0)).T, sizes), return_index=True, return_inverse=True)
            self.tables.append((line, shift, places[first], member))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query, which vectors lie in the cells that it visits in any table."""
        points = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        found = np.zeros((self.size, len(queries)), bool)
        for line, shift, cells, member in self.tables:
            at = ((points @ line + shift) / WIDTH).T.astype(np.float32)
            # A neighbour lies in a perturbed cell the likelier, the nearer the borders are that a step there crosses.
            cost = np.zeros((len(cells), len(queries)), np.float32)
            for place, own in zip(cells.T, at):
                steps = np.arange(place.min(), place.max() + 1, dtype=np.float32)[:, None]
                cost += (np.maximum(0, np.maximum(steps - own, own - steps - 1)) ** 2)[place - place.min()]
            visited = np.ones(cost.shape, bool)
            if len(cells) > PROBES:
                visited = cost <= np.partition(cost.T, PROBES - 1, axis=1)[:, PROBES - 1]
            found |= visited[member]
        return found.T


def _best(values: np.ndarray, own: np.ndarray, tables: ProbedTables, queries: np.ndarray, asking: np.ndarray, k: int):
    """Rows (query, vector, score) of the k best candidates of each query; equal scores go by the smaller id."""
    near = tables.candidates(queries)
    itself = own == asking[:, None]
    near &= ~itself
    few = near.sum(axis=1) < k
    near[few] = ~itself[few]
    scores = np.where(near, queries @ values.T, -np.inf)
    border = np.partition(scores, -k, axis=1)[:, -k] if len(own) > k else np.full(len(queries), -np.inf)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(values, axis=1).max()
    for i, query in enumerate(queries):
        close = np.flatnonzero(near[i] & (scores[i] >= border[i] - slack[i]))
        # Added up in one order for every vector, so that equal vectors get equal scores.
        exact = (values[close] * query).sum(axis=1)
        best = np.lexsort((own[close], -exact))[:k]
        yield np.full(len(best), asking[i]), own[close][best], exact[best]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id and score.

    Both inputs have vec_id and embedding; a query never finds its own vec_id.  Ties go to the smaller vec_id.  Vectors that
    are null, zero or hold null or non-finite values take no part; repeated rows count once.  Vectors of different
    lengths are an error.  If a query's cells hold fewer than k vectors of a block, the whole block is ranked.
    """
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).distinct()
    # Of equal vectors, only the first k + 1 can be among a query's nearest.
    copies = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    index, asked = clean(vectors).withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"), clean(queries)
    n_index = -(-vectors.count() // INDEX_BLOCK) or 1
    n_asked = -(-queries.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    blocks = index.select(dealt(n_index).alias("i"), every(n_asked).alias("q"), F.lit(False).alias("asks"), "vec_id", "embedding").unionByName(
        asked.select(every(n_index).alias("i"), dealt(n_asked).alias("q"), F.lit(True).alias("asks"), "vec_id", "embedding"))

    def search(batches):
        for rows in key_groups(batches, 2):
            asks, ids = rows["asks"].to_numpy(), rows["vec_id"].to_numpy()
            if len({n for c in rows["embedding"].chunks for n in np.unique(np.diff(np.asarray(c.offsets))).tolist()}) > 1:
                raise ValueError("vectors must have one length")
            values = np.concatenate([np.asarray(c.flatten()) for c in rows["embedding"].chunks]).reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            own, held = ids[~asks], values[~asks]
            tables, out = ProbedTables(held), []
            for chunk in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // CHUNK)):
                out += _best(held, own, tables, values[chunk], ids[chunk], k)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = blocks.repartition("i", "q").sortWithinPartitions("i", "q").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
