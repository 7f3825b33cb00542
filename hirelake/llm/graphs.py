"""Groups of rows that share a key, and connected components, for key groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root, new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the session's shared work folder and read again, so lost executors recompute nothing."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by their first n_keys columns; holds one key's rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(i)) for i in range(n_keys)])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if held and (start or [c[0].as_py() for c in held[-1].columns[:n_keys]] != keys[:, 0].tolist()):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, ident = (np.asarray(batch.column(i)) for i in (0, 1))
        if held:
            key, ident = np.concatenate([[held[0]], key]), np.concatenate([[held[1]], ident])
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (ident[1:] != ident[:-1])
        key, ident = key[fresh], ident[fresh]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(starts, append=len(key))
        first, several = ident[starts], sizes > 1
        if held:
            first[0], several[0] = held[2], several[0] or held[3]
        out = np.repeat(several, sizes)
        held_next = key[-1], ident[-1], first[-1], bool(several[-1])
        if held and held[3]:
            out[0] = False  # written with the batch before
        first = np.repeat(first, sizes)
        held = held_next
        if out.any():
            yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (key, first, ident)], names=["key", "first", "id"])


def shared_keys(rows: DataFrame) -> DataFrame:
    """Of rows (key long, id long), those whose key has two or more ids, each with the key's smallest id.

    A partition is read as a sorted stream that holds one row back, so a key with any number of ids needs no memory.
    """
    rows = rows.select(F.col(rows.columns[0]).alias("key"), F.col(rows.columns[1]).alias("id")).dropna()
    dealt = rows.repartition("key").sortWithinPartitions("key", "id")
    return dealt.mapInArrow(_shared, "key long, first long, id long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a long, b long) reaches, as (node, root).

    Alternates two steps that hang each node's neighbours on the smallest of them, until the links are stars.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
                 .where("a != b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
