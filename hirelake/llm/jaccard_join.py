"""Joins documents whose sets of word shingles are alike, and groups those that links connect.

Two documents link when the Jaccard similarity of their sets reaches a threshold.  Documents with equal sets count as
one node.  Each node gets keys: hashes of a few neighbours in the order of its shingles' hashes.  Nodes alike enough
share keys, while a passage or line that many documents repeat seldom makes one, since other shingles fall between.
Nodes that share a key meet in the group of the smallest of them.  There a T-occurrence search finds the links: it
merges the short inverted lists of a document's shingles and probes the long ones by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.graphs import components, key_groups, shared_keys, stored
from hirelake.llm.words import runs, text_slices, word_hashes

SHINGLE = 5
PERCENT = 80
#: Keys come from the smallest shingle hashes of a set.  With up to KEY_HASHES of them every two sets that are 80 % alike
#: share a key; with more, all but about one pair in a billion of those exactly at the threshold do.
KEY_HASHES, KEY_RUN = 96, 4
#: Sets of up to SMALL shingles also get keys of two neighbours, as runs of four may all be broken there.
SMALL = 24
#: Shingles that one task holds of a group; larger groups are split.
BLOCK_SHINGLES = 2_000_000
#: Bits of the bitmap that keeps most texts without a partner out of the shuffle: 16 MB, whatever the number of documents.
BITMAP_BITS = 1 << 27


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, A-Z in lower case."""
    for start, end in text_slices(texts):
        raw = texts.slice(start, end - start).cast(pa.binary()).fill_null(b"").to_pylist()
        hashes, at = word_hashes(raw, lower=True)
        for i in range(len(raw)):
            own = hashes[at[i]:at[i + 1]]
            yield np.unique(runs(own, min(size, len(own)))) if len(own) else own


def set_node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_keys(shingles: np.ndarray) -> np.ndarray:
    least = shingles[:KEY_HASHES]
    keys = runs(least, KEY_RUN)
    return np.concatenate([keys, ~runs(least, 2)]) if len(shingles) <= SMALL else keys


def sketches(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, node (what equal sets share; null without words) and keys of each document."""
    def sketch(batches):
        for batch in batches:
            counts, nodes, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                nodes.append(set_node(shingles) if len(shingles) else None)
                keys.append(set_keys(shingles).view(np.int64))
            at = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.ListArray.from_arrays(at, flat)], names=["doc_id", "n_shingles", "node", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, keys array<long>")


class InvertedLists:
    """Which members of a block have each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owner, tokens = owner[order], tokens[order]
        self.starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        self.tokens, self.ends = tokens[self.starts], np.append(self.starts[1:], len(tokens))

    def alike(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity to the set is percent or more, by T-occurrence with skipped long lists."""
        needed = -(-percent * len(shingles) // 100)
        at = np.searchsorted(self.tokens, shingles).clip(max=len(self.tokens) - 1)
        at = at[self.tokens[at] == shingles]
        if len(at) < needed:
            return at[:0]
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        n_long = int(needed / (1 + 0.1 * np.log2(1 + self.ends[at[-1]] - self.starts[at[-1]])))
        n_long = min(n_long, needed - 1)
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        found, common = np.unique(np.concatenate([self.owner[self.starts[i]:self.ends[i]] for i in short]), return_counts=True)
        for left, i in enumerate(long):
            enough = common + n_long - left >= needed
            found, common = found[enough], common[enough]
            if not len(found):
                break
            members = self.owner[self.starts[i]:self.ends[i]]
            place = np.searchsorted(members, found).clip(max=len(members) - 1)
            common = common + (members[place] == found)
        return found[100 * common >= percent * (self.sizes[found] + len(shingles) - common)]


def block_links(nodes: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all alike members of a block, and which members are connected to the largest group.

    The first member that asks goes first.  What it finds need not ask for others that ask: a link that is still missing
    has an end outside, which asks itself.  Members that don't ask are only found, and count as connected already; every
    member that asks looks for them until its group holds one.
    """
    asking, silent = np.flatnonzero(asks), np.flatnonzero(~asks)
    links: list[tuple[int, int]] = []
    if not len(asking):
        return links, np.zeros(len(nodes), bool)
    group, lead = np.arange(len(nodes)), asking[0]
    group[silent] = silent[:1]
    among_asking = InvertedLists([sets[i] for i in asking])
    among_silent = InvertedLists([sets[i] for i in silent]) if len(silent) else None
    for i in asking:
        found = [asking[among_asking.alike(sets[i], percent)]] if i == lead or group[i] != group[lead] else []
        if among_silent and group[i] != group[silent[0]]:
            found.append(silent[among_silent.alike(sets[i], percent)])
        if not found:
            continue
        found = np.concatenate(found)
        met, at = np.unique(group[found], return_index=True)
        links += [(int(nodes[i]), int(nodes[j])) for j in found[at] if group[j] != group[i]]
        group[np.isin(group, met)] = group[i]
    return links, group == group[lead]


def _search(members: DataFrame, percent: int) -> DataFrame:
    """members: first, block, id, asks, shingles. Links as (a, b); a member apart from its group's first as (a, null, first)."""
    def search(batches):
        for rows in key_groups(batches, 2):
            first, ids = rows["first"][0].as_py(), rows["id"].to_numpy()
            ids, at = np.unique(ids, return_index=True)
            at = at[np.argsort(ids != first, kind="stable")]
            ids, asks = rows["id"].to_numpy()[at], rows["asks"].to_numpy()[at]
            shingles = rows["shingles"].to_pylist()
            links, near = block_links(ids, [np.frombuffer(shingles[i], np.uint64) for i in at], asks, percent)
            apart = ids[~near].tolist()
            yield pa.RecordBatch.from_pydict({
                "a": [a for a, _ in links] + apart, "b": [b for _, b in links] + [None] * len(apart), "first": [first] * (len(links) + len(apart)),
            }, schema=pa.schema({"a": pa.int64(), "b": pa.int64(), "first": pa.int64()}))

    members = members.select("first", "block", "id", "asks", "shingles").repartition("first", "block")
    return members.sortWithinPartitions("first", "block").mapInArrow(search, "a long, b long, first long")


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is in ids, and a few others: those whose hash meets the same bit of a bitmap of fixed size."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    placed = ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    # Dealt by bucket first, so that each piece of the bitmap is built in one place.
    bitmap = placed.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), 1)
    met = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_bucket")).where(met).select(*rows.columns)


def similar_links(docs: DataFrame, sketched: DataFrame, size: int = SHINGLE, percent: int = PERCENT,
                  block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) between nodes that connect whatever the similarity join connects."""
    # A group's first member has to have a text to compare, so rows without a doc_id, whose texts aren't read, can't be it.
    named = sketched.where("node is not null and doc_id is not null")
    meets = shared_keys(named.select(F.explode("keys"), "node")).select("first", "id").distinct()
    one = named.groupBy(F.col("node").alias("id")).agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    meets = stored(meets.join(one, "id"), "shingle-groups")
    blocks = meets.groupBy("first").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))

    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays([pa.array([set_node(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary()),
                                              batch.column("places")], names=["node", "shingles", "places"])

    def with_sets(placed: DataFrame) -> DataFrame:
        # A text takes along all places that its set goes to, so that sets, which are larger than texts, are only moved there.
        places = placed.groupBy("doc_id").agg(F.collect_list(F.struct("id", "first", "block", "asks")).alias("places"))
        texts = likely_among(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), meets).join(
            places.hint("shuffle_hash"), "doc_id").select("text", "places")
        made = texts.mapInArrow(sets, "node long, shingles binary, places array<struct<id: long, first: long, block: long, asks: boolean>>")
        # Rows with one doc_id may hold different texts.
        return made.select("shingles", F.explode(F.filter("places", lambda place: place["id"] == F.col("node"))).alias("place")).select("place.*", "shingles")

    members = meets.join(blocks, "first")
    home = F.pmod(F.xxhash64("id"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    placed = members.withColumn("asks", F.lit(True)).withColumn("block", F.explode(
        F.when(F.col("id") == F.col("first"), every).otherwise(F.array(home))))
    found = stored(_search(with_sets(placed), percent), "shingle-links")
    # In a split group, whatever isn't connected to the group's first member asks in all blocks.
    split = members.where("blocks > 1")
    apart = found.where("b is null").select(F.col("a").alias("id"), "first").distinct().join(
        blocks.where("blocks > 1").select("first"), "first")
    if not apart.isEmpty():
        asking = split.join(apart, ["first", "id"]).withColumn("asks", F.lit(True)).withColumn("block", F.explode(every))
        asked = split.join(apart, ["first", "id"], "left_anti").withColumn("asks", F.lit(False)).withColumn("block", home)
        found = found.unionByName(_search(with_sets(asking.unionByName(asked)), percent))
    return found.where("b is not null").select("a", "b")


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Null texts and texts without words have no shingles and link with nothing.  A row without a doc_id only joins the
    component of a document with the same shingles.  Repeated rows give repeated results; other columns are ignored.
    """
    sketched = stored(sketches(docs, size), "shingle-sketches")
    roots = components(similar_links(docs, sketched, size, percent, block_shingles))
    rows = sketched.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    names = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return rows.join(names, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Which documents say nearly the same: groups by five-word shingles, 80 % alike."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
