"""Encodes texts into the pieces of a SentencePiece BPE model and decodes them, with seeded merge-dropout.

Merges wait in an agenda, best score first.  A keyed hash skips some of them, so equal words get different pieces at each
place of each document, while a seed always gives the same pieces.  Any choice of pieces decodes to the same text.

Each word is remembered as a tree.  A node holds the pieces that one choice of skips leads to and the merges made after the
last of them; skipping one of these merges leads to a child.  Nodes are added when a text first needs them, so places with
equal skips share one result.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, compress, repeat
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import mix, text_slices

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: No piece goes on over the end of one of these parts.
PART = re.compile(r" *[^ \n]+| +|\n")
#: Nodes to remember, at about 200 bytes each, and parts that are looked up at once; both only bound the memory.
MOST_KNOWN, AT_ONCE = 800_000, 200_000
#: So many parts are merged side by side, if they have no more than 2**PLACE_BITS characters; longer ones one by one.
MANY, PLACE_BITS = 8192, 5
#: A Python worker forgets its encoder after so many seconds without a task that encodes.
IDLE_SECONDS = 3.0
#: Spreads an agenda entry and a part's key over the bits that decide on a skip; and the entry of a pair that can't merge.
SPREAD, NOTHING = 0x9E3779B97F4A7C15, np.iinfo(np.int32).max


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PairTable:
    """What two pieces merge into.  Most pairs have one of 2**BITS slots for themselves; those that share one are searched for."""

    BITS, SHARED = 18, -1

    def __init__(self, merges: list[tuple[int, int, int]]):
        first, second, joined = np.array(sorted(merges), np.int64).reshape(-1, 3).T
        # The last pair equals no other and stands for those that don't merge.
        self.pairs, self.joined = np.append(first << 32 | second, -2), np.append(joined, 0).astype(np.int32)
        slots, at, counts = np.unique(self._slots(self.pairs[:-1]), return_index=True, return_counts=True)
        self.table = np.full(1 << self.BITS, len(first), np.int32)
        self.table[slots] = np.where(counts == 1, at, self.SHARED)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(SPREAD) >> np.uint64(64 - self.BITS)).view(np.int64)

    def merged(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged pieces, and for which pairs there is one; there is none where a piece is -1."""
        pairs = first.astype(np.int64) << 32 | second
        at = self.table[self._slots(pairs)]
        shared = np.flatnonzero(at == self.SHARED)
        at[shared] = np.searchsorted(self.pairs[:-1], pairs[shared])
        return self.joined[at], self.pairs[at] == pairs


class Grown:
    """An array that grows at its end."""

    def __init__(self, dtype, *values: int):
        self.held, self.size = np.array(values, dtype), len(values)

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.held):
            self.held = np.concatenate([self.held[:self.size], np.empty(size, self.held.dtype)])
        self.held[self.size:size] = values
        self.size = size

    @property
    def all(self) -> np.ndarray:
        return self.held[:self.size]


class WordTrees:
    """The trees of all known words.

    Node i has the merges from merge_ends[i] to merge_ends[i + 1], the ids from id_ends[i] to id_ends[i + 1], and the place
    in merges of the last one skipped before (-1 at a root).  children has the node that skipping each merge leads to.
    """

    def __init__(self):
        self.roots: dict[str, int] = {}
        self.words: list[str] = []
        self.merges, self.children, self.merge_ends = Grown(np.int64), Grown(np.int32), Grown(np.int64, 0)
        self.ids, self.id_ends, self.skipped = Grown(np.int32), Grown(np.int64, 0), Grown(np.int64)

    def skips(self, places: np.ndarray) -> np.ndarray:
        """The merge at each place and all that were skipped before it, as columns; -1 where there are fewer."""
        columns = []
        while (places >= 0).any():
            columns.append(np.where(places >= 0, self.merges.all[places], -1))
            places = np.where(places >= 0, self.skipped.all[self.nodes_of(places)], -1)
        return np.stack(columns, axis=1) if columns else np.empty((len(places), 0), np.int64)

    def nodes_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.merge_ends.all, places.clip(min=0), side="right") - 1


class PieceEncoder:
    """Pieces of a model file; spaces stand for the model's space mark, and the mark itself is encoded as bytes."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.ids, self.texts, self.bytes = {}, [], {}
        scores = {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.texts.append(b"")
            else:
                piece = piece.replace("▁", " ")
                if "\n" in piece[1:] or re.search("[^ ] ", piece):
                    raise ValueError("the model has pieces that go on over a space or a line end")
                self.ids[piece], scores[piece] = i, vocabulary.get_score(i)
                self.texts.append(piece.encode())
        self.ranked = sorted(scores, key=scores.get, reverse=True)
        self.ranks = {piece: rank for rank, piece in enumerate(self.ranked)}
        self.ranked_ids = np.array([self.ids[piece] for piece in self.ranked], np.int32)
        self.alphabet = {piece for piece in self.ranked if len(piece) == 1}
        self.characters = np.full(0x110000, -1)
        self.characters[[ord(c) for c in self.alphabet]] = [self.ranks[c] for c in self.alphabet]
        self.pairs = PairTable([(self.ranks[a], self.ranks[b], rank) for piece, rank in self.ranks.items() for i in range(1, len(piece))
                                if (a := piece[:i]) in self.ranks and (b := piece[i:]) in self.ranks])
        self.spelled = pa.array(self.texts, pa.large_binary())
        self.limit, self.seed, self.trees = int(dropout * 2**32), seed, WordTrees()

    def _skips(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (entries.astype(np.uint64) ^ keys) * np.uint64(SPREAD) >> np.uint64(32) < self.limit

    def _pieces(self, part: str, key: int) -> np.ndarray:
        # Pieces are linked by position; the empty piece at `end` follows the last one and all that were merged away.
        end, ranks = len(part), self.ranks
        pieces, left, right = [*part, ""], list(range(-1, end)), list(range(1, end + 2))
        # An entry is the rank of the merged piece, then the position of its first half.
        agenda = [ranks[pair] << 32 | i for i, pair in enumerate(map(str.__add__, part, part[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            at, joined = entry & 0xFFFFFFFF, self.ranked[entry >> 32]
            other = right[at]
            if pieces[at] + pieces[other] != joined:
                continue
            if self.limit and ((entry ^ key) * SPREAD >> 32 & 0xFFFFFFFF) < self.limit:
                continue
            before, after = left[at], right[other]
            pieces[at], pieces[other], right[at], right[other], left[after] = joined, "", after, end, at
            if before >= 0 and (pair := pieces[before] + joined) in ranks:
                heappush(agenda, ranks[pair] << 32 | before)
            if after < end and (pair := joined + pieces[after]) in ranks:
                heappush(agenda, ranks[pair] << 32 | at)
        out: list[int] = []
        for piece in filter(None, pieces):
            out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(out, np.int32)

    def _entries(self, first: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
        joined, known = self.pairs.merged(first, second)
        return np.where(known, joined << PLACE_BITS | at, NOTHING)

    def _grow(self, words: list[str], places: np.ndarray) -> None:
        """Adds a node for each word, with the merge at its place (-1: none) and those before it skipped.

        Makes one step of every word's agenda at a time.  Words are short and hold known characters only.
        """
        n, sizes, trees = len(words), np.fromiter(map(len, words), np.int64, len(words)), self.trees
        width, skips = int(sizes.max()), trees.skips(places)
        to_skip = (skips >= 0).sum(axis=1)
        # A word is a column, so that the best entries of all words are found row by row.  Cells are numbered through all rows.
        # The last row follows every word's last piece and comes before its first.
        cells = _ranges(np.zeros(n, np.int64), sizes) * n + np.repeat(np.arange(n), sizes)
        pieces = np.full((width + 1) * n, -1, np.int32)
        pieces[cells] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        left, right = np.arange(-n, width * n), np.arange(n, (width + 2) * n)
        left[:n] += (width + 1) * n
        agenda = np.full((width + 1) * n, NOTHING, np.int32)
        agenda[:-n] = self._entries(pieces[:-n], pieces[n:], np.repeat(np.arange(width, dtype=np.int32), n))
        merged = [(np.empty(0, np.int64),) * 2]
        while len(row := np.flatnonzero((best := agenda.reshape(-1, n).min(axis=0)) != NOTHING)):
            entry = best[row]
            joined, place = entry >> PLACE_BITS, entry & (1 << PLACE_BITS) - 1
            at = place * n + row
            whole = joined.astype(np.int64) << 32 | place
            if skips.size:
                agenda[at] = NOTHING
                skip = (skips[row] == whole[:, None]).any(axis=1)
                to_skip[row[skip]] -= 1
                row, at, joined, place, whole = (x[~skip] for x in (row, at, joined, place, whole))
                late = to_skip[row] == 0
                merged.append((row[late], whole[late]))
            else:
                merged.append((row, whole))
            other, before = right[at], left[at]
            after = right[other]
            pieces[at], pieces[other], agenda[other] = joined, -1, NOTHING
            right[at], left[after] = after, at
            agenda[before] = self._entries(pieces[before], joined, (before // n).astype(np.int32))
            agenda[at] = self._entries(joined, pieces[after], place)
        first, rows, entries = len(trees.skipped.all), *map(np.concatenate, zip(*merged))
        trees.children.held[places[places >= 0]] = first + np.flatnonzero(places >= 0)
        trees.words += words
        trees.skipped.add(places)
        trees.merge_ends.add(trees.merges.size + np.cumsum(np.bincount(rows, minlength=n)))
        trees.merges.add(entries[np.argsort(rows, kind="stable")])
        trees.children.add(np.full(len(entries), -1))
        pieces = pieces.reshape(-1, n).T
        left_over = pieces >= 0
        trees.id_ends.add(trees.ids.size + np.cumsum(left_over.sum(axis=1)))
        trees.ids.add(self.ranked_ids[pieces[left_over]])

    def _grow_all(self, words: list[str], places: np.ndarray) -> None:
        order = np.argsort([len(w) for w in words], kind="stable")
        for some in np.split(order, range(MANY, len(order), MANY)):
            if len(some):
                self._grow([words[i] for i in some.tolist()], places[some])

    def _short(self, parts: list[str]) -> list[str]:
        """Those of some parts that can be merged side by side."""
        parts = [part for part in parts if len(part) <= 1 << PLACE_BITS]
        if not parts:
            return parts
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        known = self.characters[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)] >= 0
        return list(compress(parts, np.logical_and.reduceat(known, np.cumsum(sizes) - sizes).tolist()))

    def _nodes(self, parts: list[str], keys: np.ndarray) -> np.ndarray:
        """The node that each part's skips lead to; -1 for parts that aren't remembered."""
        trees, first = self.trees, len(self.trees.words)
        nodes = np.fromiter(map(trees.roots.get, parts, repeat(-1)), np.int64, len(parts))
        unknown = np.flatnonzero(nodes < 0)
        others = [parts[i] for i in unknown.tolist()]
        new = self._short(list(dict.fromkeys(others)))
        self._grow_all(new, np.full(len(new), -1))
        trees.roots.update(zip(trees.words[first:], range(first, len(trees.words))))
        nodes[unknown] = np.fromiter(map(trees.roots.get, others, repeat(-1)), np.int64, len(others))
        rows = np.flatnonzero(nodes >= 0) if self.limit else nodes[:0]
        while len(rows):
            starts = trees.merge_ends.all[nodes[rows]]
            sizes = trees.merge_ends.all[nodes[rows] + 1] - starts
            places = _ranges(starts, sizes)
            skipped = np.flatnonzero(self._skips(trees.merges.all[places], np.repeat(keys[rows], sizes)))
            own = np.repeat(rows, sizes)[skipped]
            at = np.flatnonzero(np.diff(own, prepend=-1))
            rows, places = own[at], places[skipped[at]]
            missing = np.unique(places[trees.children.all[places] < 0])
            self._grow_all([trees.words[i] for i in trees.nodes_of(missing).tolist()], missing)
            nodes[rows] = trees.children.all[places]
        return nodes

    def _encode_parts(self, parts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one part after the other, and how many each has."""
        if len(self.trees.words) > MOST_KNOWN:
            self.trees = WordTrees()
        nodes, trees = self._nodes(parts, keys), self.trees
        known = nodes >= 0
        unknown = np.flatnonzero(~known).tolist()
        # Single characters, such as line ends, have nothing to merge and so the same ids everywhere.
        single = {part: self._pieces(part, 0) for part in {parts[i] for i in unknown} if len(part) == 1}
        others = [single[parts[i]] if parts[i] in single else self._pieces(parts[i], int(keys[i])) for i in unknown]
        starts = trees.id_ends.all[nodes[known]]
        counts = np.zeros(len(parts), np.int64)
        counts[known] = trees.id_ends.all[nodes[known] + 1] - starts
        ids = trees.ids.all[_ranges(starts, counts[known])]
        if others:
            counts[~known] = [len(own) for own in others]
            every = np.empty(counts.sum(), np.int32)
            of_known = np.repeat(known, counts)
            every[of_known], every[~of_known] = ids, np.concatenate(others)
            ids = every
        return ids, counts

    def encode_all(self, texts: list[str], keys: np.ndarray | None = None) -> list[np.ndarray]:
        """Ids of each text's pieces, with a space before it as the model expects; none for an empty text.

        Which merges are skipped depends on a text's key (int64, by default 0) and on the place in the text.
        """
        own = [PART.findall(" " + text) if text else [] for text in texts]
        parts, counts = list(chain.from_iterable(own)), np.array([len(p) for p in own], np.int64)
        ends = np.cumsum(counts)
        of_text = np.zeros(len(texts), np.uint64) if keys is None else np.asarray(keys, np.int64).view(np.uint64)
        of_text = mix(of_text ^ mix(np.full(len(texts), self.seed + 1, np.uint64)))
        place = np.arange(len(parts)) - np.repeat(ends - counts, counts)
        of_part = mix(np.repeat(of_text, counts) + place.astype(np.uint64))
        found = [self._encode_parts(parts[i:i + AT_ONCE], of_part[i:i + AT_ONCE]) for i in range(0, len(parts), AT_ONCE)]
        ids, sizes = map(np.concatenate, zip((np.empty(0, np.int32), np.zeros(1, np.int64)), *found))
        at = np.cumsum(sizes)[np.concatenate([[0], ends])]
        return [ids[start:end] for start, end in zip(at.tolist(), at[1:].tolist())]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode_all(self, tokens: list[np.ndarray]) -> list[str]:
        """The texts that the ids of each text stand for."""
        spelled = self.spelled.take(pa.array(np.concatenate([np.empty(0, np.int32), *tokens])))
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, tokens)])].tolist()
        data = memoryview(data)
        return [str(data[start:end], "utf-8")[1:] for start, end in zip(ends, ends[1:])]

    def decode(self, ids: list[int]) -> str:
        return self.decode_all([np.array(ids, np.int32)])[0]


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content, by default of the model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _kept_encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    return PieceEncoder(model, dropout, seed)


def _forget_encoder() -> None:
    _kept_encoder.cache_clear()
    # The C library keeps freed memory for the process unless it is told to give it back; not every one can.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


_forgetting: list[Timer] = []


@contextmanager
def worker_encoder(model: bytes, dropout: float, seed: int, idle: float = IDLE_SECONDS) -> Iterator[PieceEncoder]:
    """The encoder that all tasks of a Python worker share, with the words that it has learned.

    Spark hands the worker on to other stages, so the encoder and its memory go when no task has used it for `idle` seconds.
    """
    while _forgetting:
        _forgetting.pop().cancel()
    try:
        yield _kept_encoder(model, dropout, seed)
    finally:
        _forgetting.append(Timer(idle, _forget_encoder))
        _forgetting[-1].daemon = True
        _forgetting[-1].start()


def encoded(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: doc_id, n_tokens, lossless (whether the pieces decode to the text) and tokens.

    Null and empty texts have no tokens.  Equal texts get other tokens where they differ in a column of `by`.  Other columns
    of docs are ignored.
    """
    def encode(batches):
        with worker_encoder(model, dropout, seed) as encoder:
            for batch in batches:
                for start, end in text_slices(batch.column("text")):
                    rows = batch.slice(start, end - start)
                    texts = rows.column("text").fill_null("").to_pylist()
                    tokens = encoder.encode_all(texts, rows.column("key").to_numpy())
                    same = [decoded == text for decoded, text in zip(encoder.decode_all(tokens), texts)]
                    at = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(same),
                                                      pa.ListArray.from_arrays(at, np.concatenate(tokens))], names=["doc_id", "n_tokens", "lossless", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(*by).alias("key")).mapInArrow(
        encode, "doc_id long, n_tokens long, lossless boolean, tokens array<int>")


def encoded_documents(spark, root: str) -> DataFrame:
    """The pieces of every document, with merge-dropout."""
    return encoded(spark.read.parquet(f"{root}/documents.parquet"), model_bytes())
