"""Words of whole texts: a column expression, and array-at-a-time hashing for code that runs inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are hashed in slices of about this many bytes, so a task's arrays stay small.
SLICE_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null or blank text."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def runs(h: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` neighbouring values; empty if there are fewer values."""
    if len(h) < length:
        return h[:0]
    out = h[: len(h) - length + 1].copy()
    for i in range(1, length):
        out *= _BASE
        out += h[i : len(h) - length + 1 + i]
    return mix(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and where each text's words start (one more entry at the end)."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    packed = data[inside]
    if lower:
        packed = _LOWER[packed]
    heads = np.flatnonzero(first[inside])
    lengths = np.diff(heads, append=len(packed))
    power = np.full(int(lengths.max(initial=1)), _BASE)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    place = np.arange(len(packed)) - np.repeat(heads, lengths)
    hashes = np.add.reduceat(_BYTE[packed] * power[place], heads) if len(heads) else np.empty(0, np.uint64)
    return mix(hashes), np.searchsorted(starts, offsets)
