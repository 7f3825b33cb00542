"""Postings that dead letters still hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hirelake.schemas import MESSAGE_ID

MISCASED_IDS = ("Id", "iD", "ID")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def repaired_postings(raw: str | None) -> list[tuple[int, str]]:
    """(position, payload) of each posting in a dead letter's text, read as strict JSON.

    An array gives its objects with an id; an object whose id is written in
    another case gives itself with that mended.  Anything else gives nothing.
    """
    try:
        value = json.loads(raw or "", parse_constant=_refuse)
        if isinstance(value, list):
            found = [(i, item) for i, item in enumerate(value) if isinstance(item, dict) and item.get("id") is not None]
        elif isinstance(value, dict) and value.get("id") is None and len(miscased := [k for k in MISCASED_IDS if k in value]) == 1:
            mended = {"id" if k == miscased[0] else k: v for k, v in value.items() if k != "id"}
            found = [(0, mended)] if mended["id"] is not None else []
        else:
            found = []
        return [(i, json.dumps(item, separators=(",", ":"), allow_nan=False)) for i, item in found]
    except (ValueError, RecursionError):
        return []


_POSTINGS = pa.list_(pa.struct([("position", pa.int32()), ("payload", pa.string())]))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"position": i, "payload": text} for i, text in repaired_postings(raw)] for raw in batch["raw"].to_pylist()]
        yield batch.append_column("postings", pa.array(found, _POSTINGS))


def repaired(dead: DataFrame) -> DataFrame:
    """Dead letters (topic, partition, offset, raw) with the postings found in each, an empty list where there is none."""
    return dead.select(*MESSAGE_ID, "raw").mapInArrow(
        _repair, "topic string, partition int, offset bigint, raw string, postings array<struct<position: int, payload: string>>")
