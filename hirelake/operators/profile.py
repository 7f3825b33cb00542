"""Which fields the posting payloads really hold, with their JSON types.

Payloads share few shapes (sets of fields and types), so messages are counted by shape before shapes are taken apart.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.json_text import decode_utf8, parses_as_object
from hirelake.operators.parse import NUMBERS
from hirelake.schemas import MESSAGE_ID, SILVER_COLUMNS

SHAPE = T.ArrayType(T.StructType().add("path", T.ArrayType(T.StringType())).add("json_type", T.StringType()))
TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
#: Text in double or in single quotes; the JSON reader takes both.
QUOTED = re.compile(r'"(?:[^"\\]|\\.)*"|\'((?:[^\'\\]|\\.)*)\'', re.DOTALL)
READER = json.JSONDecoder(parse_int=float, strict=False)


def _double_quoted(text: re.Match) -> str:
    if text[1] is None:
        return text[0]
    return '"' + re.sub(r'\\.|"', lambda m: {'"': '\\"', "\\'": "'"}.get(m[0], m[0]), text[1], flags=re.DOTALL) + '"'


def fields(payload: str) -> list[tuple[list[str], str]]:
    """Path and type of every field of a JSON object, in order of path; objects are entered, arrays aren't."""
    found, objects = [], [([], READER.raw_decode(QUOTED.sub(_double_quoted, payload).lstrip())[0])]
    while objects:
        above, values = objects.pop()
        for key, value in values.items():
            found.append(([*above, key], TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append(found[-1][:1] + (value,))
    return sorted(found)


@F.arrow_udf(SHAPE)
def _shape(payloads: pa.Array) -> pa.Array:
    shape = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("json_type", pa.string())]))
    return pa.array([None if p is None else [{"path": path, "json_type": kind} for path, kind in fields(p)] for p in payloads.to_pylist()], shape)


def field_profile(log: DataFrame) -> DataFrame:
    """Per path and JSON type: messages, when first and last seen, and whether the posting schema has the field.

    Counts each message once.  Payloads that aren't one JSON object are left out; a repeated key keeps its last value.
    """
    raw = decode_utf8("value")
    shaped = log.select(*MESSAGE_ID, "timestamp", _shape(F.when(parses_as_object(raw, NUMBERS), raw)).alias("shape"))
    shapes = shaped.dropDuplicates(MESSAGE_ID).groupBy("shape").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    known = [F.array(F.lit(c)) for c in SILVER_COLUMNS] + [F.array(F.lit("company"), F.lit("name"))]
    return shapes.select(F.inline("shape"), "n", "first", "last").groupBy("path", "json_type").agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    ).withColumn("in_schema", F.col("path").isin(*known))
