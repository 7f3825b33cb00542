"""Helpers for JSON payload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Binary message value as text; invalid UTF-8 bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_json_object(text) -> Column:
    """True when the text holds one JSON object (trailing text after it is tolerated,
    as the JSON reader does); false for arrays, scalars, ``null``, truncated or
    empty text; false for null text."""
    return F.coalesce(F.json_object_keys(_col(text)).isNotNull(), F.lit(False))


def parses_as_object(text, options: dict[str, str] | None = None) -> Column:
    """True when ``from_json`` reads the text as a record: one JSON object without syntax errors.

    ``is_json_object`` looks at the keys alone and misses errors inside values,
    such as a raw tab in a string.
    """
    broken = F.from_json(_col(text), "_broken string", {**(options or {}), "columnNameOfCorruptRecord": "_broken"})["_broken"]
    return is_json_object(text) & broken.isNull()


def is_one_json_object(text) -> Column:
    """As ``is_json_object``, but false when anything but white space follows the object."""
    return is_json_object(text) & is_one_json_value(text)


def is_one_json_value(text) -> Column:
    """True when the text holds one JSON value and nothing but white space around it."""
    alone = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), "array<string>")
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def json_field_text(text, field: str) -> Column:
    """A top-level field of a JSON object as text: strings as they are, other
    values as their JSON text; null when absent or JSON null."""
    return F.from_json(_col(text), f"`{field}` string")[field]


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
