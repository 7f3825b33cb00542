"""Column expressions shared by the operators; all run inside the JVM."""

from hirelake.functions.json_text import decode_utf8, is_json_object, json_field_text, strip_ws
from hirelake.functions.timestamps import iso8601_to_utc, utc_date, week_start

__all__ = [
    "decode_utf8", "is_json_object", "iso8601_to_utc", "json_field_text",
     "strip_ws", "utc_date", "week_start",
]
