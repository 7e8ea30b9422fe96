"""Wire encodings: CSV lines, JSON string literals and notification objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwindow.functions.times import iso_millis_text, parse_iso_instant

# Control characters U+0000-U+001F, which a JSON string literal must escape.
_CONTROL = r"[\x00-\x1f]"


def csv_field(c: Column) -> Column:
    """One field as a CSV writer renders it.

    NULL becomes empty; a field holding a comma, a double quote or a line break
    is wrapped in double quotes with inner double quotes doubled.
    """
    s = F.coalesce(c, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.rlike(r'[,"\r\n]'), quoted).otherwise(s)


def csv_line(cols: list[Column]) -> Column:
    """Fields joined by commas, each rendered as by ``csv_field``."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def json_string_literal(s: Column) -> Column:
    """Text as one JSON string literal.

    Backslash and double quote are escaped by a backslash and control
    characters are written as \\uXXXX; '/' and non-ASCII text stay as they are.
    """
    escaped = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    with_controls = escaped
    for code in range(0x20):
        with_controls = F.replace(with_controls, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    body = F.when(escaped.rlike(_CONTROL), with_controls).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_notification(start: Column, end: Column, nr_of_events: Column) -> Column:
    """{"start_event_time":"...Z","end_event_time":"...Z","nr_of_events":n}."""
    return F.to_json(
        F.struct(
            iso_millis_text(start).alias("start_event_time"),
            iso_millis_text(end).alias("end_event_time"),
            nr_of_events.cast("long").alias("nr_of_events"),
        )
    )


_NOTICE_DDL = "start_event_time string, end_event_time string, nr_of_events long"


def decode_notification(text: Column) -> Column:
    """A notification's window key, as a struct (valid, start, end, nr_of_events).

    The text must be exactly one JSON object; both times must be ISO-8601
    strings with a zone and the count a JSON integer. Field order, white space
    and unknown fields do not matter. When anything fails, valid is false and
    the three key fields are NULL.
    """
    # One value both as an element and as a field: nothing can follow it, closing brackets included.
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    is_object = text.rlike(r"^[ \t\r\n]*\{") & one_element & one_field
    obj = F.from_json(text, _NOTICE_DDL, {"allowSingleQuotes": "false"})
    start = parse_iso_instant(obj["start_event_time"])
    end = parse_iso_instant(obj["end_event_time"])
    nr = obj["nr_of_events"]
    valid = F.coalesce(is_object & start.isNotNull() & end.isNotNull() & nr.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, start).alias("start_event_time"),
        F.when(valid, end).alias("end_event_time"),
        F.when(valid, nr).alias("nr_of_events"),
    )


__all__ = [
    "csv_field",
    "csv_line",
    "json_string_literal",
    "encode_notification",
    "decode_notification",
]
