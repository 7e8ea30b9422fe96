"""Payload text: bytes to text, JSON unquoting, comma splitting and CSV fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 8259 string literal and nothing else: unescaped characters other than
# quote, backslash and U+0000-U+001F, or one of the permitted escapes.
# Possessive quantifiers keep the Java matcher from backtracking on long lines.
JSON_STRING_LITERAL = r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'

# A JSON string literal without any escape sequence: its content is the text
# between the outer quotes.
PLAIN_JSON_STRING = r'^"[^"\\\x00-\x1f]*+"\z'

# A double-quoted CSV field (inner quotes doubled).
QUOTED_CSV_FIELD = r'"(?:[^"]++|"")*+"'


def message_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_quoted(text: Column) -> Column:
    """True when the payload text starts with a double quote."""
    return text.startswith('"')


def unwrap_payload(text: Column) -> Column:
    """Undo the JSON string quoting around a CSV line.

    Text that starts with a double quote must be exactly one JSON string
    literal; its decoded content is returned, or NULL when it is not a valid
    literal. Any other text is returned unchanged.
    """
    # A plain literal has quotes only at its ends, so the content is the middle
    # piece of a split on the quote (cheaper than a character-position substring).
    inner = F.get(F.split(text, '"', 3), 1)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~is_json_quoted(text), text)
        .when(text.rlike(PLAIN_JSON_STRING), inner)
        .when(text.rlike(JSON_STRING_LITERAL), F.get_json_object(text, "$"))
    )


def comma_fields(line: Column, positions: list[int]) -> list[Column]:
    """Fields at ``positions`` of a line split on every comma, ignoring quotes.

    A position past the last field is NULL; an empty field stays ''.
    """
    parts = F.split(line, ",", max(positions) + 2)
    return [F.get(parts, p) for p in positions]


def csv_field_count(line: Column) -> Column:
    """Number of fields of a line read as quoted CSV (commas outside quotes + 1)."""
    unquoted = F.regexp_replace(line, QUOTED_CSV_FIELD, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + F.lit(1)


def csv_fields(line: Column, positions: list[int]) -> list[Column]:
    """Fields at ``positions`` of a line read as one quoted CSV record.

    Quotes are removed and doubled quotes undone; an empty field is '' and a
    position past the last field is NULL.
    """
    width = max(positions) + 1
    ddl = ", ".join(f"f{i} string" for i in range(width))
    # NUL never appears in a log line, so no real field is read as NULL.
    record = F.from_csv(line, ddl, {"nullValue": "\u0000", "escape": '"', "quote": '"'})
    count = csv_field_count(line)
    return [
        F.when(F.lit(p) < count, F.coalesce(record[f"f{p}"], F.lit(""))) for p in positions
    ]
