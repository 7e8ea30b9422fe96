"""Decode event-topic messages and type CSV log rows into shop events.

A message value is a CSV log line written as a JSON string literal. Decoding
is one projection: bytes to text, unquote, split on every comma (the
producer's format ignores CSV quoting, so a quoted comma shifts later fields),
then parse time and price. The same columns come out of the CSV log, so the
window aggregate is shared by both inputs, batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.money import price_to_cents
from shopwindow.functions.text import comma_fields, is_json_quoted, message_text, unwrap_payload
from shopwindow.functions.times import parse_event_time
from shopwindow.operators.rows import compute_once
from shopwindow.schemas import PRICE_POS, PRODUCT_POS, TIME_POS, TYPE_POS

def message_lines(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """partition, offset, text (the payload as UTF-8) and line (unquoted)."""
    text = message_text(F.col("value"))
    return messages.select(
        "partition", "offset", *keep, text.alias("text"), unwrap_payload(text).alias("line")
    )


def extract_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """time_text, event_type, product_id and price_text from comma positions 0, 1, 2, 6."""
    t, ty, p, pr = comma_fields(F.col("line"), [TIME_POS, TYPE_POS, PRODUCT_POS, PRICE_POS])
    return lines.select(
        "partition",
        "offset",
        *keep,
        t.alias("time_text"),
        ty.alias("event_type"),
        p.alias("product_id"),
        pr.alias("price_text"),
    )


def typed_events(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse time (quotes removed) and price; type and product stay as text."""
    return fields.select(
        *keep,
        parse_event_time(F.replace(F.col("time_text"), F.lit('"'), F.lit(""))).alias("event_time"),
        "event_type",
        "product_id",
        price_to_cents(F.col("price_text")).alias("price_cents"),
    )


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """partition, offset, *keep, event_time, event_type, product_id, price_cents.

    One row per message, undecodable ones included (with NULL fields).
    """
    lines = message_lines(messages, keep)
    fields = extract_fields(lines, keep)
    return typed_events(fields, ("partition", "offset", *keep))


def classified_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded, with ``reason`` set for those that fit no window.

    Columns: partition, offset, event_time, event_type, product_id,
    price_cents, reason and line (the payload text). Reasons, in order:
    no_value (NULL payload), bad_json (starts with a quote but is no JSON
    string literal), no_time, no_type; NULL for a decodable event.
    """
    lines = message_lines(messages, ("value",))
    fields = extract_fields(lines, ("value", "text", "line"))
    events = compute_once(typed_events(fields, ("partition", "offset", "value", "text", "line")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("no_value"))
        .when(is_json_quoted(F.col("text")) & F.col("line").isNull(), F.lit("bad_json"))
        .when(F.col("event_time").isNull(), F.lit("no_time"))
        .when(F.col("event_type").isNull(), F.lit("no_type"))
    )
    return events.select(
        "partition",
        "offset",
        "event_time",
        "event_type",
        "product_id",
        "price_cents",
        reason.alias("reason"),
        F.col("text").alias("line"),
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages that can fall into no window, with the first reason that applies."""
    return (
        classified_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "line")
    )


def decode_log_events(log: DataFrame) -> DataFrame:
    """line_no, event_time, event_type, product_id, price_cents, user_session."""
    return log.select(
        "line_no",
        parse_event_time(F.col("event_time")).alias("event_time"),
        "event_type",
        "product_id",
        price_to_cents(F.col("price")).alias("price_cents"),
        "user_session",
    )


def log_events(log: DataFrame) -> DataFrame:
    """The four event columns of log rows (no line number needed)."""
    return log.select(
        parse_event_time(F.col("event_time")).alias("event_time"),
        "event_type",
        "product_id",
        price_to_cents(F.col("price")).alias("price_cents"),
    )
