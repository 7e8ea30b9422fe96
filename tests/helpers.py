"""Small builders for test input."""

from __future__ import annotations

import datetime as dt
import json

from shopwindow.schemas import SHOP_LOG_SCHEMA, TOPIC_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 10, 1, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC).replace(tzinfo=None)


def messages(spark, payloads: list[bytes | None], broker: list[dt.datetime] | None = None):
    """A topic DataFrame with one message per payload (partition 0, offsets 0..n-1)."""
    broker = broker or [at(i) for i in range(len(payloads))]
    rows = [(i, 0, b, bytearray(p) if p is not None else None) for i, (p, b) in enumerate(zip(payloads, broker))]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def quoted(line: str) -> bytes:
    """A CSV line as the producer sends it: one JSON string literal."""
    return json.dumps(line, ensure_ascii=False).encode("utf-8")


def log_rows(spark, lines: list[tuple]):
    """shop_log rows from (event_time, event_type, product_id, price) tuples."""
    rows = []
    for i, (t, ty, p, pr) in enumerate(lines, start=1):
        rows.append((i, t, ty, p, None, None, None, pr, None, f"s{i}"))
    return spark.createDataFrame(rows, SHOP_LOG_SCHEMA)
