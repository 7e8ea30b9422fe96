"""Jobs without reference SQL, checked row by row against plain Python over whole tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shopwindow.operators.decode import decode_messages
from shopwindow.plans import topic_jobs
from shopwindow.sources.tables import shop_batches

UTC = dt.timezone.utc
LOG_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC")
JSON_LITERAL = re.compile(r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')


def text_of(value):
    return None if value is None else value.decode("utf-8", "replace")


def unwrap(text):
    if text is None:
        return None
    if not text.startswith('"'):
        return text
    if not JSON_LITERAL.fullmatch(text):
        return None
    return json.loads(text)


def field(parts, i):
    return parts[i] if parts is not None and i < len(parts) else None


def parse_time(t):
    if t is None or not LOG_TIME.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def messages(sf001):
    rows = pq.read_table(f"{sf001}/shop_messages.parquet").to_pylist()
    for r in rows:
        r["text"] = text_of(r["value"])
        r["line"] = unwrap(r["text"])
        r["parts"] = None if r["line"] is None else r["line"].split(",")
        r["time"] = parse_time(None if field(r["parts"], 0) is None else field(r["parts"], 0).replace('"', ""))
        r["type"] = field(r["parts"], 1)
    return rows


def key(r):
    return (r["partition"], r["offset"])


def test_message_text_and_unwrap(spark, sf001, messages):
    got_text = {(r.partition, r.offset): r.line for r in topic_jobs.message_text(spark, sf001).collect()}
    got_line = {(r.partition, r.offset): r.line for r in topic_jobs.unwrap_payload(spark, sf001).collect()}
    assert got_text == {key(r): r["text"] for r in messages}
    assert got_line == {key(r): r["line"] for r in messages}


def test_extract_fields(spark, sf001, messages):
    got = {(r.partition, r.offset): (r.time_text, r.event_type, r.product_id, r.price_text)
           for r in topic_jobs.extract_fields(spark, sf001).collect()}
    want = {key(r): tuple(field(r["parts"], i) for i in (0, 1, 2, 6)) for r in messages}
    assert got == want


def test_undecodable_messages(spark, sf001, messages):
    want = {}
    for r in messages:
        if r["time"] is not None and r["type"] is not None:
            continue
        if r["value"] is None:
            reason = "no_value"
        elif r["text"].startswith('"') and r["line"] is None:
            reason = "bad_json"
        elif r["time"] is None:
            reason = "no_time"
        else:
            reason = "no_type"
        want[key(r)] = (reason, r["text"])
    got = {(r.partition, r.offset): (r.reason, r.line) for r in topic_jobs.undecodable_messages(spark, sf001).collect()}
    assert got == want


def test_shifted_field_messages(spark, sf001, messages):
    want = {}
    for r in messages:
        if r["line"] is None:
            continue
        split = r["parts"]
        parsed = next(csv.reader(io.StringIO(r["line"])), [])
        if any(field(split, p) != field(parsed, p) for p in (1, 2, 6)):
            want[key(r)] = (field(split, 6), field(parsed, 6))
    got = {(r.partition, r.offset): (r.split_price, r.csv_price)
           for r in topic_jobs.shifted_field_messages(spark, sf001).collect()}
    assert got == want


def lag_ms(r):
    micros = (r["broker_time"] - r["time"]) // dt.timedelta(microseconds=1)
    return int(micros / 1000)


def test_lateness_quantiles_within_rank_tolerance(spark, sf001, messages):
    per_day = defaultdict(list)
    for r in messages:
        if r["time"] is not None:
            per_day[r["time"].date()].append(lag_ms(r))
    got = {r.day: r for r in topic_jobs.lateness_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, lags in per_day.items():
        lags.sort()
        n = len(lags)
        row = got[day]
        assert row.events == n
        for q, v in zip([0.5, 0.9, 0.99, 0.999], [row.p50_ms, row.p90_ms, row.p99_ms, row.p999_ms]):
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks, (day, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1


def test_late_event_drops_follow_the_trigger_watermark(spark, sf001):
    read = decode_messages(shop_batches(spark, sf001), keep=("batch_id",)).collect()
    top = defaultdict(lambda: dt.datetime.min)
    for r in read:
        if r.event_time is not None:
            top[r.batch_id] = max(top[r.batch_id], r.event_time)
    triggers = sorted({r.batch_id for r in read})
    delay, want = dt.timedelta(seconds=60), {}
    for r in read:
        # Spark 4 filters with the watermark of the trigger before.
        before = triggers[: triggers.index(r.batch_id)]
        if r.event_time is None or len(before) < 2:
            continue
        window_end = r.event_time.replace(second=0) + delay
        if window_end <= max(top[b] for b in before[:-1]) - delay:
            want[key(r.asDict())] = max(top[b] for b in before) - delay
    got = {(r.partition, r.offset): r.watermark for r in topic_jobs.late_event_drops(spark, sf001).collect()}
    assert got == want and got


def test_future_events_and_lag_are_truncated_toward_zero(spark, sf001, messages):
    got = {(r.partition, r.offset): r.ahead_s for r in topic_jobs.future_events(spark, sf001).collect()}
    want = {}
    for r in messages:
        if r["time"] is not None and r["time"] - r["broker_time"] > dt.timedelta(hours=1):
            want[key(r)] = int((r["time"] - r["broker_time"]).total_seconds())
    assert got == want
