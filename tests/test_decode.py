"""Decoding messages and log rows: dirty payloads, times and prices."""

from __future__ import annotations

import json

from helpers import log_rows, messages, naive, quoted, at
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwindow.functions.money import point_deleted_cents, price_to_cents
from shopwindow.functions.text import message_text, unwrap_payload
from shopwindow.functions.times import parse_event_time
from shopwindow.operators.decode import decode_messages, undecodable_messages
from shopwindow.operators.windows import window_metrics

# Made-up messages: JSON-quoted CSV lines with typical faults, one not quoted.
DIRTY = [
    quoted("2019-10-01 00:00:01 UTC,purchase,1,,,,10.00,s"),
    b"2019-10-01 00:00:02 UTC,view,2,,,,10.00,s",
    quoted("2019-10-01 00:00:03 UTC,view,,,,,10.00,s"),
    quoted("2019-10-01 00:00:04 UTC,view"),
    quoted("2019-10-01 00:00:05 UTC"),
    quoted("2019-10-01 00:00:06 UTC,purchase,6,,,,abc,s"),
    quoted("2019-10-01 00:00:07 UTC,VIEW,7,,,,10.00,s"),
    quoted("not a time,purchase,8,,,,10.00,s"),
    quoted("2019-10-01 00:00:09 UTC,,9,,,,10.00,s"),
    quoted('2019-10-01 00:00:10 UTC,purchase,10,,"a,b",,10.00,s'),
]


def test_dirty_messages_add_up_in_one_window(spark):
    w = window_metrics(decode_messages(messages(spark, DIRTY)), 60).collect()
    assert len(w) == 1
    r = w[0]
    assert naive(at(0)) == r.start_event_time and naive(at(60)) == r.end_event_time
    assert (r.nr_of_events, r.nr_items_viewed, r.nr_items_put_in_cart, r.nr_items_sold) == (8, 2, 0, 3)
    assert r.value_items_sold_in_cent == 1000
    assert r.nr_of_events >= r.nr_items_viewed + r.nr_items_put_in_cart + r.nr_items_sold


def test_quoted_comma_shifts_the_price(spark):
    d = decode_messages(messages(spark, [DIRTY[-1]])).first()
    assert d.event_type == "purchase" and d.product_id == "10" and d.price_cents is None


def test_undecodable_reasons(spark):
    payloads = [None, b'"cut', quoted("not a time,view,1,,,,1.00,s"), quoted("2019-10-01 00:00:05 UTC"),
                quoted("2019-10-01 00:00:06 UTC,view,1,,,,1.00,s")]
    got = {r.offset: r.reason for r in undecodable_messages(messages(spark, payloads)).collect()}
    assert got == {0: "no_value", 1: "bad_json", 2: "no_time", 3: "no_type"}


# Made-up price texts, including malformed ones.
PRICES = {
    "35.79": 3579, "0.05": 5, "-4.50": -450, "33.2": 3320, "33": 3300, "1.005": 101,
    "21474836.48": 2147483648, "abc": None, "1,299.00": None, "$12.00": None, " 12.50 ": 1250,
    "+5": 500, "0.00": 0, "-0.005": -1, None: None, "": None,
}


def test_price_to_cents_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(k,) for k in PRICES], "p string")
    got = {r.p: r.c for r in df.select("p", price_to_cents(F.col("p")).alias("c")).collect()}
    assert got == PRICES


def test_point_deleted_reading(spark):
    cases = {"33.2": 332, "1.005": 1005, "21474836.48": None, "abc": None, "-4.50": -450, "1,299.00": None}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.c for r in df.select("p", point_deleted_cents(F.col("p")).alias("c")).collect()}
    assert got == cases


def test_event_time_only_in_the_exact_format(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up time texts; all but the first are malformed on purpose.
        cases = ["2026-03-01 01:23:28 UTC", "2026-03-01 01:23:28 CET", "2026-03-01T01:23:28Z",
                 "2026-03-01 01:23:28", "not a time", "2026-02-30 01:23:28 UTC",
                 "2026-03-01  01:23:28 UTC", "2026-03-01 01:23:28 utc", "2026-03-01 24:00:00 UTC", None]
        df = spark.createDataFrame([(c,) for c in cases], "t string")
        got = [r.s for r in df.select(F.unix_seconds(parse_event_time(F.col("t"))).alias("s")).collect()]
        assert got[0] == 1772328208
        assert got[1:] == [None] * (len(cases) - 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=8))
def test_unwrap_is_the_inverse_of_json_quoting(spark, texts):
    rows = [(json.dumps(t, ensure_ascii=a),) for t in texts for a in (True, False)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.line for r in df.select(unwrap_payload(F.col("v")).alias("line")).collect()]
    assert got == [json.loads(r[0]) for r in rows]


def test_unwrap_rejects_anything_but_one_literal(spark):
    cases = {'"abc" x': None, '"trunc': None, '"a"b"': None, "plain,text": "plain,text",
             '"tab\there"': None, '"ok\\n"': "ok\n", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.line for r in df.select("v", unwrap_payload(F.col("v")).alias("line")).collect()}
    assert got == cases


def test_invalid_utf8_becomes_replacement_characters(spark):
    payloads = [b"\xff\xfeab\xc3", "café".encode(), b"ok"]
    got = [r.t for r in messages(spark, payloads).select(message_text(F.col("value")).alias("t")).collect()]
    assert got == [p.decode("utf-8", "replace") for p in payloads]


def test_log_rows_type_like_messages(spark):
    log = log_rows(spark, [("2019-10-01 00:00:00 UTC", "view", "101", "35.79"),
                           ("2019-10-01 00:00:59 UTC", "purchase", "101", "35.79"),
                           ("bad", "purchase", "101", "1.00")])
    from shopwindow.operators.decode import decode_log_events

    rows = decode_log_events(log).orderBy("line_no").collect()
    assert [r.price_cents for r in rows] == [3579, 3579, 100]
    assert rows[2].event_time is None


def test_quarantine_is_written_apart_from_the_events(spark, sf001):
    from shopwindow.plans.topic_jobs import undecodable_messages as job

    quarantined = job(spark, sf001)
    total = spark.read.parquet(f"{sf001}/shop_messages.parquet").count()
    assert 0 < quarantined.count() < total
    files = quarantined.inputFiles()
    assert any("status=event" in f for f in files) and any("status=quarantine" in f for f in files)
    plan = quarantined._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan and "quarantine" in plan
