"""Notifications, reports, the metrics table and its constraint check."""

from __future__ import annotations

import datetime as dt

from helpers import at, messages, naive
from pyspark.sql import functions as F

from shopwindow.functions.encode import encode_notification
from shopwindow.operators.audits import check_metrics
from shopwindow.operators.notices import (
    decode_notices,
    malformed_notices,
    notice_outcomes,
    orphan_notices,
    resolve_notices,
)
from shopwindow.operators.versions import latest_metrics, version_history
from shopwindow.schemas import METRICS_SCHEMA
from shopwindow.session import run_dir
from shopwindow.sources import metrics_store

A = (at(0), at(60), 2, 1, 1, 0, 0)
B = (at(0), at(60), 3, 1, 1, 1, 3579)
C = (at(8100), at(8160), 2, 0, 0, 2, 120005)

# Made-up notification messages, several deliberately malformed.
NOTICES = [
    b'{"start_event_time":"2019-10-01T00:00:00.000Z","end_event_time":"2019-10-01T00:01:00.000Z","nr_of_events":2}',
    b'{"start_event_time":"2019-10-01T02:15:00.000Z","end_event_time":"2019-10-01T02:16:00.000+00:00","nr_of_events":2,"extra":1}',
    b'{"start_event_time":"2019-10-01T00:00:00.000Z","end_event_time":"2019-10-01T00:01:00.000Z","nr_of_events":9}',
    b'{"start_event_time":"2019-10-01T00:00:00.000Z"}',
    b"{oops",
    b'{"start_event_time":"2019-10-01T00:00:00.000Z","end_event_time":"2019-10-01T00:01:00.000Z","nr_of_events":"2"}',
    b'{"nr_of_events":2, "end_event_time":"2019-10-01T00:01:00Z", "start_event_time":"2019-10-01T00:00:00Z"} trailing',
    b"",
]

REPORT_C = (
    "Metrics for events from 01/10/2019 02:15:00 to 01/10/2019 02:16:00:\n"
    "Number of events                    : 2\n"
    "Number of items viewed              : 0\n"
    "Number of items put in cart         : 0\n"
    "Number of items sold                : 2\n"
    "Value of items sold                 : 1200.05"
)
WARNING = "Metrics for events from 01/10/2019 00:00:00 to 01/10/2019 00:01:00 could not be found!"


def metrics(spark, rows):
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def test_notices_resolve_to_the_exact_version(spark):
    decoded = decode_notices(messages(spark, NOTICES))
    stored = metrics(spark, [A, B, C])
    resolved = {r.offset: r.nr_items_sold for r in resolve_notices(decoded, stored).collect()}
    assert resolved == {0: 0, 1: 2}
    assert [r.offset for r in orphan_notices(decoded, stored).collect()] == [2]
    assert sorted(r.offset for r in malformed_notices(decoded).collect()) == [3, 4, 5, 6, 7]


def test_outcomes_render_reports_and_warnings(spark):
    decoded = decode_notices(messages(spark, NOTICES))
    out = {r.offset: (r.status, r.text) for r in notice_outcomes(decoded, metrics(spark, [A, B, C])).collect()}
    assert out[1] == ("report", REPORT_C)
    assert out[2] == ("orphan", WARNING)
    assert out[4] == ("rejected", None)


def test_encoded_notices_decode_back(spark):
    stored = metrics(spark, [A, B, C])
    msgs = stored.select(encode_notification(F.col("start_event_time"), F.col("end_event_time"), F.col("nr_of_events")).alias("value"))
    text = msgs.collect()[0].value
    assert text == '{"start_event_time":"2019-10-01T00:00:00.000Z","end_event_time":"2019-10-01T00:01:00.000Z","nr_of_events":2}'
    topic = msgs.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                        F.current_timestamp().alias("broker_time"), F.col("value").cast("binary"))
    back = decode_notices(topic).select("start_event_time", "end_event_time", "nr_of_events")
    assert sorted(back.collect()) == sorted(stored.select("start_event_time", "end_event_time", "nr_of_events").collect())


def test_latest_version_and_history(spark):
    tie = (at(0), at(60), 3, 1, 1, 1, None)
    stored = metrics(spark, [A, B, B, tie, C])
    latest = {r.start_event_time: r.value_items_sold_in_cent for r in latest_metrics(stored).collect()}
    assert latest == {naive(at(0)): 3579, naive(at(8100)): 120005}
    h = {r.start_event_time: (r.versions, r.late_events) for r in version_history(stored).collect()}
    assert h[naive(at(0))] == (2, 1)


def test_constraint_violations(spark):
    bad_null = (at(120), at(180), 1, None, 0, 0, 0)
    too_big = (at(180), at(240), 1, 0, 0, 1, 2147483648)
    got = sorted((r.rule, r.nr_of_events, r.rows) for r in check_metrics(metrics(spark, [A, B, B, C, bad_null, too_big])).collect())
    assert got == [("duplicate_key", 3, 2), ("null", 1, 1), ("out_of_range", 1, 1)]


def test_idempotent_append_and_order_free_upsert(spark):
    table = run_dir(spark, "test-append")
    metrics_store.create_metrics_table(spark, table)
    batch = metrics(spark, [A, B, B, C])
    for _ in range(2):
        metrics_store.append_metrics_idempotent(spark, batch, table)
    assert metrics_store.read_metrics_table(spark, table).count() == 3

    current = run_dir(spark, "test-upsert")
    metrics_store.create_metrics_table(spark, current)
    for rows in ([B], [A, C], [B, A], [B, A]):
        metrics_store.merge_current_metrics(spark, metrics(spark, rows), current)
    got = sorted(tuple(r) for r in metrics_store.read_metrics_table(spark, current).select("nr_of_events", "value_items_sold_in_cent").collect())
    assert got == [(2, 120005), (3, 3579)]


def test_range_read_prunes_and_pushes(spark):
    path = run_dir(spark, "test-range")
    metrics_store.write_metrics_by_date(metrics(spark, [A, B, C, (at(86400 * 3), at(86400 * 3 + 60), 1, 1, 0, 0, 0)]), path)
    df = metrics_store.scan_metrics(spark, path, "2019-10-01 00:00:00", "2019-10-02 00:00:00")
    assert df.count() == 3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan


def test_report_handles_null_and_negative_values(spark):
    from shopwindow.functions.reports import render_report

    df = metrics(spark, [(dt.datetime(2026, 3, 14, 18, 5, tzinfo=dt.timezone.utc),
                          dt.datetime(2026, 3, 14, 18, 6, tzinfo=dt.timezone.utc), 412, None, 1, 2, -450)])
    text = df.select(render_report(*[F.col(c) for c in df.columns]).alias("r")).first().r
    lines = text.split("\n")
    assert lines[0] == "Metrics for events from 14/03/2026 18:05:00 to 14/03/2026 18:06:00:"
    assert lines[2].endswith(": null") and lines[5].endswith(": -4.50")


def test_upsert_rewrites_only_touched_days(spark):
    table = run_dir(spark, "test-upsert-days")
    metrics_store.create_metrics_table(spark, table)
    later = (at(86400 * 2), at(86400 * 2 + 60), 5, 1, 1, 1, 100)
    metrics_store.merge_current_metrics(spark, metrics(spark, [A, later]), table)
    metrics_store.merge_current_metrics(spark, metrics(spark, [B]), table)
    got = sorted(
        (r.window_date.isoformat(), r.nr_of_events)
        for r in metrics_store.read_metrics_table(spark, table).collect()
    )
    assert got == [("2019-10-01", 3), ("2019-10-03", 5)]


def test_append_reads_only_the_batch_days(spark):
    table = run_dir(spark, "test-append-days")
    metrics_store.write_metrics_by_date(
        metrics(spark, [A, (at(86400 * 5), at(86400 * 5 + 60), 1, 0, 0, 0, 0)]), table
    )
    stored = metrics_store.stored_rows_of_dates(spark, table, [dt.date(2019, 10, 1)])
    assert stored.inputFiles() and all("window_date=2019-10-01" in f for f in stored.inputFiles())
    assert [r.window_date for r in stored.collect()] == [dt.date(2019, 10, 1)]


def test_replay_after_compaction_stores_nothing(spark):
    table, day = run_dir(spark, "test-compaction"), dt.date(2019, 10, 1)
    for row in (A, B, C):
        metrics_store.append_metrics_idempotent(spark, metrics(spark, [row]), table)
    before = sorted(metrics_store.read_metrics_table(spark, table).collect())
    assert len(metrics_store.stored_rows_of_dates(spark, table, [day]).inputFiles()) == 3
    metrics_store.compact_days(spark, table, [day])
    assert len(metrics_store.stored_rows_of_dates(spark, table, [day]).inputFiles()) == 1
    assert metrics_store.append_metrics_idempotent(spark, metrics(spark, [A, B, C]), table) == 0
    assert sorted(metrics_store.read_metrics_table(spark, table).collect()) == before


def test_backfill_finds_missing_and_undercounted_windows(spark):
    from shopwindow.operators.reconcile import missed_windows

    more = (at(0), at(60), 5, 2, 1, 2, 100)
    new = (at(300), at(360), 1, 1, 0, 0, 0)
    stored = metrics(spark, [A, B, B, C])
    found = missed_windows(metrics(spark, [more, new, C]), stored)
    assert sorted((r.nr_of_events, r.stored_nr_of_events) for r in found.collect()) == [(1, None), (5, 3)]
    again = missed_windows(metrics(spark, [more, new, C]), stored.unionByName(found.drop("stored_nr_of_events")))
    assert again.count() == 0


def test_session_counts_on_its_first_day(spark):
    from shopwindow.operators.sessions import daily_funnel

    # Made-up visits: s1 spans midnight, s2 leaves a cart, s3 has no time.
    rows = [(at(86399), "view", "s1"), (at(86401), "cart", "s1"), (at(86402), "purchase", "s1"),
            (at(5), "cart", "s2"), (None, "purchase", "s2"), (at(6), "VIEW", "s2"),
            (None, "view", "s3"), (at(7), "view", ""), (at(8), "view", None)]
    events = spark.createDataFrame(rows, "event_time timestamp, event_type string, user_session string")
    assert [tuple(r) for r in daily_funnel(events).collect()] == [(dt.date(2019, 10, 1), 2, 1, 2, 1, 1)]


def test_first_append_creates_the_table(spark):
    table = run_dir(spark, "test-first-append")
    metrics_store.append_metrics_idempotent(spark, metrics(spark, [A, C]), table)
    metrics_store.merge_current_metrics(spark, metrics(spark, [B]), run_dir(spark, "test-first-merge"))
    assert metrics_store.read_metrics_table(spark, table).count() == 2
