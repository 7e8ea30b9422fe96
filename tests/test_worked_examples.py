"""Jobs on small tables made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import at, log_rows, messages, quoted

from shopwindow.plans import log_jobs, metrics_jobs, topic_jobs
from shopwindow.schemas import METRICS_SCHEMA
from shopwindow.session import run_dir

MIN_0, MIN_1, MIN_2 = at(0), at(60), at(120)
NEXT_DAY = at(86400)

# Arrival in seconds after midnight, and the payload.
MESSAGES = [
    (11, quoted("2019-10-01 00:00:10 UTC,view,1,,,,1.00,5,s")),
    (200, quoted("2019-10-01 00:00:10 UTC,view,1,,,,1.00,5,s")),  # the same again, 190 s late
    (120, quoted("2019-10-01 00:00:50 UTC,purchase,1,,,,2.50,5,s")),  # when its window's lateness ends
    (3599.5, quoted("2019-10-01 01:00:00 UTC,View,1,,,,1.00,5,s")),  # half a second before its time
    (7230.0015, quoted("2019-10-01 01:00:30 UTC,purchase,2,,,,x,5,s")),  # an hour and 1.5 ms late, without a price
    (5, quoted("bad,view,1,,,,1.00,5,s")),
    (6, None),
]

LOG = [
    ("2019-10-01 00:00:00 UTC", "purchase", "1", "12.50"),
    ("2019-10-01 03:59:59 UTC", "Purchase", "1", "33.2"),
    ("2019-10-01 04:00:00 UTC", "purchase", "1", "-1.00"),
    ("bad", "purchase", None, "abc"),
    ("2019-10-01 12:00:00 UTC", None, "1", "7"),
    ("2019-10-01 00:00:00 UTC", "purchase ", "1", None),
    ("2019-10-01 00:00:01 UTC", "view", "1", "12.50\n"),
]

VERSIONS = [
    (MIN_0, MIN_1, 2, 1, 1, 0, 0),
    (MIN_0, MIN_1, 3, 1, 1, 1, 250),
    (MIN_0, MIN_1, 3, 1, 1, 1, 250),
    (MIN_1, MIN_2, 5, 5, None, 0, 0),
    (NEXT_DAY, at(86460), 1, 0, 0, 1, 100),
]

# Arrival in seconds after midnight, and the version that is announced.
NOTICES = [
    (61.2345, b'{"start_event_time":"2019-10-01T00:00:00.000Z","end_event_time":"2019-10-01T00:01:00.000Z","nr_of_events":2}'),
    (59.9985, b'{"nr_of_events":2,"start_event_time":"2019-10-01T02:00:00+02:00","end_event_time":"2019-10-01T00:01:00Z"}'),
    (130, b'{"start_event_time":"2019-10-01T00:01:00.000Z","end_event_time":"2019-10-01T00:02:00.000Z","nr_of_events":5}'),
    (140, b'{"start_event_time":"2019-10-01T00:01:00.000Z","end_event_time":"2019-10-01T00:02:00.000Z","nr_of_events":6}'),
    (150, b"{}"),
    (151, b"{}"),
]


@pytest.fixture(scope="module")
def shop(spark):
    folder = run_dir(spark, "test-worked-examples")
    tables = {
        "shop_messages": messages(spark, [p for _, p in MESSAGES], [at(s) for s, _ in MESSAGES]),
        "shop_log": log_rows(spark, LOG),
        "metric_versions": spark.createDataFrame(VERSIONS, METRICS_SCHEMA),
        "metric_notices": messages(spark, [p for _, p in NOTICES], [at(s) for s, _ in NOTICES]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df) -> list[tuple]:
    """All rows, sorted with nulls last; times as seconds after the first midnight."""

    def plain(value):
        return (value.astimezone(dt.timezone.utc) - at(0)).total_seconds() if isinstance(value, dt.datetime) else value

    return sorted((tuple(map(plain, r)) for r in df.collect()), key=lambda r: [(v is None, v) for v in r])


def test_repeated_payloads(spark, shop):
    assert rows_of(topic_jobs.duplicate_messages(spark, shop)) == [(MESSAGES[0][1].decode(), 2, 11, 200)]


def test_spellings_of_event_types(spark, shop):
    assert rows_of(topic_jobs.event_type_profile(spark, shop)) == [
        ("View", 1, 1, False),
        ("purchase", 2, 2, True),
        ("view", 3, 2, True),
        (None, 1, 0, False),
    ]


def test_arrival_lag(spark, shop):
    assert rows_of(topic_jobs.arrival_lag_by_hour(spark, shop)) == [(0, 3, 190_000, 2, 0), (3600, 2, 3_600_001, 1, 1)]


def test_arrivals_after_the_allowed_lateness(spark, shop):
    assert rows_of(topic_jobs.late_arrivals(spark, shop)) == [(0, 60, 2, 250), (3600, 3660, 1, 0)]


def test_log_lines_of_one_type(spark, shop):
    assert rows_of(log_jobs.filter_event_type(spark, shop)) == [(n, LOG[n - 1][0], LOG[n - 1][3]) for n in (1, 3, 4)]


def test_prices_without_two_decimals(spark, shop):
    found = [r[:2] + r[3:] for r in rows_of(log_jobs.price_format_audit(spark, shop))]
    assert found == [(2, "33.2", 332), (4, "abc", None), (5, "7", 7), (7, "12.50\n", None)]


def test_sizes_of_replay_slices(spark, shop):
    assert rows_of(log_jobs.replay_slice_sizes(spark, shop)) == [(0, 4, 0, 14_399), (1, 1, 14_400, 14_400), (3, 1, 43_200, 43_200)]


def test_totals_count_only_the_newest_versions(spark, shop):
    first, second = (8, 6, 1, 1, 250), (1, 0, 0, 1, 100)
    assert rows_of(metrics_jobs.metrics_hourly_rollup(spark, shop)) == [(0, 3600, *first), (86_400, 90_000, *second)]
    days = [(dt.date(2019, 10, 1), 2, *first), (dt.date(2019, 10, 2), 1, *second)]
    assert rows_of(metrics_jobs.daily_metrics_from_latest(spark, shop)) == days


def test_versions_announced_twice(spark, shop):
    """Two spellings of the same times are one version; unreadable notices are none."""
    assert rows_of(metrics_jobs.repeated_notifications(spark, shop)) == [(0, 60, 2, 2, 59.9985, 61.2345)]


def test_delay_of_notices(spark, shop):
    """Whole milliseconds toward zero, negative before the window's end."""
    found = [(offset, delay) for _, offset, _, _, delay in rows_of(metrics_jobs.notification_latency(spark, shop))]
    assert found == [(0, 1234), (1, -1), (2, 10_000)]


def test_versions_never_announced(spark, shop):
    assert rows_of(metrics_jobs.unannounced_revisions(spark, shop)) == [(0, 60, 3, 1, 1, 1, 250), (86_400, 86_460, 1, 0, 0, 1, 100)]
