"""Window metrics, gap filling and the hourly series on a small clean log."""

from __future__ import annotations

from helpers import at, log_rows, naive

from shopwindow.operators.decode import log_events
from shopwindow.operators.windows import window_metrics

# A small made-up log: a window boundary, an unknown type, an empty hour.
CLEAN = [
    ("2019-10-01 00:00:00 UTC", "view", "101", "35.79"),
    ("2019-10-01 00:00:20 UTC", "cart", "101", "35.79"),
    ("2019-10-01 00:00:59 UTC", "purchase", "101", "35.79"),
    ("2019-10-01 00:01:00 UTC", "view", "102", "1200.00"),
    ("2019-10-01 00:01:30 UTC", "wishlist", "102", "1200.00"),
    ("2019-10-01 02:15:00 UTC", "purchase", "102", "1200.00"),
    ("2019-10-01 02:15:10 UTC", "purchase", "103", "0.05"),
]


def test_minute_windows(spark):
    w = window_metrics(log_events(log_rows(spark, CLEAN)), 60).orderBy("start_event_time").collect()
    got = [(r.start_event_time, r.end_event_time, r.nr_of_events, r.nr_items_viewed,
            r.nr_items_put_in_cart, r.nr_items_sold, r.value_items_sold_in_cent) for r in w]
    assert got == [
        (naive(at(0)), naive(at(60)), 3, 1, 1, 1, 3579),
        (naive(at(60)), naive(at(120)), 2, 1, 0, 0, 0),
        (naive(at(8100)), naive(at(8160)), 2, 0, 0, 2, 120005),
    ]


def test_types_are_exact_and_unknown_types_still_count(spark):
    log = log_rows(spark, [("2019-10-01 00:00:00 UTC", "VIEW", "1", "1.00"),
                           ("2019-10-01 00:00:01 UTC", "purchase ", "1", "1.00"),
                           ("2019-10-01 00:00:02 UTC", "", "1", "1.00"),
                           ("2019-10-01 00:00:03 UTC", None, "1", "1.00"),
                           ("2019-10-01 00:00:04 UTC", "view", None, "1.00")])
    r = window_metrics(log_events(log), 60).first()
    assert (r.nr_of_events, r.nr_items_viewed, r.nr_items_sold, r.value_items_sold_in_cent) == (4, 0, 0, 0)


def test_window_plan_has_one_exchange_and_no_python(spark, sf001):
    from shopwindow.plans.topic_jobs import window_metrics as job

    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") <= 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_replay_slices_count_from_the_first_event(spark):
    from shopwindow.operators.replay import slice_lines

    sliced = slice_lines(log_rows(spark, CLEAN), 60).orderBy("line_no").collect()
    assert [r.slice for r in sliced] == [0, 0, 0, 1, 1, 135, 135]
