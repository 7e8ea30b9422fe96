"""Stored window revisions: pick the current version, describe the history, regroup.

The metrics table is append-only: every revision of a window is a new row whose
event count doubles as its version. Choosing "the newest version" is an
aggregate (max of a struct), not a ranking window, so Spark combines it
map-side and a window with thousands of revisions never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.times import bucket_start, utc_date
from shopwindow.schemas import MEASURES, METRICS_COLS, METRICS_KEY, WINDOW_COLS

# Tie-break order among rows of one key: greatest first, NULL lowest.
TIE_BREAK = ["nr_items_viewed", "nr_items_put_in_cart", "nr_items_sold", "value_items_sold_in_cent"]


def _newest(order: list[str], name: str) -> Column:
    # Struct comparison is field by field with NULL below any value.
    return F.max(F.struct(*[F.col(c) for c in order])).alias(name)


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """One row per window: the version with the highest event count.

    Ties on the count go to the greatest (viewed, cart, sold, value), NULLs
    lowest; exact repeated rows collapse into one.
    """
    picked = metrics.groupBy(*WINDOW_COLS).agg(_newest(MEASURES, "_v"))
    return picked.select(*WINDOW_COLS, *[F.col(f"_v.{m}").alias(m) for m in MEASURES])


def distinct_versions(metrics: DataFrame) -> DataFrame:
    """One row per stored key (start, end, nr_of_events), ties broken as above."""
    picked = metrics.groupBy(*METRICS_KEY).agg(_newest(TIE_BREAK, "_v"))
    return picked.select(*METRICS_KEY, *[F.col(f"_v.{m}").alias(m) for m in TIE_BREAK]).select(
        *METRICS_COLS
    )


def version_history(metrics: DataFrame) -> DataFrame:
    """Per window: distinct versions stored, first and last event count and the growth."""
    h = metrics.groupBy(*WINDOW_COLS).agg(
        F.count_distinct("nr_of_events").alias("versions"),
        F.min("nr_of_events").alias("first_events"),
        F.max("nr_of_events").alias("last_events"),
    )
    return h.withColumn("late_events", F.col("last_events") - F.col("first_events"))


def _summed() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def rollup_windows(latest: DataFrame, seconds: int) -> DataFrame:
    """Sum current windows into coarser epoch-aligned buckets of ``seconds``."""
    start = bucket_start(F.col("start_event_time"), seconds)
    g = latest.groupBy(start.alias("start_event_time")).agg(*_summed())
    return g.select(
        "start_event_time",
        (F.col("start_event_time") + F.make_dt_interval(secs=F.lit(seconds))).alias(
            "end_event_time"
        ),
        *MEASURES,
    )


def daily_totals(latest: DataFrame) -> DataFrame:
    """Per UTC day of the window start: number of windows and summed measures."""
    return latest.groupBy(utc_date(F.col("start_event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("windows"), *_summed()
    )
