"""Shopping sessions: what visitors did between their first and last event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.times import epoch_bucket, parse_event_time, utc_date
from shopwindow.schemas import CART, PURCHASE, VIEW


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions, those that viewed, carted and bought, and abandoned carts.

    A session is every event with a time and the same non-empty ``user_session``;
    it counts once, on the day of its earliest event.
    """

    def did(event_type: str) -> Column:
        return F.count_if(F.col("event_time").isNotNull() & (F.col("event_type") == event_type)) > 0

    # Sessions without any time drop out after the aggregate, so times are parsed once.
    sessions = events.where(F.col("user_session") != "").groupBy("user_session").agg(
        F.min("event_time").alias("first_time"),
        did(VIEW).alias("viewed"),
        did(CART).alias("carted"),
        did(PURCHASE).alias("bought"),
    )
    return sessions.where(F.col("first_time").isNotNull()).groupBy(utc_date(F.col("first_time")).alias("day")).agg(
        F.count("*").alias("sessions"),
        *[F.count_if(c).alias(c) for c in ("viewed", "carted", "bought")],
        F.count_if(F.col("carted") & ~F.col("bought")).alias("abandoned"),
    )


#: Summaries of 2**14 registers: a standard error of 0.8%, and exact for a few hundred visitors.
SUMMARY_BITS = 14


def visitor_summaries(log: DataFrame, seconds: int = 60) -> DataFrame:
    """For each minute with visitors: its start, its events and a mergeable summary of who was there."""
    visits = log.where(F.col("user_id") != "").select(
        epoch_bucket(parse_event_time(F.col("event_time")), seconds).alias("minute"), "user_id"
    )
    summaries = visits.groupBy("minute").agg(
        F.count("minute").alias("events"), F.hll_sketch_agg("user_id", SUMMARY_BITS).alias("visitors")
    )
    return summaries.where(F.col("events") > 0)


def visitors_by_period(summaries: DataFrame) -> DataFrame:
    """Events and different visitors per hour and per day, from the stored summaries alone."""

    def merged(rows: DataFrame, seconds: int) -> DataFrame:
        start = (F.col("minute") - F.pmod("minute", F.lit(seconds))).alias("minute")
        return rows.groupBy(start).agg(F.sum("events").alias("events"), F.hll_union_agg("visitors").alias("visitors"))

    hours = merged(summaries, 3600)
    periods = hours.withColumn("period", F.lit("hour")).union(merged(hours, 86400).withColumn("period", F.lit("day")))
    return periods.select(
        "period", F.timestamp_seconds("minute").alias("start_time"), "events", F.hll_sketch_estimate("visitors").alias("visitors")
    )
