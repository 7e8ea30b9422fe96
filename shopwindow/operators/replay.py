"""Replaying the log onto the event topic: message rendering and time slices.

A paced backfill sends the log N seconds of event time at a time. Slices are
counted from the log's first valid event time, which Spark computes as a
scalar subquery, so no global order of the log is needed: each line's slice
depends only on its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.encode import csv_line, json_string_literal
from shopwindow.functions.times import parse_event_time
from shopwindow.schemas import LOG_FIELDS


def render_log_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """line_no, *keep and value: the nine fields as a CSV line, written as a JSON string."""
    line = csv_line([F.col(f) for f in LOG_FIELDS])
    return log.select("line_no", *keep, json_string_literal(line).alias("value"))


def topic_messages(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rendered lines as topic messages: a partition for each task, offsets in its order."""
    part = F.spark_partition_id()
    return lines.select(
        "line_no",
        *keep,
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("offset"),
        part.alias("partition"),
        F.current_timestamp().alias("broker_time"),
        F.col("value").cast("binary").alias("value"),
    )


def slice_lines(log: DataFrame, slice_seconds: int = 14400) -> DataFrame:
    """All log columns plus event_ts (valid time) and slice (NULL without a time).

    slice = floor((time - t0) / N) with t0 the earliest valid time of the log.
    """
    timed = log.withColumn("event_ts", parse_event_time(F.col("event_time")))
    t0 = timed.select(F.min(F.unix_seconds(F.col("event_ts")))).scalar()
    since = F.unix_seconds(F.col("event_ts")) - t0
    slice_no = ((since - F.pmod(since, F.lit(slice_seconds))) / F.lit(slice_seconds)).cast("long")
    return timed.withColumn("slice", slice_no)


def slice_sizes(sliced: DataFrame) -> DataFrame:
    """Per slice: number of lines and the earliest and latest event time in it."""
    g = sliced.groupBy("slice").agg(
        F.count("slice").alias("lines"),
        F.min("event_ts").alias("first_time"),
        F.max("event_ts").alias("last_time"),
    )
    # Lines without a time form one group with no counted line; dropping it
    # after the aggregate keeps the time parsing from running twice.
    return g.where(F.col("lines") > 0)
