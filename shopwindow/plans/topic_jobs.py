"""Batch jobs over the event topic (``shop_messages``).

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators import audits
from shopwindow.operators.decode import (
    decode_messages as decode_message_rows,
    extract_fields as extract_message_fields,
    classified_messages,
    message_lines,
)
from shopwindow.operators.series import gap_filled_window_metrics as fill_windows
from shopwindow.operators.windows import window_metrics as window_measures
from shopwindow.session import run_dir, use_utc
from shopwindow.sources.tables import shop_batches, shop_messages

# The streaming job's window size and allowed lateness, in seconds.
WINDOW_SECONDS = 60
LATENESS_SECONDS = 60


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message payload as UTF-8 text (invalid bytes as U+FFFD)."""
    return message_lines(shop_messages(spark, tables_dir)).select(
        "partition", "offset", F.col("text").alias("line")
    )


def unwrap_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload with the producer's JSON string quoting removed."""
    return message_lines(shop_messages(spark, tables_dir)).select("partition", "offset", "line")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time, type, product and price text at comma positions 0, 1, 2 and 6."""
    return extract_message_fields(message_lines(shop_messages(spark, tables_dir)))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every message: time, type, product, price in cents."""
    use_utc(spark)
    return decode_message_rows(shop_messages(spark, tables_dir))


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that can fall into no window, quarantined apart from the decoded events.

    One pass classifies every message and writes a table partitioned by
    status: ``status=event`` holds the decoded events, ``status=quarantine``
    the messages set aside with their reason. Returns the quarantine.
    """
    use_utc(spark)
    out = run_dir(spark, "decoded-messages")
    classified = classified_messages(shop_messages(spark, tables_dir))
    status = F.when(F.col("reason").isNull(), F.lit("event")).otherwise(F.lit("quarantine"))
    split = classified.withColumn("status", status)
    split.write.partitionBy("status").parquet(out)
    # Read under the written schema: an empty topic leaves no file to infer it from.
    quarantine = spark.read.schema(split.schema).parquet(out).where(
        F.col("status") == F.lit("quarantine")
    )
    return quarantine.select("partition", "offset", "reason", "line")


def window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, views, carts, sales and revenue per 60-second window of the topic."""
    use_utc(spark)
    events = decode_message_rows(shop_messages(spark, tables_dir))
    return window_measures(events, WINDOW_SECONDS)


def gap_filled_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute metrics of the topic with zero rows for empty minutes."""
    return fill_windows(window_metrics(spark, tables_dir), WINDOW_SECONDS)


def event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact spelling of the event type, with counts and a known flag."""
    use_utc(spark)
    return audits.event_type_profile(decode_message_rows(shop_messages(spark, tables_dir)))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return audits.duplicate_messages(shop_messages(spark, tables_dir))


def _decoded_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_message_rows(shop_messages(spark, tables_dir), keep=("broker_time",))


def future_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped more than an hour after their arrival."""
    return audits.future_events(_decoded_with_arrival(spark, tables_dir), 3600)


def arrival_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time hour: events, the slowest arrival, counts over 60 s and 1 h."""
    return audits.arrival_lag_by_hour(_decoded_with_arrival(spark, tables_dir))


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time day: approximate arrival-lag percentiles."""
    return audits.lateness_quantiles(_decoded_with_arrival(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: messages that arrived after the window end plus allowed lateness."""
    return audits.late_arrivals(
        _decoded_with_arrival(spark, tables_dir), WINDOW_SECONDS, LATENESS_SECONDS
    )


def late_event_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the window stream dropped behind its watermark, by the triggers that read them."""
    use_utc(spark)
    decoded = decode_message_rows(shop_batches(spark, tables_dir), keep=("batch_id",))
    return audits.late_event_drops(decoded, WINDOW_SECONDS, LATENESS_SECONDS)


def shifted_field_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages where comma splitting and CSV reading give different fields."""
    return audits.shifted_field_messages(message_lines(shop_messages(spark, tables_dir)))


def lateness_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue that the window stream would lose at every possible allowed lateness."""
    use_utc(spark)
    decoded = decode_message_rows(shop_batches(spark, tables_dir), keep=("batch_id",))
    return audits.lateness_budget(decoded, WINDOW_SECONDS)
