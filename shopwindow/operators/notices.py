"""Notification messages: decode, quarantine, resolve against the metrics table.

A notice names one stored revision by its key (start, end, nr_of_events). The
lookup is a join of all notices of a batch with the distinct stored versions,
instead of one database round trip per message; a notice that names a version
no stored row has is an orphan, even if another version of the window exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.encode import decode_notification
from shopwindow.functions.reports import render_orphan_warning, render_report
from shopwindow.functions.text import message_text
from shopwindow.functions.times import diff_truncated
from shopwindow.operators.rows import compute_once
from shopwindow.operators.versions import distinct_versions
from shopwindow.schemas import METRICS_COLS, METRICS_KEY


def decode_notices(notices: DataFrame) -> DataFrame:
    """partition, offset, broker_time, text, valid and the three key columns."""
    text = message_text(F.col("value"))
    decoded = notices.select(
        "partition", "offset", "broker_time", text.alias("text"), decode_notification(text).alias("_k")
    )
    # Later filters and joins test the key; keep them from re-parsing the JSON.
    return compute_once(
        decoded.select(
            "partition",
            "offset",
            "broker_time",
            "text",
            F.col("_k.valid").alias("valid"),
            *[F.col(f"_k.{k}").alias(k) for k in METRICS_KEY],
        )
    )


def malformed_notices(decoded: DataFrame) -> DataFrame:
    """Notices that do not decode to a complete key (the quarantine)."""
    return decoded.where(~F.col("valid")).select(
        "partition", "offset", "broker_time", F.col("text").alias("value")
    )


def valid_notices(decoded: DataFrame) -> DataFrame:
    """Notices that decode to a complete window key."""
    return decoded.where(F.col("valid"))


def resolve_notices(decoded: DataFrame, metrics: DataFrame) -> DataFrame:
    """Valid notices joined to the exact stored version they name.

    Several stored rows with the same key resolve to the one with the greatest
    (viewed, cart, sold, value), NULLs lowest. Notices delivered twice give two
    rows; notices without a match are dropped.
    """
    versions = distinct_versions(metrics)
    return valid_notices(decoded).select("partition", "offset", "broker_time", *METRICS_KEY).join(
        versions, METRICS_KEY, "inner"
    )


def orphan_notices(decoded: DataFrame, metrics: DataFrame) -> DataFrame:
    """Valid notices that name a version no stored row has."""
    stored = metrics.select(*METRICS_KEY)
    return (
        valid_notices(decoded)
        .select("partition", "offset", *METRICS_KEY)
        .join(stored, METRICS_KEY, "left_anti")
        .select("partition", "offset", *METRICS_KEY)
    )


def unannounced_versions(decoded: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stored versions that no valid notice names.

    The table is written before the notices go out, so a crash in between
    leaves revisions that the report job never prints; this finds them.
    """
    announced = valid_notices(decoded).select(*METRICS_KEY)
    return distinct_versions(metrics).join(announced, METRICS_KEY, "left_anti")


def notice_outcomes(decoded: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every notice with its status (report, orphan, rejected) and text.

    Rejected notices have no key and take no part in the join.
    """
    versions = distinct_versions(metrics).withColumn("_stored", F.lit(True))
    joined = decoded.where("valid").join(versions, METRICS_KEY, "left")
    status = F.when(F.col("_stored"), F.lit("report")).otherwise(F.lit("orphan"))
    text = F.when(F.col("_stored"), render_report(*[F.col(c) for c in METRICS_COLS])).otherwise(
        render_orphan_warning(F.col("start_event_time"), F.col("end_event_time"))
    )
    rejected = decoded.where("not valid").select(
        "partition", "offset", F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("text")
    )
    return joined.select("partition", "offset", status.alias("status"), text.alias("text")).union(rejected)


def repeated_notices(decoded: DataFrame) -> DataFrame:
    """Window versions announced by two or more valid notices."""
    g = valid_notices(decoded).groupBy(*METRICS_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return g.where(F.col("deliveries") >= 2)


def notice_latency(resolved: DataFrame) -> DataFrame:
    """How long after a window closed its notice reached the topic (ms, truncated)."""
    return resolved.select(
        "partition",
        "offset",
        "end_event_time",
        "broker_time",
        diff_truncated(F.col("broker_time"), F.col("end_event_time"), 1000).alias("delay_ms"),
    )


__all__ = [
    "decode_notices",
    "malformed_notices",
    "resolve_notices",
    "orphan_notices",
    "unannounced_versions",
    "notice_outcomes",
    "repeated_notices",
    "notice_latency",
]
