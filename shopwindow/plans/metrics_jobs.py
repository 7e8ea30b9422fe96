"""Batch jobs over the stored metrics (``metric_versions``) and notices (``metric_notices``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.encode import encode_notification
from shopwindow.functions.money import cents_to_amount as amount_of
from shopwindow.functions.reports import render_orphan_warning, render_report
from shopwindow.functions.times import day_first_text
from shopwindow.operators import audits, notices, versions
from shopwindow.operators.decode import decode_messages
from shopwindow.operators.reconcile import missed_windows, reconcile
from shopwindow.operators.windows import window_metrics
from shopwindow.schemas import METRICS_COLS, METRICS_KEY, WINDOW_COLS
from shopwindow.session import run_dir, use_utc
from shopwindow.sources import metrics_store
from shopwindow.sources.tables import metric_notices, metric_versions, shop_messages, table_path
from shopwindow.streaming.metrics_stream import store_and_notify

# The range read by the range-scan job: one week, start inclusive, end exclusive.
RANGE_START, RANGE_END = "2026-03-10 00:00:00", "2026-03-17 00:00:00"


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (highest event count) version of every stored window."""
    return versions.latest_metrics(metric_versions(spark, tables_dir))


def metric_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored window: versions, first and last event count and late growth."""
    return versions.version_history(metric_versions(spark, tables_dir))


def metrics_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current 60-second windows summed per UTC hour."""
    use_utc(spark)
    return versions.rollup_windows(versions.latest_metrics(metric_versions(spark, tables_dir)), 3600)


def daily_metrics_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current windows summed per UTC day, with the number of windows."""
    use_utc(spark)
    return versions.daily_totals(versions.latest_metrics(metric_versions(spark, tables_dir)))


def reconcile_stream_with_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours where stored stream results and a batch recount of the topic differ."""
    use_utc(spark)
    stored = versions.rollup_windows(versions.latest_metrics(metric_versions(spark, tables_dir)), 3600)
    recount = window_metrics(decode_messages(shop_messages(spark, tables_dir)), 3600)
    return reconcile(stored, recount)


def check_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the metrics table, written as a table."""
    use_utc(spark)
    out = run_dir(spark, "metric-violations")
    audits.check_metrics(metric_versions(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def scan_metrics_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of one week, all versions, under the fixed schema."""
    use_utc(spark)
    return metrics_store.scan_metrics(
        spark, table_path(tables_dir, "metric_versions"), RANGE_START, RANGE_END, partitioned=False
    )


def store_metrics_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the metrics history partitioned by window date; returns the table read back."""
    use_utc(spark)
    out = run_dir(spark, "metrics-by-date")
    metrics_store.write_metrics_by_date(metric_versions(spark, tables_dir), out)
    return metrics_store.read_metrics_table(spark, out).select(*METRICS_COLS, "window_date")


def backfill_missed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New versions of the windows that the stream missed or undercounted.

    The topic is recounted; what the stored history lacks is appended to a
    working copy of the metrics table and then announced.
    """
    use_utc(spark)
    base = run_dir(spark, "backfill")
    table, missed = f"{base}/metrics", f"{base}/missed"
    metrics_store.create_metrics_table(spark, table)
    metrics_store.write_metrics_by_date(metric_versions(spark, tables_dir), table, mode="append")
    recount = window_metrics(decode_messages(shop_messages(spark, tables_dir)), 60)
    missed_windows(recount, metrics_store.read_metrics_table(spark, table)).write.parquet(missed)
    found = spark.read.parquet(missed)
    store_and_notify(table, f"{base}/notices")(found, 0)
    return found


def upsert_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all revisions into a table with one current row per window."""
    use_utc(spark)
    table = run_dir(spark, "current-metrics")
    metrics_store.create_metrics_table(spark, table)
    metrics_store.merge_current_metrics(spark, metric_versions(spark, tables_dir), table)
    return metrics_store.read_metrics_table(spark, table).select(*METRICS_COLS)


def encode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification message of every stored row, published to a notice folder."""
    use_utc(spark)
    msgs = metric_versions(spark, tables_dir).select(
        *METRICS_KEY, encode_notification(*[F.col(k) for k in METRICS_KEY]).alias("value")
    )
    out = run_dir(spark, "notifications")
    msgs.write.parquet(out)
    return spark.read.parquet(out)


def _decoded_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return notices.decode_notices(metric_notices(spark, tables_dir))


def decode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window key each notice names, with a validity flag."""
    return _decoded_notices(spark, tables_dir).select("partition", "offset", "valid", *METRICS_KEY)


def split_malformed_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices that do not decode, written to a quarantine folder."""
    out = run_dir(spark, "notice-quarantine")
    notices.malformed_notices(_decoded_notices(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def resolve_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact stored version each valid notice names."""
    resolved = notices.resolve_notices(
        _decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir)
    )
    return resolved.select("partition", "offset", *METRICS_COLS)


def orphan_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid notices naming a version that no stored row has."""
    return notices.orphan_notices(_decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir))


def unannounced_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window versions that no valid notice announces."""
    return notices.unannounced_versions(
        _decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir)
    )


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text for every resolved notice, also written as text output."""
    resolved = notices.resolve_notices(
        _decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir)
    )
    reports = resolved.select(
        "partition", "offset", render_report(*[F.col(c) for c in METRICS_COLS]).alias("report")
    )
    out = run_dir(spark, "reports")
    reports.write.parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    written.select("report").write.text(f"{out}/text")
    return written


def render_orphan_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-found warning for every orphan notice, also written as text output."""
    orphans = notices.orphan_notices(
        _decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir)
    )
    warnings = orphans.select(
        "partition",
        "offset",
        render_orphan_warning(F.col("start_event_time"), F.col("end_event_time")).alias("warning"),
    )
    out = run_dir(spark, "orphan-warnings")
    warnings.write.parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    written.select("warning").write.text(f"{out}/text")
    return written


def repeated_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window versions announced by more than one notice."""
    return notices.repeated_notices(_decoded_notices(spark, tables_dir))


def notification_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from window end to notice arrival, per resolved notice."""
    resolved = notices.resolve_notices(
        _decoded_notices(spark, tables_dir), metric_versions(spark, tables_dir)
    )
    return notices.notice_latency(resolved)


def report_current_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of the current version of every stored window."""
    use_utc(spark)
    latest = versions.latest_metrics(metric_versions(spark, tables_dir))
    return latest.select(*WINDOW_COLS, render_report(*[F.col(c) for c in METRICS_COLS]).alias("report"))


def window_bounds_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first UTC text of every stored window's bounds."""
    use_utc(spark)
    bounds = metric_versions(spark, tables_dir).select(*WINDOW_COLS).distinct()
    return bounds.select(
        *WINDOW_COLS,
        day_first_text(F.col("start_event_time")).alias("from_text"),
        day_first_text(F.col("end_event_time")).alias("to_text"),
    )


def cents_to_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revenue in cents as an exact two-place amount."""
    rows = metric_versions(spark, tables_dir).select(*WINDOW_COLS, "value_items_sold_in_cent").distinct()
    return rows.select("*", amount_of(F.col("value_items_sold_in_cent")).alias("amount"))
