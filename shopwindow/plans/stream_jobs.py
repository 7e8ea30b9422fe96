"""Streaming jobs run to completion: consume what a topic or folder holds, then stop.

Each job keeps its checkpoint, metrics table and outputs in a fresh folder
under the session's shared folder. After the run the job is started again from
the same checkpoint: a restart must find nothing new and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.reports import render_report
from shopwindow.operators.replay import render_log_messages, slice_lines, topic_messages
from shopwindow.operators.versions import latest_metrics
from shopwindow.schemas import LOG_TEXT_SCHEMA, METRICS_COLS, METRICS_KEY, SHOP_LOG_SCHEMA
from shopwindow.session import run_dir, use_utc
from shopwindow.sources.event_log import parse_arriving_logs
from shopwindow.sources.metrics_store import create_metrics_table, read_metrics_table
from shopwindow.sources.tables import shop_log, table_path
from shopwindow.sources.topics import Topic, read_topic_stream, write_messages
from shopwindow.streaming.closed_windows import read_feed, run_closed_window_feed
from shopwindow.streaming.metrics_stream import (
    BATCH_STATS_SCHEMA,
    create_outputs,
    read_batches,
    read_revisions,
    run_log_folder_stream,
    run_metrics_stream,
)
from shopwindow.streaming.once_only_stream import read_once_only, run_once_only_stream
from shopwindow.streaming.patient_reports import ARRIVING_METRICS, read_answers, run_patient_reports, write_end_marks
from shopwindow.streaming.report_stream import read_outcomes, run_report_stream
from shopwindow.streaming.totals_stream import read_totals, run_totals_stream
from shopwindow.streaming.visits_stream import read_visits, run_visits_stream, write_end_mark


def _table_topic(tables_dir: str, name: str) -> Topic:
    """A table of the folder read as a topic.

    The path is a glob naming exactly ``<name>.parquet``, so the file source
    takes the table both as one file and as a folder of part files.
    """
    return Topic(path=f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stream that keeps much for its events: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def few_state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stream that keeps a few rows for each window: one for each core, if the session has no fewer.

    Each trigger opens and writes the state of every partition, however little it holds. With the
    session's number, which grows with the data of batch jobs, small triggers would do little else.
    """
    return min(state_partitions(spark), spark.sparkContext.defaultParallelism)


def metrics_stream_to_end(
    spark: SparkSession,
    topic: Topic,
    max_files_per_trigger: int | None = None,
    size_seconds: int = 60,
    lateness_seconds: int = 60,
) -> str:
    """Run the window stream over everything in ``topic``, restart once; return its folder."""
    use_utc(spark)
    base = run_dir(spark, "metrics-stream")
    table, notices, checkpoint = f"{base}/metrics", f"{base}/notices", f"{base}/checkpoint"
    create_outputs(spark, table, notices, f"{base}/stats")
    for _ in range(2):
        source = read_topic_stream(spark, topic, max_files_per_trigger)
        run_metrics_stream(
            source,
            table,
            notices,
            checkpoint,
            size_seconds=size_seconds,
            lateness_seconds=lateness_seconds,
            state_partitions=few_state_partitions(spark),
            stats=f"{base}/stats",
        ).awaitTermination()
    return base


def stream_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stored version of every window after streaming the whole event topic."""
    base = metrics_stream_to_end(spark, _table_topic(tables_dir, "shop_messages"))
    return latest_metrics(read_metrics_table(spark, f"{base}/metrics").select(*METRICS_COLS))


def stream_metric_versions_of(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every window revision the stream announced, one file of the topic per trigger."""
    base = metrics_stream_to_end(spark, topic, max_files_per_trigger=1)
    return read_revisions(spark, f"{base}/metrics", f"{base}/notices")


def live_hourly_totals_of(spark: SparkSession, topic: Topic) -> DataFrame:
    """The hourly totals after every trigger that changed them, one file of the topic per trigger."""
    use_utc(spark)
    base = run_dir(spark, "totals-stream")
    for _ in range(2):  # the second run, from the checkpoint, finds nothing new
        run_totals_stream(read_topic_stream(spark, topic, 1), base, state_partitions=few_state_partitions(spark))
    return read_totals(spark, base)


def closed_window_feed_of(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every window that has closed, once and without gaps, one file of the topic per trigger."""
    use_utc(spark)
    base = run_dir(spark, "closed-windows")
    for _ in range(2):  # the second run, from the checkpoint, feeds no window again
        run_closed_window_feed(read_topic_stream(spark, topic, 1), base, state_partitions=few_state_partitions(spark))
    return read_feed(spark, f"{base}/feed")


def once_only_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every window of the event topic, each event counted once however often it was delivered."""
    use_utc(spark)
    base = run_dir(spark, "once-only")
    for _ in range(2):
        topic = read_topic_stream(spark, _table_topic(tables_dir, "shop_messages"))
        run_once_only_stream(topic, base, state_partitions=state_partitions(spark))
    return read_once_only(spark, base)


def shopper_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of every user in the event log, the last ones ended by the end of the log."""
    use_utc(spark)
    base = run_dir(spark, "visits")
    marks = f"{base}/end-marks"
    spark.createDataFrame([], SHOP_LOG_SCHEMA).write.parquet(marks)
    for step in ("log", "end of log", "last visits"):  # each goes on from the checkpoint
        if step == "end of log":
            write_end_mark(spark, marks)
        log, ends = [
            spark.readStream.schema(SHOP_LOG_SCHEMA).parquet(path)
            for path in (_table_topic(tables_dir, "shop_log").path, marks)
        ]
        run_visits_stream(log.unionByName(ends), base, state_partitions=state_partitions(spark))
    return read_visits(spark, base)


def patient_notification_reports_of(spark: SparkSession, notices: Topic, metrics_path: str) -> DataFrame:
    """A report or a warning for every valid notice, which waits up to 15 minutes for its metrics row.

    ``metrics_path`` is a folder of metrics rows with ``arrived_at``. Each file is one trigger.
    Both folders get an end mark, after which no notice waits any more.
    """
    use_utc(spark)
    base = run_dir(spark, "patient-reports")
    for step in ("streams", "ends"):  # the second goes on from the checkpoint
        if step == "ends":
            write_end_marks(spark, notices.path, metrics_path)
        rows = spark.readStream.schema(ARRIVING_METRICS).option("maxFilesPerTrigger", "1").parquet(metrics_path)
        run_patient_reports(read_topic_stream(spark, notices, 1), rows, base, state_partitions=few_state_partitions(spark))
    return read_answers(spark, base)


def store_and_notify_batches_of(spark: SparkSession, topic: Topic) -> DataFrame:
    """Per micro-batch: revisions, rows newly stored, notifications, and the windows spanned."""
    base = metrics_stream_to_end(spark, topic, max_files_per_trigger=1)
    revisions = read_revisions(spark, f"{base}/metrics", f"{base}/notices")
    spans = revisions.groupBy("batch_id").agg(
        F.sum("nr_of_events").alias("events_in_revisions"),
        F.min("start_event_time").alias("first_window"),
        F.max("end_event_time").alias("last_window"),
    )
    stats = read_batches(spark, f"{base}/stats", BATCH_STATS_SCHEMA).select(
        "batch_id", "revisions", "stored", "notices"
    )
    return stats.join(spans, "batch_id", "left").orderBy("batch_id")


def stream_log_folder_metrics_of(spark: SparkSession, log_folder: str) -> DataFrame:
    """Hourly window metrics of a folder of CSV logs, streamed as files land."""
    use_utc(spark)
    base = run_dir(spark, "log-folder-stream")
    table, notices, checkpoint = f"{base}/metrics", f"{base}/notices", f"{base}/checkpoint"
    create_metrics_table(spark, table)
    spark.createDataFrame([], LOG_TEXT_SCHEMA).write.parquet(f"{base}/lines/empty")
    for _ in range(2):
        parse_arriving_logs(spark, log_folder, f"{base}/lines", f"{base}/parsed")
        lines = spark.readStream.schema(LOG_TEXT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/lines")
        run_log_folder_stream(
            lines, table, notices, checkpoint, state_partitions=few_state_partitions(spark)
        ).awaitTermination()
    return latest_metrics(read_metrics_table(spark, table).select(*METRICS_COLS))


def replay_log_to_reports(spark: SparkSession, tables_dir: str, seconds: int = 86400) -> DataFrame:
    """Replay the log ``seconds`` of event time at a time, and report every stored version.

    Each slice is published to the event topic and streamed to its end before the
    next one, so its windows are stored and announced with their totals so far.
    The reports, also written as text, are rendered from the version that each
    announcement names. Lines without a valid time stay aside in a quarantine.
    """
    use_utc(spark)
    base = run_dir(spark, "replay")
    topic, table, notices = Topic(path=f"{base}/topic"), f"{base}/metrics", f"{base}/notices"
    sliced = slice_lines(shop_log(spark, tables_dir), seconds)
    in_order = sliced.repartitionByRange("slice", "line_no").sortWithinPartitions("slice", "line_no")
    render_log_messages(in_order, keep=("slice",)).write.partitionBy("slice").parquet(f"{base}/slices")
    lines = spark.read.schema("line_no long, value string, slice long").parquet(f"{base}/slices")
    lines.where(F.col("slice").isNull()).write.parquet(f"{base}/quarantine")

    create_outputs(spark, table, notices)
    timed = lines.where(F.col("slice").isNotNull())
    for number in sorted(r["slice"] for r in timed.select("slice").distinct().collect()):
        messages = topic_messages(timed.where(F.col("slice") == number))
        write_messages(messages.drop("line_no"), topic)
        run_metrics_stream(
            read_topic_stream(spark, topic),
            table,
            f"{notices}/slice={number}",
            f"{base}/checkpoint",
            size_seconds=seconds,
            lateness_seconds=seconds,
            # A slice meets two windows at most, whatever its number of lines.
            state_partitions=2,
        ).awaitTermination()

    versions = read_revisions(spark, table, notices, by=("slice", "batch_id"))
    reports = versions.select("slice", *METRICS_KEY, render_report(*[F.col(c) for c in METRICS_COLS]).alias("report"))
    reports.write.parquet(f"{base}/reports")
    written = spark.read.parquet(f"{base}/reports")
    written.select("report").write.text(f"{base}/text")
    return written


def report_stream_to_end(
    spark: SparkSession,
    notices: Topic,
    metrics_path: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
    by_date: bool = False,
) -> str:
    """Run the report stream over everything in ``notices``; return its output folder.

    ``by_date``: the metrics table is partitioned by date, so a trigger opens only the days it needs.
    """
    use_utc(spark)
    base = base or run_dir(spark, "report-stream")
    source = read_topic_stream(spark, notices, max_files_per_trigger)
    run_report_stream(source, metrics_path, f"{base}/out", f"{base}/checkpoint", by_date=by_date).awaitTermination()
    return base


def report_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and text (report, warning or NULL) of every notice on the topic."""
    base = report_stream_to_end(
        spark, _table_topic(tables_dir, "metric_notices"), table_path(tables_dir, "metric_versions")
    )
    # A restart from the checkpoint must not repeat a notice.
    report_stream_to_end(
        spark, _table_topic(tables_dir, "metric_notices"), table_path(tables_dir, "metric_versions"), base
    )
    return read_outcomes(spark, f"{base}/out")


__all__ = [
    "stream_window_metrics",
    "report_notifications",
    "replay_log_to_reports",
    "once_only_window_metrics",
    "shopper_visits",
    "closed_window_feed_of",
    "stream_metric_versions_of",
    "live_hourly_totals_of",
    "patient_notification_reports_of",
    "store_and_notify_batches_of",
    "stream_log_folder_metrics_of",
    "report_stream_to_end",
]
