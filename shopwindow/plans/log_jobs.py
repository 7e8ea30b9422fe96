"""Batch jobs over the CSV event log (``shop_log``, one row per log line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.functions.money import price_to_cents as cents_of
from shopwindow.functions.times import parse_event_time as time_of
from shopwindow.operators import audits
from shopwindow.operators.decode import decode_log_events as typed_log, log_events
from shopwindow.operators.replay import render_log_messages, slice_lines, slice_sizes, topic_messages
from shopwindow.operators.series import HOURLY_LABELS, gap_filled_window_metrics, hourly_rollup, hourly_series, labelled
from shopwindow.operators.sessions import daily_funnel, visitor_summaries, visitors_by_period as merged_visitors
from shopwindow.operators.windows import window_metrics
from shopwindow.schemas import LOG_FIELDS, SHOP_LOG_SCHEMA
from shopwindow.session import path_exists, run_dir, use_utc
from shopwindow.sources.event_log import scan_event_log
from shopwindow.sources.tables import shop_log
from shopwindow.sources.topics import Topic, write_messages

# Replay slices carry four hours of event time each.
SLICE_SECONDS = 14400


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's time, when written exactly as 'yyyy-MM-dd HH:mm:ss UTC'."""
    use_utc(spark)
    return shop_log(spark, tables_dir).select("line_no", time_of(F.col("event_time")).alias("event_time"))


def price_to_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's price as exact 64-bit cents (NULL when not a plain number)."""
    return shop_log(spark, tables_dir).select("line_no", cents_of(F.col("price")).alias("price_cents"))


def decode_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log rows: time, type, product, cents and session."""
    use_utc(spark)
    return typed_log(shop_log(spark, tables_dir))


def filter_event_type(spark: SparkSession, tables_dir: str, event_type: str = "purchase") -> DataFrame:
    """Log rows of exactly one event type (case and white space matter)."""
    return (
        shop_log(spark, tables_dir)
        .where(F.col("event_type") == F.lit(event_type))
        .select("line_no", "event_time", "price")
    )


def log_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five window measures of the log per one-hour window."""
    use_utc(spark)
    return window_metrics(log_events(shop_log(spark, tables_dir)), 3600)


def hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour (type neither NULL nor ''), gap-filled over the log's own hours."""
    use_utc(spark)
    return hourly_series(shop_log(spark, tables_dir), "number_of_events")


def hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'view' rows per UTC hour, gap-filled between the first and last hour with a view."""
    use_utc(spark)
    return hourly_series(shop_log(spark, tables_dir), "number_of_items_viewed")


def hourly_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'cart' rows per UTC hour, gap-filled between the first and last hour with one."""
    use_utc(spark)
    return hourly_series(shop_log(spark, tables_dir), "number_of_items_put_in_cart")


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and their exact value per UTC hour, gap-filled over the purchase hours."""
    use_utc(spark)
    return hourly_series(shop_log(spark, tables_dir), "number_of_items_sold")


def hourly_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five hourly series; also written as a labelled CSV report in hour order."""
    use_utc(spark)
    report = hourly_rollup(shop_log(spark, tables_dir))
    out = run_dir(spark, "hourly-report")
    # Sorted output: Spark writes range-partitioned files in ascending hour order.
    labelled(report).write.option("header", "true").csv(out)
    renamed = {v: k for k, v in HOURLY_LABELS.items()}
    back = spark.read.schema(
        "`Hour` timestamp, `Number of events` long, `Number of items viewed` long, "
        "`Number of items put in cart` long, `Number of items sold` long, "
        "`Value of items sold` decimal(20,2)"
    ).option("header", "true").csv(out)
    return back.withColumnsRenamed(renamed).orderBy("hour")


def replay_log_in_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the log into four-hour replay slices; lines without a time go to quarantine.

    One pass writes the lines partitioned by slice (``slice=0``, ``slice=1``,
    ...) with the lines that have no valid time set aside in
    ``slice=quarantine``. Returns each line's slice, NULL for the quarantine.
    """
    use_utc(spark)
    sliced = slice_lines(shop_log(spark, tables_dir), SLICE_SECONDS)
    out = run_dir(spark, "replay-slices")
    part = F.coalesce(F.col("slice").cast("string"), F.lit("quarantine"))
    sliced.select("line_no", *LOG_FIELDS, part.alias("slice")).write.partitionBy("slice").parquet(out)
    # Read the partition value as text, whatever the folders look like.
    schema = T.StructType(SHOP_LOG_SCHEMA.fields + [T.StructField("slice", T.StringType())])
    back = spark.read.schema(schema).parquet(out)
    slice_no = F.when(F.col("slice") != F.lit("quarantine"), F.col("slice").cast("long"))
    return back.select("line_no", slice_no.alias("slice"))


def replay_slice_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and event-time span of each four-hour replay slice."""
    use_utc(spark)
    return slice_sizes(slice_lines(shop_log(spark, tables_dir), SLICE_SECONDS))


def out_of_order_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose time is earlier than the latest time of an earlier line."""
    use_utc(spark)
    return audits.out_of_order_lines(spark, shop_log(spark, tables_dir))


def price_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices whose point-deleted reading would give the wrong cents."""
    return audits.price_format_audit(shop_log(spark, tables_dir))


def publish_event_log(
    spark: SparkSession, log_path: str, topic: Topic, partitions: int | None = None
) -> DataFrame:
    """Read CSV log files and publish each line as a keyless JSON-quoted message.

    File order survives: the log is range-partitioned on line number into
    ``partitions`` topic partitions (by default the session's shuffle
    partitions; a Kafka topic needs at least that many) and sorted inside
    each, so each partition carries consecutive lines in order. Returns the
    published messages.
    """
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = scan_event_log(spark, log_path)
    ordered = render_log_messages(log).repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
    messages = topic_messages(ordered)
    write_messages(messages, topic)
    published = messages if topic.is_kafka else spark.read.parquet(topic.path)
    return published.select("line_no", F.col("value").cast("string").alias("value"))


def daily_session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: shopping sessions, and how many viewed, put in cart, bought or left a cart."""
    use_utc(spark)
    return daily_funnel(typed_log(shop_log(spark, tables_dir)))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or far fewer events than is usual at that time of day."""
    return audits.unusual_hours(gap_filled_window_metrics(log_window_metrics(spark, tables_dir), 3600))


def visitors_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors per hour and day, merged from summaries that are stored for each minute."""
    use_utc(spark)
    folder = run_dir(spark, "visitor-summaries")
    summaries = visitor_summaries(shop_log(spark, tables_dir))
    summaries.write.parquet(folder)
    return merged_visitors(spark.read.schema(summaries.schema).parquet(folder))


def publish_slices(lines: DataFrame, folder: str, per_write: int = 30, most: int | None = None) -> int:
    """Publish rendered ``lines`` (line_no, slice, value) to a topic folder, in ascending order of slice.

    ``per_write`` slices are written at a time, to a folder of their own that
    counts once it is complete. What is complete is not published again, so a run
    that was stopped, by a failure or after ``most`` writes, is simply started
    again. Returns the number of writes. Lines without a slice are left aside.
    """
    spark, writes = lines.sparkSession, 0
    part = F.floor(F.col("slice") / per_write)
    for number in sorted(r[0] for r in lines.where("slice is not null").select(part).distinct().collect()):
        target = f"{folder}/part={number}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            continue
        if writes == most:
            break
        now = lines.where(F.col("slice").between(number * per_write, (number + 1) * per_write - 1))
        in_order = now.repartitionByRange("slice", "line_no").sortWithinPartitions("slice", "line_no")
        topic_messages(in_order, keep=("slice",)).write.mode("overwrite").parquet(target)
        writes += 1
    return writes


def resumable_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the log slice by slice, stopped after half of the writes and started again."""
    use_utc(spark)
    base = run_dir(spark, "resumable-replay")
    rendered = render_log_messages(slice_lines(shop_log(spark, tables_dir), SLICE_SECONDS), keep=("slice",))
    rendered.repartitionByRange("slice", "line_no").write.partitionBy("slice").parquet(f"{base}/slices")
    lines = spark.read.schema("line_no long, value string, slice long").parquet(f"{base}/slices")
    for most in (3, None):
        publish_slices(lines, f"{base}/topic", most=most)
    schema = "line_no long, slice long, value binary, part long"
    if not path_exists(spark, f"{base}/topic"):  # a log without a valid time
        return spark.createDataFrame([], "line_no long, slice long, value string")
    return spark.read.schema(schema).parquet(f"{base}/topic").select("line_no", "slice", F.col("value").cast("string").alias("value"))


def published_log_differences(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages that a topic lacks, repeats or holds altered, given the ``log`` it was published from."""
    return audits.published_differences(render_log_messages(log), messages.select(F.col("value").cast("string").alias("value")))
