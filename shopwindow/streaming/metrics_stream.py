"""The main streaming job: topic -> decode -> watermark -> 60 s windows -> store + notify.

Each trigger emits the cumulative totals of every window it touched (update
mode), so tolerated late data yields a new revision of a window. The
``foreachBatch`` sink computes a batch once (persisted), appends its revisions
to the metrics table idempotently on (start, end, nr_of_events), and only then
publishes one notification per revision. On a file topic the notifications of a
batch go to a folder named after the batch id and are overwritten on replay, so a
restart from the checkpoint neither loses nor duplicates anything. A Kafka topic
gets them at least once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopwindow.functions.encode import decode_notification, encode_notification
from shopwindow.functions.text import message_text
from shopwindow.operators.decode import decode_messages, log_events
from shopwindow.operators.versions import distinct_versions
from shopwindow.operators.windows import window_metrics
from shopwindow.schemas import METRICS_COLS, METRICS_KEY, TOPIC_SCHEMA
from shopwindow.sources.metrics_store import append_metrics_idempotent, create_metrics_table, read_metrics_table
from shopwindow.sources.topics import Topic, write_messages


def notice_messages(rows: DataFrame, batch_id: int) -> DataFrame:
    """Notifications of one batch as topic messages: partition, offset, broker_time, value.

    A message's partition is the task that wrote it and its offset is the
    batch id (high 32 bits) plus its position in that task, so offsets rise
    from batch to batch and a replayed batch gets the same offsets again.
    """
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return rows.select(
        part.alias("partition"),
        (F.shiftleft(F.lit(batch_id).cast("long"), 32) + position).alias("offset"),
        F.current_timestamp().alias("broker_time"),
        encode_notification(*[F.col(k) for k in METRICS_KEY]).cast("binary").alias("value"),
    )


def publish_notices(rows: DataFrame, batch_id: int, notices: str | Topic) -> None:
    """Send one notification per row to a folder or topic."""
    topic = notices if isinstance(notices, Topic) else Topic(path=notices)
    messages = notice_messages(rows, batch_id)
    if topic.is_kafka:
        write_messages(messages.select("value"), topic)
    else:
        write_messages(messages, replace(topic, path=f"{topic.path}/batch_id={batch_id}"), "overwrite")


BATCH_STATS_SCHEMA = "revisions long, stored long, notices long"


def create_outputs(spark: SparkSession, table: str, notices: str, stats: str | None = None) -> None:
    """Empty outputs of the stream, so that they can be read before anything was emitted."""
    create_metrics_table(spark, table)
    schemas = {notices: T.StructType(list(TOPIC_SCHEMA)), stats: T.StructType.fromDDL(BATCH_STATS_SCHEMA)}
    for path, schema in schemas.items():
        if path:
            empty = spark.createDataFrame([], schema.add("batch_id", "long"))
            empty.write.mode("append").partitionBy("batch_id").parquet(path)


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType | str, by: tuple[str, ...] = ("batch_id",)
) -> DataFrame:
    """Rows that the sink wrote batch by batch, with the numbers in their folders' names."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    numbers = [T.StructField(name, T.LongType()) for name in by]
    return spark.read.schema(T.StructType([*fields, *numbers])).parquet(path)


def store_and_notify(
    table: str, notices: str | Topic, stats: str | None = None
) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: metrics table first, then the notifications.

    With ``stats``, one row per batch records how many revisions it carried,
    how many of them were newly stored (0 when a replay finds them stored)
    and how many notifications went out.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*METRICS_COLS).persist()
        try:
            revisions = rows.count()
            if revisions == 0:
                return
            stored = append_metrics_idempotent(spark, rows, table)
            publish_notices(rows, batch_id, notices)
            if stats:
                spark.createDataFrame([(revisions, stored, revisions)], BATCH_STATS_SCHEMA).coalesce(
                    1
                ).write.mode("overwrite").parquet(f"{stats}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return sink


def start_with_partitions(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    """Start a query whose shuffle and state partitions are ``partitions``.

    A stream copies the session settings when it starts and keeps its state
    partition count in the checkpoint from then on, so the setting is applied
    only around ``start`` and the caller's session is left as it was.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_window_stream(
    windows: DataFrame,
    table: str,
    notices: str | Topic,
    checkpoint: str,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    stats: str | None = None,
) -> StreamingQuery:
    """Start an update-mode window aggregate into the store-and-notify sink.

    Without ``processing_time`` the query consumes what is available and stops
    (``availableNow``); otherwise it runs on that trigger interval.
    """
    writer = (
        windows.writeStream.outputMode("update")
        .foreachBatch(store_and_notify(table, notices, stats))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(writer, windows.sparkSession, state_partitions)


def run_metrics_stream(
    messages: DataFrame,
    table: str,
    notices: str | Topic,
    checkpoint: str,
    size_seconds: int = 60,
    lateness_seconds: int = 60,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    stats: str | None = None,
) -> StreamingQuery:
    """Event-topic stream to stored, announced window revisions."""
    windows = window_metrics(decode_messages(messages), size_seconds, lateness_seconds)
    return start_window_stream(
        windows, table, notices, checkpoint, processing_time, state_partitions, stats
    )


def run_log_folder_stream(
    log_lines: DataFrame,
    table: str,
    notices: str | Topic,
    checkpoint: str,
    size_seconds: int = 3600,
    lateness_seconds: int = 3600,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """A stream of CSV log rows (nine text fields) to stored window revisions."""
    windows = window_metrics(log_events(log_lines), size_seconds, lateness_seconds)
    return start_window_stream(
        windows, table, notices, checkpoint, processing_time, state_partitions
    )


def read_revisions(
    spark: SparkSession, table: str, notices: str, by: tuple[str, ...] = ("batch_id",)
) -> DataFrame:
    """Every revision the stream announced, with its batch id and stored measures."""
    announced = read_batches(spark, notices, TOPIC_SCHEMA, by).select(
        *by, decode_notification(message_text(F.col("value"))).alias("_k")
    )
    keys = announced.select(*by, *[F.col(f"_k.{k}").alias(k) for k in METRICS_KEY])
    stored = distinct_versions(read_metrics_table(spark, table).select(*METRICS_COLS))
    return keys.join(stored, METRICS_KEY, "inner").select(*by, *METRICS_COLS)
