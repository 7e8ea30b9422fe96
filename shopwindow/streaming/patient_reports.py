"""Reports that wait: a notice can come before the metrics row that it names.

Notices and stored rows are two streams, joined on the window key. A notice waits in
the join's state until its row arrives or its patience is over; then it is answered by
a report or by one warning. State goes as event time passes: notices when their patience
is over, and rows, of which there are a few a minute however many events they count, by
``kept_seconds`` if that is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.functions.reports import render_orphan_warning, render_report
from shopwindow.operators.notices import decode_notices
from shopwindow.schemas import METRICS_COLS, METRICS_KEY, METRICS_SCHEMA, TOPIC_SCHEMA
from shopwindow.streaming.metrics_stream import start_with_partitions

#: The metrics columns and the time at which the row arrived.
ARRIVING_METRICS = T.StructType([*METRICS_SCHEMA, T.StructField("arrived_at", T.TimestampType())])
ANSWERS_SCHEMA = "partition int, offset long, status string, answered_at timestamp, text string"
#: Nothing arrives later; an end mark of this time lets every other notice run out of patience.
END_OF_STREAM = "9000-01-01 00:00:00"
MARK = '{"start_event_time":"9000-01-01T00:00:00.000Z","end_event_time":"9000-01-01T00:00:00.000Z","nr_of_events":0}'


def answered_notices(
    notices: DataFrame, metrics: DataFrame, patience_seconds: int = 900, lateness_seconds: int = 60, kept_seconds: int | None = None
) -> DataFrame:
    """Every notice once: ``status`` report, orphan or rejected, ``answered_at`` and ``text``.

    ``notices`` is a topic, ``metrics`` has ``ARRIVING_METRICS``; both can be streams, each in
    order of arrival but for ``lateness_seconds``. A report needs a row with exactly the named
    key that arrives at most ``patience_seconds`` after the notice, or at any time before it
    (with ``kept_seconds``: at most so long before). Of rows with one key and arrival the one with the
    greatest other measures counts. Rejected notices keep their payload as ``text``.
    """
    # A file of notices can arrive as one task's input; decoding is most of the work, so it is dealt out first.
    decoded = decode_notices(notices.repartition("partition", "offset"))
    asked = decoded.withWatermark("broker_time", f"{lateness_seconds} seconds").alias("asked")
    measures = F.struct(*[c for c in METRICS_COLS if c not in METRICS_KEY])
    arriving = metrics.withWatermark("arrived_at", f"{lateness_seconds} seconds")
    stored = arriving.groupBy(*METRICS_KEY, "arrived_at").agg(F.max(measures).alias("measures")).alias("stored")

    matches = F.col("asked.valid") & F.expr(f"stored.arrived_at <= asked.broker_time + interval {patience_seconds} seconds")
    if kept_seconds is not None:
        matches &= F.expr(f"stored.arrived_at >= asked.broker_time - interval {kept_seconds} seconds")
    for key in METRICS_KEY:
        matches &= F.col(f"asked.{key}") == F.col(f"stored.{key}")

    found, valid = F.col("stored.arrived_at").isNotNull(), F.col("asked.valid")
    row = [F.col(f"asked.{c}" if c in METRICS_KEY else f"measures.{c}") for c in METRICS_COLS]
    warning = render_orphan_warning(F.col("asked.start_event_time"), F.col("asked.end_event_time"))
    given_up = F.col("asked.broker_time") + F.expr(f"interval {patience_seconds} seconds")
    return asked.join(stored, matches, "left").select(
        "partition",
        "offset",
        F.when(~valid, "rejected").when(found, "report").otherwise("orphan").alias("status"),
        F.when(~valid, F.col("asked.broker_time"))
        .when(found, F.greatest("asked.broker_time", "stored.arrived_at"))
        .otherwise(given_up)
        .alias("answered_at"),
        F.when(~valid, F.col("asked.text")).when(found, render_report(*row)).otherwise(warning).alias("text"),
    )


def write_answers(folder: str) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: answers, their text, and rejected notices aside; a repeated batch replaces itself."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        place = f"batch_id={batch_id}"
        batch = batch.persist()
        try:
            answers = batch.where("status != 'rejected'")
            batch.where("status = 'rejected'").write.mode("overwrite").parquet(f"{folder}/quarantine/{place}")
            answers.select("text").write.mode("overwrite").text(f"{folder}/text/{place}")
            answers.write.mode("overwrite").parquet(f"{folder}/answers/{place}")
        finally:
            batch.unpersist()

    return sink


def write_end_marks(spark: SparkSession, notices_path: str, metrics_path: str) -> None:
    """Tell the streams that read these folders that both have ended.

    The marks have whole keys, since Spark skips rows without one before the watermark sees them, but different ones.
    """
    at = F.to_timestamp(F.lit(END_OF_STREAM))
    known = {"broker_time": at, "value": F.lit(MARK).cast("binary")}
    known |= {"arrived_at": at, "start_event_time": at, "end_event_time": at, "nr_of_events": F.lit(-1)}
    for path, schema in ((notices_path, TOPIC_SCHEMA), (metrics_path, ARRIVING_METRICS)):
        mark = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        spark.range(1).coalesce(1).select(*mark).write.mode("append").parquet(path)


def run_patient_reports(notices: DataFrame, metrics: DataFrame, folder: str, state_partitions: int | None = None) -> None:
    """Take in what both streams hold, and write the notices that are answered by then under ``folder``."""
    writer = answered_notices(notices, metrics).writeStream.outputMode("append").foreachBatch(write_answers(folder))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_partitions(writer, notices.sparkSession, state_partitions).awaitTermination()


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and warnings so far: partition, offset, status, answered_at and text."""
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{folder}/answers").select("partition", "offset", "status", "answered_at", "text")
