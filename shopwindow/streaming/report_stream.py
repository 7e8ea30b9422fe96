"""The report job as a stream: notices -> decode -> resolve -> report or warning.

Each trigger re-reads the metrics table, so a lookup sees every row stored up
to then. Rejected notices go to a quarantine folder and consumption goes on.
Outputs of a batch are written under its batch id with overwrite, so a replay
after a restart writes the same rows again instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwindow.functions.times import utc_date
from shopwindow.operators.notices import decode_notices, malformed_notices, notice_outcomes
from shopwindow.schemas import METRICS_COLS, METRICS_SCHEMA
from shopwindow.sources.metrics_store import stored_rows_of_dates

OUTCOME_SCHEMA = "partition int, offset long, status string, text string"


def _stored_metrics(spark: SparkSession, metrics_path: str, decoded: DataFrame, by_date: bool) -> DataFrame:
    """The stored rows a batch of notices can name, read fresh for this trigger.

    Of a table partitioned by date only the days that the notices name are listed and read; a
    plain table is read for the batch's range of window starts, which Parquet
    row-group statistics can skip over.
    """
    valid = decoded.where(F.col("valid"))
    if by_date:
        days = valid.select(utc_date(F.col("start_event_time")).alias("window_date")).distinct()
        dates = [r["window_date"] for r in days.collect()]
        return stored_rows_of_dates(spark, metrics_path, dates).select(*METRICS_COLS)
    span = valid.agg(
        F.min(F.unix_micros("start_event_time")).alias("lo"),
        F.max(F.unix_micros("start_event_time")).alias("hi"),
    ).first()
    stored = spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)
    if span is None or span["lo"] is None:
        return stored.where(F.lit(False))
    # Constant bounds fold into literals that reach the Parquet scan.
    lo, hi = F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"]))
    return stored.where(F.col("start_event_time").between(lo, hi))


def resolve_and_render(metrics_path: str, out: str, by_date: bool = False) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: quarantine, outcomes, then report and warning text."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_notices(batch).persist()
        try:
            malformed_notices(decoded).write.mode("overwrite").parquet(
                f"{out}/quarantine/batch_id={batch_id}"
            )
            outcomes = notice_outcomes(decoded, _stored_metrics(spark, metrics_path, decoded, by_date))
            outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/batch_id={batch_id}")
        finally:
            decoded.unpersist()
        written = spark.read.parquet(f"{out}/outcomes/batch_id={batch_id}")
        written.where(F.col("text").isNotNull()).select("text").write.mode("overwrite").text(
            f"{out}/text/batch_id={batch_id}"
        )

    return sink


def run_report_stream(
    notices: DataFrame,
    metrics_path: str,
    out: str,
    checkpoint: str,
    processing_time: str | None = None,
    by_date: bool = False,
) -> StreamingQuery:
    """Consume notices and write outcomes, report text and the quarantine under ``out``.

    ``by_date``: the metrics table is partitioned by ``window_date``.
    """
    writer = notices.writeStream.foreachBatch(resolve_and_render(metrics_path, out, by_date)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """partition, offset, status and text of every consumed notice."""
    return spark.read.schema(OUTCOME_SCHEMA + ", batch_id long").parquet(f"{out}/outcomes").select(
        "partition", "offset", "status", "text"
    )
