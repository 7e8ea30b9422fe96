"""Hourly totals that follow the window stream: revised windows are corrected, not counted again.

Each trigger emits new versions of windows. The sink takes the difference to the
version before and adds it to the hour's stored total, so no earlier trigger is
counted again. Versions and totals are kept by day and by trigger: a trigger
reads only the days that it touches, and only what earlier triggers wrote, so one
that is repeated after a restart writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.functions.times import bucket_start
from shopwindow.operators.decode import decode_messages
from shopwindow.operators.windows import window_metrics
from shopwindow.schemas import MEASURES, METRICS_COLS, STORED_METRICS_SCHEMA, WINDOW_COLS
from shopwindow.session import path_exists
from shopwindow.sources.metrics_store import DATE_COL, stored_rows_of_dates, touched_dates, with_window_date
from shopwindow.streaming.metrics_stream import start_with_partitions


def _newest_before(spark: SparkSession, path: str, dates: list, batch_id: int) -> DataFrame:
    """Each window's last row from a trigger before ``batch_id``, with measures in a struct ``before``."""
    rows = stored_rows_of_dates(spark, path, dates)
    if "batch_id" not in rows.columns:  # nothing is stored yet
        rows = rows.withColumn("batch_id", F.lit(None).cast("long"))
    earlier = rows.where(F.col("batch_id") < batch_id)
    return earlier.groupBy(*WINDOW_COLS).agg(F.max_by(F.struct(*MEASURES), "batch_id").alias("before"))


def _keep(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a trigger's rows; writing them again changes nothing."""
    numbered = with_window_date(rows).withColumn("batch_id", F.lit(batch_id))
    options = numbered.hint("rebalance", DATE_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    options.partitionBy(DATE_COL, "batch_id").parquet(path)


def keep_totals(versions: str, totals: str, seconds: int = 3600) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: corrects the totals in buckets of ``seconds`` by what changed in the windows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*METRICS_COLS).persist()
        try:
            dates = touched_dates(with_window_date(new))
            if not dates:
                return
            compared = new.join(_newest_before(spark, versions, dates, batch_id), WINDOW_COLS, "left")
            start = bucket_start(F.col("start_event_time"), seconds)
            changes = compared.groupBy(start.alias("start_event_time")).agg(
                *[F.sum(F.col(m) - F.coalesce(F.col(f"before.{m}"), F.lit(0))).alias(m) for m in MEASURES]
            )
            end = F.col("start_event_time") + F.make_dt_interval(secs=F.lit(seconds))
            changed = changes.withColumn("end_event_time", end).join(_newest_before(spark, totals, dates, batch_id), WINDOW_COLS, "left")
            sums = [(F.col(m) + F.coalesce(F.col(f"before.{m}"), F.lit(0))).alias(m) for m in MEASURES]
            _keep(changed.select(*WINDOW_COLS, *sums), totals, batch_id)
            _keep(new, versions, batch_id)
        finally:
            new.unpersist()

    return sink


def run_totals_stream(
    messages: DataFrame, folder: str, size_seconds: int = 60, lateness_seconds: int = 60, state_partitions: int | None = None
) -> None:
    """Take in what the event topic holds, and keep the hourly totals under ``folder`` current."""
    spark = messages.sparkSession
    windows = window_metrics(decode_messages(messages), size_seconds, lateness_seconds)
    writer = windows.writeStream.outputMode("update").foreachBatch(keep_totals(f"{folder}/versions", f"{folder}/totals"))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_partitions(writer, spark, state_partitions).awaitTermination()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """batch_id, hour and the measures: each hour's total after every trigger that changed it."""
    schema = T.StructType([*STORED_METRICS_SCHEMA, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, f"{folder}/totals"):  # no trigger had a window
        return spark.createDataFrame([], schema).select("batch_id", F.col("start_event_time").alias("hour"), *MEASURES)
    return spark.read.schema(schema).parquet(f"{folder}/totals").select("batch_id", F.col("start_event_time").alias("hour"), *MEASURES)
