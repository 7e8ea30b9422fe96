"""A feed of final windows: each once, when it closes, and quiet windows as zeros.

The window aggregate hands a window over when the watermark passes its end. Windows
without events are filled in between two others. So that quiet windows come out on
time as well, each message also touches, without being counted, the last window
that its own event time closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.operators.decode import decode_messages
from shopwindow.operators.windows import measure_columns
from shopwindow.schemas import MEASURES, METRICS_COLS, METRICS_SCHEMA, WINDOW_COLS
from shopwindow.session import path_exists
from shopwindow.streaming.metrics_stream import start_with_partitions


def closing_windows(events: DataFrame, size_seconds: int, lateness_seconds: int) -> DataFrame:
    """Window start in epoch seconds, the measures, and ``messages``: 0 for a window that was only touched."""
    fields = ("event_type", "product_id", "price_cents")
    event = F.struct("event_time", F.lit(True).alias("counted"), *fields)
    closed = F.col("event_time") - F.make_dt_interval(secs=F.lit(size_seconds + lateness_seconds))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(fields, ("string", "string", "long"))]
    touch = F.struct(closed.alias("event_time"), F.lit(False).alias("counted"), *nothing)
    timed = events.select(F.inline(F.array(event, touch))).withWatermark("event_time", f"{lateness_seconds} seconds")
    windows = timed.groupBy(F.window("event_time", f"{size_seconds} seconds").alias("window"))
    totals = windows.agg(*measure_columns(), F.count_if("counted").alias("messages"))
    return totals.select(F.unix_seconds("window.start").alias("start"), *MEASURES, "messages")


def feed_without_gaps(path: str, size_seconds: int) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: the windows closed by a trigger, from where the trigger before left off."""
    reached: dict[str, int | None] = {}

    def fed_before(spark: SparkSession, batch_id: int) -> int | None:
        """End of the last window from earlier triggers; read from the feed after a start only."""
        if not reached:
            reached["end"] = None
            if path_exists(spark, path):
                earlier = read_feed(spark, path, numbered=True).where(F.col("batch_id") < batch_id)
                reached["end"] = earlier.agg(F.max(F.unix_seconds(WINDOW_COLS[1]))).first()[0]
        return reached["end"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.persist()
        try:
            first_counted = F.min(F.when(F.col("messages") > 0, F.col("start")))
            first, last = closed.agg(first_counted, F.max("start")).first()
            begin = fed_before(spark, batch_id)
            begin = first if begin is None else begin
            if begin is None or last is None:
                return
            starts = spark.range(begin, last + size_seconds, size_seconds).withColumnRenamed("id", "start")
            rows = starts.join(closed, "start", "left").select(
                F.timestamp_seconds("start").alias(WINDOW_COLS[0]),
                F.timestamp_seconds(F.col("start") + size_seconds).alias(WINDOW_COLS[1]),
                *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES],
            )
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            reached["end"] = last + size_seconds
        finally:
            closed.unpersist()

    return sink


def run_closed_window_feed(
    messages: DataFrame, folder: str, size_seconds: int = 60, lateness_seconds: int = 60, state_partitions: int | None = None
) -> None:
    """Take in what the event topic holds, and feed the windows that it closes to ``folder``."""
    windows = closing_windows(decode_messages(messages), size_seconds, lateness_seconds)
    writer = windows.writeStream.outputMode("append").foreachBatch(feed_without_gaps(f"{folder}/feed", size_seconds))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_partitions(writer, messages.sparkSession, state_partitions).awaitTermination()


def read_feed(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """The windows fed so far; ``numbered`` adds the trigger (``batch_id``) that closed each."""
    if not path_exists(spark, path):  # no window has closed yet
        return spark.createDataFrame([], METRICS_SCHEMA)
    schema = T.StructType([*METRICS_SCHEMA, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*METRICS_COLS, *(["batch_id"] if numbered else []))
