"""Window metrics that count an event once, however often its message was delivered.

Messages with equal values are deliveries of one event. Each message gives the
state store two keys of its window: the digest of its value, new only for the
first delivery, and its own place in the topic, always new. What passes is counted
per window and trigger, and the counts of all triggers add up. Both keys are
forgotten, and further messages are dropped, once the watermark closes the window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators.decode import decode_messages
from shopwindow.operators.windows import measure_columns
from shopwindow.schemas import MEASURES, WINDOW_COLS
from shopwindow.streaming.metrics_stream import start_with_partitions

COUNTS = [*MEASURES, "repeats"]
COUNTS_SCHEMA = ", ".join([*[f"{c} timestamp" for c in WINDOW_COLS], *[f"{c} long" for c in COUNTS], "batch_id long"])


def first_deliveries(messages: DataFrame, size_seconds: int, lateness_seconds: int) -> DataFrame:
    """A row for each event and one for each message (``event_type`` and the like are NULL), with its window."""
    decoded = decode_messages(messages.withColumn("digest", F.unhex(F.sha2("value", 256))), ("digest",))
    fields = ("event_type", "product_id", "price_cents")
    event = F.struct(F.col("digest").alias("key"), F.lit(False).alias("delivery"), *fields)
    place = F.concat_ws(":", "partition", "offset").cast("binary")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(fields, ("string", "string", "long"))]
    delivery = F.struct(place.alias("key"), F.lit(True).alias("delivery"), *nothing)
    keyed = decoded.select("event_time", F.explode(F.array(event, delivery)).alias("row"))
    timed = keyed.withWatermark("event_time", f"{lateness_seconds} seconds")
    # With the window as a key, a message counts for as long as its window is open.
    return timed.select(F.window("event_time", f"{size_seconds} seconds").alias("window"), "row.*").dropDuplicates(
        ["window", "delivery", "key"]
    )


def keep_counts(path: str) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: what the trigger adds to each window; a repeated trigger replaces its own rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        repeats = F.count_if("delivery") - F.count_if(~F.col("delivery"))
        counts = batch.groupBy("window").agg(*measure_columns(), repeats.alias("repeats"))
        bounds = [F.col("window.start").alias(WINDOW_COLS[0]), F.col("window.end").alias(WINDOW_COLS[1])]
        counts.select(*bounds, *COUNTS).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return sink


def run_once_only_stream(
    messages: DataFrame, folder: str, size_seconds: int = 60, lateness_seconds: int = 60, state_partitions: int | None = None
) -> None:
    """Take in what the event topic holds, and add it to the counts under ``folder``."""
    spark = messages.sparkSession
    rows = first_deliveries(messages, size_seconds, lateness_seconds)
    writer = rows.writeStream.foreachBatch(keep_counts(f"{folder}/counts"))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_partitions(writer, spark, state_partitions).awaitTermination()


def read_once_only(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's measures over different events, and how many of its messages were repeats."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")
    return counts.groupBy(*WINDOW_COLS).agg(*[F.sum(c).alias(c) for c in COUNTS])
