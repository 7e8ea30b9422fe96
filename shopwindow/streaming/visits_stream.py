"""Shoppers' visits, followed live: a visit ends when its user was quiet for a while.

Session windows keep one row of state for each open visit. An ended visit goes to a
Parquet table once. A log that has ended closes its last visits by an end mark: a
line of no user, later than all others, which moves the watermark past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.money import price_to_cents
from shopwindow.functions.times import parse_event_time
from shopwindow.operators.windows import measure_columns
from shopwindow.schemas import MEASURES, SHOP_LOG_SCHEMA
from shopwindow.streaming.metrics_stream import start_with_partitions

#: No event is later; lines from this time on are end marks.
END_OF_LOG = "9000-01-01 00:00:00 UTC"
VISITS_SCHEMA = ", ".join(
    ["user_id string", "first_event_time timestamp", "last_event_time timestamp", *[f"{m} long" for m in MEASURES]]
)


def visits(log: DataFrame, quiet_seconds: int = 1800, lateness_seconds: int = 3600) -> DataFrame:
    """Each user's visits: events at most ``quiet_seconds`` apart, with the five measures over them.

    Lines without a valid time or a user take no part. ``log`` can be a stream.
    """
    events = log.select(
        parse_event_time(F.col("event_time")).alias("event_time"),
        "user_id",
        "event_type",
        "product_id",
        price_to_cents(F.col("price")).alias("price_cents"),
    ).withWatermark("event_time", f"{lateness_seconds} seconds")
    # The end mark has to reach the watermark, so the test of the user looks at the time as well.
    is_mark = F.col("event_time") >= F.to_timestamp(F.lit(END_OF_LOG[:19]))
    of_users = events.where((F.col("user_id") != "") | is_mark)
    # Times are whole seconds: a pause of exactly quiet_seconds still belongs to the visit.
    session = F.session_window("event_time", f"{quiet_seconds} seconds 1 microsecond")
    grouped = of_users.groupBy(session.alias("session"), "user_id").agg(
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"), *measure_columns()
    )
    # The mark's own visit never ends. A filter of users here would be pushed below the watermark.
    return grouped.select("user_id", "first_event_time", "last_event_time", *MEASURES)


def write_end_mark(spark: SparkSession, path: str) -> None:
    """Tell the stream that reads ``path`` that the log has ended."""
    mark = spark.range(1).select(
        *[F.lit(END_OF_LOG if f.name == "event_time" else None).cast(f.dataType).alias(f.name) for f in SHOP_LOG_SCHEMA]
    )
    mark.write.mode("append").parquet(path)


def run_visits_stream(log: DataFrame, folder: str, state_partitions: int | None = None) -> None:
    """Take in what the log holds, and append the visits that have ended to ``folder``."""
    writer = visits(log).writeStream.outputMode("append").format("parquet").option("path", f"{folder}/visits")
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_partitions(writer, log.sparkSession, state_partitions).awaitTermination()


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """All visits that have ended."""
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{folder}/visits")
