"""Tumbling event-time window metrics: the heart of the pipeline.

One aggregation computes all five measures, for batch and streaming input
alike. Windows are epoch-aligned and half-open [start, end). Empty windows give
no row. The aggregate has a partial (map-side) phase, so one busy window costs
one small partial row per task, not a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.functions.times import epoch_bucket
from shopwindow.schemas import CART, MEASURES, PURCHASE, VIEW, WINDOW_COLS


def measure_columns() -> list[Column]:
    """The five window measures over shop events.

    * nr_of_events: events with a non-NULL type (unknown types and '' count);
    * viewed / cart / sold: exact, case-sensitive type with a non-NULL product;
    * value: sum of purchase prices in cents, NULLs skipped, 0 if none.
    """
    et, product = F.col("event_type"), F.col("product_id")

    def items(kind: str) -> Column:
        return F.count_if((et == F.lit(kind)) & product.isNotNull())

    return [
        F.count(et).alias("nr_of_events"),
        items(VIEW).alias("nr_items_viewed"),
        items(CART).alias("nr_items_put_in_cart"),
        items(PURCHASE).alias("nr_items_sold"),
        F.coalesce(F.sum(F.when(et == F.lit(PURCHASE), F.col("price_cents"))), F.lit(0))
        .cast("long")
        .alias("value_items_sold_in_cent"),
    ]


def window_metrics(
    events: DataFrame, size_seconds: int = 60, watermark_seconds: int | None = None
) -> DataFrame:
    """Per tumbling window of ``size_seconds``: start, end and the five measures.

    Events without a time fall into no window. With ``watermark_seconds`` the
    aggregate is bounded for streaming: state for a window is dropped once the
    watermark passes its end.

    A batch input is grouped on the window start in epoch seconds. No filter
    runs before the aggregate, because Spark would push it below the decoding
    projection and decode every row twice; events without a time form one
    extra group that is dropped afterwards by a filter on an aggregate value.
    """
    if watermark_seconds is None and not events.isStreaming:
        keyed = events.select(
            epoch_bucket(F.col("event_time"), size_seconds).alias("_w"),
            "event_type",
            "product_id",
            "price_cents",
        )
        agg = keyed.groupBy("_w").agg(*measure_columns(), F.count("_w").alias("_timed"))
        # A filter on the key itself would be pushed below the aggregate.
        agg = agg.where(F.col("_timed") > 0)
        return agg.select(
            F.timestamp_seconds(F.col("_w")).alias(WINDOW_COLS[0]),
            F.timestamp_seconds(F.col("_w") + F.lit(size_seconds)).alias(WINDOW_COLS[1]),
            *MEASURES,
        )
    # window() drops rows without a time itself, above the watermark, where the
    # filter is not pushed below the decoding projection.
    timed = events
    if watermark_seconds is not None:
        timed = timed.withWatermark("event_time", f"{watermark_seconds} seconds")
    agg = timed.groupBy(F.window("event_time", f"{size_seconds} seconds").alias("window")).agg(
        *measure_columns()
    )
    return flatten_window(agg)


def flatten_window(agg: DataFrame) -> DataFrame:
    """The window struct as two columns, in the metrics table's column order."""
    return agg.select(
        F.col("window.start").alias(WINDOW_COLS[0]),
        F.col("window.end").alias(WINDOW_COLS[1]),
        *MEASURES,
    )
