"""Stream-versus-batch audit: compare stored windows with a recount, per bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.schemas import MEASURES, METRICS_COLS, WINDOW_COLS


def reconcile(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Buckets where any measure differs (NULL compared as a value).

    Both inputs have start, end and the five measures per bucket; a bucket
    missing on one side has all of that side's measures NULL.
    """
    s = stored.select(*WINDOW_COLS, *[F.col(m).alias(f"stored_{m}") for m in MEASURES])
    r = recount.select(*WINDOW_COLS, *[F.col(m).alias(f"recount_{m}") for m in MEASURES])
    both = s.join(r, WINDOW_COLS, "full_outer")
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"stored_{m}").eqNullSafe(F.col(f"recount_{m}"))
    return both.where(differs).select(
        *WINDOW_COLS,
        *[f"stored_{m}" for m in MEASURES],
        *[f"recount_{m}" for m in MEASURES],
    )


def missed_windows(recount: DataFrame, stored: DataFrame) -> DataFrame:
    """Recounted windows that have no stored version, or only lower counts.

    ``stored_nr_of_events`` is the highest stored count, NULL if there is none.
    """
    newest = stored.groupBy(*WINDOW_COLS).agg(F.max("nr_of_events").alias("stored_nr_of_events"))
    joined = recount.join(newest, WINDOW_COLS, "left")
    more = F.col("stored_nr_of_events").isNull() | (F.col("nr_of_events") > F.col("stored_nr_of_events"))
    return joined.where(more).select(*METRICS_COLS, "stored_nr_of_events")
