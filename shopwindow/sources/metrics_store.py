"""The metrics table: Parquet, partitioned by the UTC date of the window start.

Partitioning by ``window_date`` lets a range read, a key lookup or an
idempotent append touch only the days involved: a batch's short list of dates
names the folders to open, so the work of a batch does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.times import utc_date
from shopwindow.operators.versions import latest_metrics
from shopwindow.schemas import METRICS_COLS, METRICS_KEY, METRICS_SCHEMA, STORED_METRICS_SCHEMA
from shopwindow.session import path_exists

DATE_COL = "window_date"


def with_window_date(metrics: DataFrame) -> DataFrame:
    """The seven metrics columns plus the UTC date of the window start."""
    return metrics.select(*METRICS_COLS, utc_date(F.col("start_event_time")).alias(DATE_COL))


def create_metrics_table(spark: SparkSession, path: str) -> None:
    """Create an empty metrics table at ``path`` (no-op for the data if it exists)."""
    empty = spark.createDataFrame([], STORED_METRICS_SCHEMA)
    empty.write.mode("append").partitionBy(DATE_COL).parquet(path)


def ensure_metrics_table(spark: SparkSession, path: str) -> None:
    """Create the metrics table at ``path`` unless it is already there."""
    if not path_exists(spark, path):
        create_metrics_table(spark, path)


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows, with ``window_date``."""
    return spark.read.schema(STORED_METRICS_SCHEMA).parquet(path)


def scan_metrics(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    partitioned: bool = True,
) -> DataFrame:
    """Stored rows whose window starts in [start, end), under the fixed schema.

    On a date-partitioned table the range also prunes ``window_date``
    partitions; on a plain Parquet table it becomes a pushed row-group filter.
    """
    if partitioned:
        df = read_metrics_table(spark, path)
    else:
        df = spark.read.schema(METRICS_SCHEMA).parquet(path)
    cond = F.col("start_event_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("start_event_time") >= F.lit(start).cast("timestamp"))
        if partitioned:
            cond = cond & (F.col(DATE_COL) >= F.to_date(F.lit(start[:10])))
    if end is not None:
        cond = cond & (F.col("start_event_time") < F.lit(end).cast("timestamp"))
        if partitioned:
            cond = cond & (F.col(DATE_COL) <= F.to_date(F.lit(end[:10])))
    return df.where(cond).select(*METRICS_COLS)


def write_metrics_by_date(metrics: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write metrics rows unchanged, partitioned by the window's UTC date.

    Rows are range-partitioned on (date, start) first, so each task holds a
    contiguous stretch of one or two days and writes few, large files.
    """
    rows = with_window_date(metrics).repartitionByRange(DATE_COL, "start_event_time")
    rows.write.mode(mode).partitionBy(DATE_COL).parquet(path)


def touched_dates(rows: DataFrame) -> list:
    """The distinct window dates of a batch (a short list: one per day touched)."""
    return [r[DATE_COL] for r in rows.select(DATE_COL).distinct().collect()]


def stored_rows_of_dates(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """Stored rows of the given dates; only the folders of those days are listed and read."""
    names = ["__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat() for d in dates]
    folders = [f"{path}/{DATE_COL}={name}" for name in names]
    present = [folder for folder in folders if path_exists(spark, folder)]
    if not present:
        return spark.createDataFrame([], STORED_METRICS_SCHEMA)
    return spark.read.schema(STORED_METRICS_SCHEMA).option("basePath", path).parquet(*present)


def replace_days(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the only content of the days that they fall on; other days stay.

    The rows may come from those very days: the new files take the old ones'
    place only when all of them are written. Rows are clustered by day and
    time, so a day gets few, large files.
    """
    (
        rows.repartitionByRange(DATE_COL, "start_event_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COL)
        .parquet(path)
    )


def compact_days(spark: SparkSession, path: str, dates: list) -> None:
    """Rewrite the many small files of days that no stream appends to any more."""
    replace_days(stored_rows_of_dates(spark, path, dates), path)


def append_metrics_idempotent(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Append window revisions, storing no key (start, end, nr_of_events) twice.

    Rows whose key is already stored are skipped, and rows sharing a key inside
    the batch are stored once (the greatest by the other measures), so
    replaying a batch after a restart is a no-op. Only the date partitions
    present in the batch are read, and the whole check is one aggregation over
    the batch and the stored keys of those days. Returns the number of rows
    stored.
    """
    ensure_metrics_table(spark, path)
    rows = with_window_date(batch).persist()
    fresh = None
    try:
        dates = touched_dates(rows)
        if not dates:
            return 0
        stored = stored_rows_of_dates(spark, path, dates).select(*METRICS_KEY, DATE_COL)
        others = [c for c in METRICS_COLS if c not in METRICS_KEY]
        candidates = rows.select(
            *METRICS_KEY, DATE_COL, F.struct(*others).alias("_row"), F.lit(False).alias("_stored")
        ).unionByName(
            stored.select(
                *METRICS_KEY,
                DATE_COL,
                F.lit(None).cast(rows.select(F.struct(*others)).schema[0].dataType).alias("_row"),
                F.lit(True).alias("_stored"),
            )
        )
        keyed = candidates.groupBy(*METRICS_KEY, DATE_COL).agg(
            F.max("_stored").alias("_stored"), F.max("_row").alias("_row")
        )
        fresh = (
            keyed.where(~F.col("_stored"))
            .select(*METRICS_KEY, *[F.col(f"_row.{c}").alias(c) for c in others], DATE_COL)
            .select(*METRICS_COLS, DATE_COL)
            .persist()
        )
        stored_rows = fresh.count()
        # A file for each day touched; only a day with very many new rows is split.
        fresh.hint("rebalance", DATE_COL).write.mode("append").partitionBy(DATE_COL).parquet(path)
        return stored_rows
    finally:
        rows.unpersist()
        if fresh is not None:
            fresh.unpersist()


def merge_current_metrics(spark: SparkSession, revisions: DataFrame, path: str) -> None:
    """Upsert: keep one current row per window in the table at ``path``.

    The revisions are merged with the stored rows of the dates they touch; the
    version with the highest event count wins (ties as in ``latest_metrics``).
    The merge is commutative and idempotent, so batch boundaries and replays do
    not change the result. Only touched date partitions are rewritten.
    """
    ensure_metrics_table(spark, path)
    incoming = with_window_date(revisions)
    current = stored_rows_of_dates(spark, path, touched_dates(incoming))
    merged = with_window_date(
        latest_metrics(current.select(*METRICS_COLS).unionByName(incoming.select(*METRICS_COLS)))
    )
    replace_days(merged, path)
