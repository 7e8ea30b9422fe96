"""Session settings and shared working folders.

Every job computes UTC calendar buckets and UTC text, so it pins the session
time zone to UTC. Jobs that write tables or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``; only when that setting is
absent does the package take a folder under the session's warehouse, which all
executors share as well.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (bucketing and report text are in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process found it.

    Needed where neither an installation nor ``--py-files`` puts it on their path.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few megabytes at a time, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session (``spark.checkpoint.dir``); without it, a
    folder under ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shopwindow-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shopwindow-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()).exists(where)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for small intermediate results that a job reads twice, so the large
    input behind them is scanned and decoded once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
