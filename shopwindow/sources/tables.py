"""Parquet tables of a data folder, read under fixed schemas.

A folder holds one ``<name>.parquet`` per table. Reading under a declared
schema avoids inference and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.schemas import (
    METRICS_SCHEMA,
    SHARED_EVENTS_SCHEMA,
    SHOP_LOG_SCHEMA,
    TOPIC_SCHEMA,
    TRIGGERED_SCHEMA,
)

TABLE_SCHEMAS = {
    "shop_log": SHOP_LOG_SCHEMA,
    "shop_messages": TOPIC_SCHEMA,
    "shop_batches": TRIGGERED_SCHEMA,
    "metric_versions": METRICS_SCHEMA,
    "metric_notices": TOPIC_SCHEMA,
    "events": SHARED_EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` under its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def shop_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event log, one row per log line."""
    return read_table(spark, folder, "shop_log")


def shop_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic, one row per message."""
    return read_table(spark, folder, "shop_messages")


def shop_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic as the stream read it, one row per message with its trigger."""
    return read_table(spark, folder, "shop_batches")


def metric_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored window metrics, one row per stored revision."""
    return read_table(spark, folder, "metric_versions")


def metric_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The notification topic, one row per message."""
    return read_table(spark, folder, "metric_notices")
