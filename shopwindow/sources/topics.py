"""Topics: Kafka in deployment, a folder of message files elsewhere.

Every topic reads as ``partition, offset, broker_time, value``. A file topic is
a folder of Parquet files with that schema (``glob`` picks the files); a Kafka
topic is described by its ``kafka.*`` options plus ``subscribe``/``topic``.
Writers are keyless: a message is its ``value`` only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.schemas import TOPIC_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where messages live: a Parquet folder (``path``) or Kafka (``kafka``)."""

    path: str | None = None
    glob: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset"),
        F.col("partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if topic.is_kafka:
        opts = {"startingOffsets": "earliest", **topic.kafka}
        return _kafka_columns(spark.read.format("kafka").options(**opts).load())
    reader = spark.read.schema(TOPIC_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream; new files (or offsets) are picked up per trigger.

    ``options`` go to the source as they are: for Kafka for instance
    ``maxOffsetsPerTrigger`` (rate limit), ``minPartitions`` (read parallelism
    beyond the topic's partition count) or ``startingOffsets``.
    """
    extra = dict(options or {})
    if topic.is_kafka:
        opts = {"startingOffsets": "earliest", **topic.kafka, **extra}
        return _kafka_columns(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA).options(**extra)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


def write_messages(messages: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Publish keyless messages (a ``value`` column, text or bytes).

    An optional ``partition`` column picks the Kafka partition; a file topic
    keeps any other columns (such as an ordering key) next to the value.
    """
    if topic.is_kafka:
        cols = [F.col("value").cast("binary").alias("value")]
        if "partition" in messages.columns:
            cols.append(F.col("partition").cast("int"))
        opts = {"kafka.acks": "all", "kafka.enable.idempotence": "true", **topic.kafka}
        messages.select(*cols).write.format("kafka").options(**opts).save()
        return
    messages.write.mode(mode).parquet(topic.path)
