"""Tables written on the way, and numbering of rows without gathering a group.

Intermediate results that are read twice are written as Parquet under the
session's shared checkpoint folder, so a lost executor costs the reading of a
file and not the work behind it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.session import run_dir, share_package, use_small_batches
from shopwindow.sources.tables import table_path


def prepare_workers(spark: SparkSession) -> None:
    """Settings that the Python parts of this package need."""
    share_package(spark)
    use_small_batches(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    prepare_workers(spark)
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("parquet.block.size", str(32 << 20)).parquet(path)  # what a task holds before it writes
    return spark.read.schema(df.schema).parquet(path)


def _count_in_task(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            order = np.argsort(keys, kind="stable")
            values, first, sizes = np.unique(keys[order], return_index=True, return_counts=True)
            nth = np.empty(len(keys), np.int64)
            for value, at, size in zip(values.tolist(), first.tolist(), sizes.tolist()):
                nth[order[at : at + size]] = np.arange(seen[value], seen[value] + size)
                seen[value] += size
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), task, np.int64)), pa.array(nth)],
                [*batch.schema.names, "_task", "_nth"],
            )

    return run


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with column ``name``: 0, 1, 2 ... within each value of ``key``, without gaps.

    ``key`` holds integers, never null. Each task counts its own rows, and only
    the counts by task and key are summed up, so a key that holds most of the
    rows stays spread over all tasks.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_task", T.LongType()), T.StructField("_nth", T.LongType())])
    rows = stored(df.mapInArrow(_count_in_task(key), schema), "numbered")
    counts = rows.groupBy("_task", key).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_task", key, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    joined = rows.join(bases, ["_task", key])
    return joined.select(*[rows[c] for c in df.columns], (F.col("_base") + F.col("_nth")).alias(name))
