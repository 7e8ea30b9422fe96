"""Running maximum in a global order, without a single-partition window.

"The latest time of all earlier lines" is a prefix scan over the whole log. A
window with no partition key would move every row into one task. Instead the
order key is cut into blocks of consecutive key values: a window partitioned
by block gives the running maximum inside a block, and a small table with one
row per block (its bounded size is chosen from the key range) gives the
maximum of all earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# At most this many blocks; each block holds at most block-size distinct keys.
MAX_BLOCKS = 100_000
MIN_BLOCK = 1 << 16


def block_size(lo: int, hi: int) -> int:
    """Keys per block so that the key range [lo, hi] needs at most MAX_BLOCKS blocks."""
    span = hi - lo + 1
    return max(MIN_BLOCK, -(-span // MAX_BLOCKS))


def prior_max(
    spark: SparkSession,
    df: DataFrame,
    order_col: str,
    value_col: str,
    out: str = "prior_max",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer key; NULL values are skipped and
    ``out`` is NULL where no earlier row has a value. ``keys`` may give a
    cheaper source of the key range than ``df`` itself (a superset is fine).
    """
    source = df if keys is None else keys
    bounds = source.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value_col].dataType))
    size = block_size(int(bounds["lo"]), int(bounds["hi"]))
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(size)).cast("long"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_block = blocked.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    # Bounded by MAX_BLOCKS rows, so a global window and a broadcast are safe here.
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = per_block.select(
        "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    scanned = blocked.withColumn("_in_block", F.max(value_col).over(inside)).join(
        F.broadcast(block_prior), "_block", "left"
    )
    return scanned.withColumn(out, F.greatest("_before_block", "_in_block")).drop(
        "_block", "_in_block", "_before_block"
    )
