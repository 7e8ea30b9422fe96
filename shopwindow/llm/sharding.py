"""Shards of nearly equal bytes that keep equal texts together.

Karmarkar-Karp differencing deals items into parts: of all partial partitions,
the two with the largest spread between their parts are combined, the largest
part of one with the smallest of the other, until one is left.

It runs twice. Each task deals its groups of equal texts into units of about
the same size; then the units, a bounded number, are dealt into the shards. A
group larger than a unit is a unit of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.stored import numbered, stored

#: Bytes that a stored document needs besides its text.
OVERHEAD = 16
#: Units for each shard.
UNITS = 500


def differenced(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part, from 0, of each item by Karmarkar-Karp differencing."""
    if not len(sizes):
        return np.empty(0, np.int64)
    sums = {i: np.append(size, np.zeros(parts - 1, np.int64)) for i, size in enumerate(sizes)}  # largest part first
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = []
    while len(heap) > 1:
        one, other, new = heapq.heappop(heap)[1], heapq.heappop(heap)[1], len(sizes) + len(made)
        total = sums.pop(one) + sums.pop(other)[::-1]
        order = np.argsort(-total, kind="stable")
        made.append((one, other, order.astype(np.int32)))
        sums[new] = total = total[order]
        heapq.heappush(heap, (int(total[-1] - total[0]), new))
    part_of = {heap[0][1]: np.arange(parts, dtype=np.int32)}  # part of the answer by place in the partition
    for at in range(len(made) - 1, -1, -1):
        one, other, order = made[at]
        places = np.empty(parts, np.int32)
        places[order] = part_of.pop(len(sizes) + at)
        part_of[one], part_of[other] = places, places[::-1]
    return np.array([part_of[i][0] for i in range(len(sizes))], np.int64)


def _units(unit: int):
    """Deals a task's groups into units of about ``unit`` bytes; one that is not full stays open for the next batch."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        current, last, held = first, first, 0
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            small, numbers = sizes < unit, np.empty(len(sizes), np.int64)
            count = max(1, -(-int(sizes[small].sum()) // unit))
            parts = differenced(sizes[small], count)
            unit_of = np.empty(count, np.int64)
            for part, size in enumerate(np.bincount(parts, sizes[small], count)):
                if held + size > unit:
                    current, last, held = last + 1, last + 1, 0
                unit_of[part] = current
                held += size
            numbers[small] = unit_of[parts]
            large = int((~small).sum())
            numbers[~small] = last + 1 + np.arange(large)
            last += large
            yield pa.record_batch([batch.column("text_key"), batch.column("size"), pa.array(numbers)], ["text_key", "size", "unit"])

    return deal


def sharded_by_bytes(docs: DataFrame, shards: int = 40) -> DataFrame:
    """A shard for every document, so that the shards' sizes are as near to each other as equal texts allow.

    Columns: doc_id, ``size`` (UTF-8 bytes and ``OVERHEAD``), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (0, 1, 2 ... within the shard). A null text
    counts as an empty one; other columns are not read. A text whose copies
    outweigh a shard's fair share has a shard as good as for itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text_key")),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    unit = max(1, -(-total // (shards * UNITS)))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    dealt = stored(groups.mapInArrow(_units(unit), "text_key binary, size long, unit long"), "units")
    # At most 2 * shards * UNITS rows and one for each task, since any two units in a row hold more than ``unit``.
    units = dealt.groupBy("unit").agg(F.sum("size").alias("size")).orderBy("unit").toArrow()
    chosen = pa.table({"unit": units["unit"], "shard": pa.array(differenced(units["size"].to_numpy(), shards), pa.int32())})
    shard_of = docs.sparkSession.createDataFrame(chosen)
    placed = rows.join(dealt.join(F.broadcast(shard_of), "unit").select("text_key", "shard"), "text_key")
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", "slot")
