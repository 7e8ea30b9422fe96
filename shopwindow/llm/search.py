"""Exact search for the vectors with the largest inner products.

A block of vectors lies in columns, dimension by dimension. Products are summed
up over some dimensions at a time; what the rest can still add is at most the
product of the two vectors' remaining lengths (Cauchy-Schwarz). Vectors whose
upper bound falls below the k-th best lower bound are dropped from the block
before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at a time.
VECTORS, QUERIES = 8192, 1024
#: Dimensions summed up between two rounds of dropping.
STEP = 16


def remaining(columns: np.ndarray) -> np.ndarray:
    """Each vector's length over the dimensions from each step's end on (a row for each step)."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1] - squares)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's ``k`` best of a block of integer vectors, its own id left out."""
    columns, wanted = np.ascontiguousarray(vectors.T.astype(float)), queries.astype(float)
    masses, query_masses = remaining(columns), remaining(wanted.T)
    # Sums of floats may be off by this share; the final scores are exact.
    slack = 1e-12 * np.sqrt((columns**2).sum(axis=0)).max() * np.sqrt((wanted**2).sum(axis=1)) * len(columns)
    out = []
    for at in range(0, len(wanted), 64):
        first = wanted[at : at + 64, :STEP] @ columns[:STEP]
        for i, sums in enumerate(first, at):
            alive, sums = np.flatnonzero(ids != query_ids[i]), sums[ids != query_ids[i]]
            for step in range(len(masses)):
                if step:
                    part = slice(step * STEP, (step + 1) * STEP)
                    sums = sums + wanted[i, part] @ columns[part, alive]
                if len(alive) <= k:
                    break
                rest = query_masses[step, i] * masses[step, alive]
                least = np.partition(sums - rest, len(alive) - k)[len(alive) - k]
                stay = sums + rest >= least - slack[i]
                alive, sums = alive[stay], sums[stay]
            scores = vectors[alive] @ queries[i]
            for j in np.lexsort((ids[alive], -scores))[:k]:
                out.append((query_ids[i], ids[alive[j]], scores[j]))
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: query_id, ``rank``, vec_id and ``score``.

    Both tables have vec_id and ``codes`` (an array of longs without nulls). A
    query meets all vectors of its own length but those with its own vec_id;
    ties go to the smaller vec_id, and fewer than ``k`` vectors give fewer rows.
    Rows that repeat a vec_id should have one vector; they count once.

    Every block of queries meets every block of vectors in a task of bounded
    size, which returns ``k`` rows for each query.
    """
    blocks = max(1, -(-vectors.count() // VECTORS))
    query_blocks = max(1, -(-queries.count() // QUERIES))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left, right = left.drop_duplicates("vec_id"), right.drop_duplicates("vec_id")
            sides = [(side["vec_id"].to_numpy(), np.stack(side["codes"]).astype(np.int64)) for side in (left, right)]
            found = best_in_block(*sides[0], *sides[1], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("vec_id", "codes", F.size("codes").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), every).where("width > 0")

    key = ["width", "block", "query_block"]
    left = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*key)
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*key)
    found = left.cogroup(right).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def coded(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``codes``, floor(scale * x) of each component; rows with a null or non-finite part are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False))).select("vec_id", codes.alias("codes"))
