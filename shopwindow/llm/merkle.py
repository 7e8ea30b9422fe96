"""A Merkle tree over a table: a manifest that proves each row, and shows altered ones.

Rows are the leaves of a tree for each partition value; the partitions' roots are
the leaves of one more tree. Two neighbours become the hash of both, and one that
is left over at a level's end becomes the hash of itself.

The tree is built in blocks of ``2 ** LEVELS`` neighbours, each by one task. What
is stored is one row for each node that starts or ends a block: its parent (the
block's top) and its path, the siblings on the way there. A recursive query then
climbs from every leaf to the root, from parent to parent. It appends the
siblings and folds the hash of the row as it is now, so a row that was altered
does not arrive at the root that was stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.llm.stored import numbered, stored

#: Levels between a stored node and its parent.
LEVELS = 12
#: The tree over the partitions' roots.
ROOT_TREE = -1
#: A level's siblings before and after a node; at most one of both has any.
PATH = "array<struct<before: binary, after: binary>>"
CLIMB = """
WITH RECURSIVE climb (leaf_id, tree, hop, place, folded, proof) AS (
    SELECT leaf_id, tree, 0, place, now, X'' FROM {leaves}
    UNION ALL
    SELECT leaf_id, parent_tree, parent_hop, parent_place,
           aggregate(path, folded, (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))),
           concat(proof, aggregate(path, X'', (all, s) -> concat(all, s.before, s.after)))
    FROM climb JOIN {nodes} ON tree = node_tree AND hop = node_hop AND place = node_place
)
SELECT leaf_id, folded, proof FROM climb WHERE tree IS NULL
"""


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else its length in bytes, a colon and its text."""
    parts = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256))


def hash_of(*nodes: bytes) -> bytes:
    """The node over one or two others, whose hexadecimal digits are what is hashed."""
    return hashlib.sha256(b"".join(nodes).hex().encode()).digest()


def block_paths(nodes: list[bytes], levels: int) -> tuple[list[list[dict]], bytes]:
    """Each node's siblings on ``levels`` levels, and the top of them all."""
    paths: list[list[dict]] = [[] for _ in nodes]
    for level in range(levels):
        for i, path in enumerate(paths):
            at = i >> level
            other = nodes[at ^ 1] if at ^ 1 < len(nodes) else b""
            path.append({"before": other if at & 1 else b"", "after": b"" if at & 1 else other})
        nodes = [hash_of(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return paths, nodes[0]


def blocks_built(levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Builds the block of each (tree, block) in rows that come in order of tree and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def close() -> pa.RecordBatch:
            tree, block, size = now
            # A tree that fits into the block ends where one node is left.
            height = min(levels, (size - 1).bit_length())
            paths, top = block_paths([value for _, value in rows], height)
            count = len(rows)
            return pa.record_batch(
                {
                    "tree": pa.array([tree] * count, pa.int64()),
                    "place": pa.array([place for place, _ in rows], pa.int64()),
                    "block": pa.array([block] * count, pa.int64()),
                    "size": pa.array([size] * count, pa.int64()),
                    "path": pa.array(paths, pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))),
                    "top": pa.array([top] + [None] * (count - 1), pa.binary()),
                }
            )

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("tree", "block", "size", "place", "hash"))
            for *block, place, value in zip(*columns):
                if block != now:
                    if rows:
                        yield close()
                    now, rows = block, []
                rows.append((place, value))
        if rows:
            yield close()

    return run


def built_nodes(leaves: DataFrame, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The stored nodes over ``leaves`` (tree, place from 0, size of the tree, hash), and each tree's top.

    Nodes have node_tree, node_hop, node_place, their parent likewise, and ``path``.
    The parent of a tree's last node is null.
    """
    hop, nodes, tops, now = 0, None, None, leaves
    while True:
        blocks = now.withColumn("block", F.shiftright("place", levels)).repartition("tree", "block").sortWithinPartitions("tree", "place")
        kind = f"tree long, place long, block long, size long, path {PATH}, top binary"
        built = stored(blocks.select("tree", "block", "size", "place", "hash").mapInArrow(blocks_built(levels), kind), "tree-blocks")
        goes_on = F.col("size") > 2**levels
        rows = built.select(
            F.col("tree").alias("node_tree"),
            F.lit(hop).alias("node_hop"),
            F.col("place").alias("node_place"),
            F.when(goes_on, F.col("tree")).alias("parent_tree"),
            F.when(goes_on, F.lit(hop + 1)).alias("parent_hop"),
            F.when(goes_on, F.col("block")).alias("parent_place"),
            "path",
        )
        ended = built.where(~goes_on & F.col("top").isNotNull()).select("tree", "top")
        nodes, tops = (rows, ended) if nodes is None else (nodes.union(rows), tops.union(ended))
        size = F.shiftright(F.col("size") + F.lit(2**levels - 1), levels)
        now = built.where(goes_on & F.col("top").isNotNull()).select("tree", F.col("block").alias("place"), size.alias("size"), F.col("top").alias("hash"))
        if now.isEmpty():
            return nodes, tops
        hop += 1


def merkle_proofs(rows: DataFrame, part: str, order: str, levels: int = LEVELS) -> DataFrame:
    """Every row of ``rows`` with its way to the root.

    ``rows`` has the columns ``part`` (text; a tree for each value, null first, in
    byte order), ``order`` (its place in the tree), ``leaf`` (the hash that was
    stored) and ``now`` (the hash of the row as it is). Rows that are equal in
    ``order`` follow each other by leaf; nulls come first. Columns: those of
    ``rows``, and ``subroot``, ``root``, ``proof`` (all siblings on the way, one
    after the other) and ``folded`` (the root that ``now`` leads to), in binary.
    An empty table gives no rows.
    """
    spark = rows.sparkSession
    rows = stored(rows, "leaves")
    # One row for each tree, so one task can order them.
    trees = rows.groupBy(F.col(part).alias("_part")).agg(F.count("*").alias("size"))
    trees = stored(trees.withColumn("tree", F.row_number().over(Window.orderBy(F.col("_part").asc_nulls_first())) - 1), "trees")
    with_tree = rows.join(trees.withColumn("tree", F.col("tree").cast("long")), F.col(part).eqNullSafe(F.col("_part"))).drop("_part")
    in_order = with_tree.repartitionByRange("tree", order, "leaf").sortWithinPartitions("tree", order, "leaf")
    leaves = stored(numbered(in_order, "tree", "place").withColumn("leaf_id", F.monotonically_increasing_id()), "numbered-leaves")
    nodes, subroots = built_nodes(leaves.select("tree", "place", "size", F.col("leaf").alias("hash")), levels)
    subroots = stored(subroots, "subroots")
    top_leaves = subroots.select(F.lit(ROOT_TREE).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("size"), F.col("top").alias("hash"))
    top_nodes, root = built_nodes(top_leaves, levels)
    # A tree's last node has its place in the tree over all trees for a parent.
    last = F.col("parent_tree").isNull()
    linked = nodes.select(
        "node_tree", "node_hop", "node_place",
        F.when(last, ROOT_TREE).otherwise(F.col("parent_tree")).alias("parent_tree"),
        F.when(last, 0).otherwise(F.col("parent_hop")).alias("parent_hop"),
        F.when(last, F.col("node_tree")).otherwise(F.col("parent_place")).alias("parent_place"),
        "path",
    )
    every = stored(linked.union(top_nodes), "nodes")
    arrived = climbed(leaves.select("leaf_id", "tree", "place", "now"), every)
    proven = leaves.join(arrived, "leaf_id").join(subroots.withColumnRenamed("top", "subroot"), "tree")
    return proven.select(*rows.columns, "subroot", root.select("top").scalar().alias("root"), "proof", "folded")


def climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """leaf_id, ``folded`` and ``proof`` of every leaf after its climb from parent to parent."""
    spark, key = leaves.sparkSession, "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(key)
    spark.conf.set(key, "-1")  # the climb has as many rows as leaves, times the stored nodes on a way
    try:
        return stored(spark.sql(CLIMB, leaves=leaves, nodes=nodes), "climbs")
    finally:
        spark.conf.set(key, limit)
