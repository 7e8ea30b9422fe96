"""Near-duplicate documents: groups linked by the similarity of their word shingles.

Documents with the same shingles are one set from the start. A set's MinHash
signature posts it under its coordinate-value pairs. Two sets that are similar
enough share at least ``MATCHES`` of the ``COORDINATES`` pairs, so the pairs that
occur most often can be skipped: with ``MATCHES - 1`` left out of each set, in
one order for all, two such sets still meet under a rarer pair (prefix filter).
Pairs that occur once need no posting at all.

First each set is compared with the most shared set that it met (its hub), on the
full shingles. That links a group of thousands of near copies with about as many
comparisons as it has members. The members of a posting list that are not linked
by then are compared inside the task that holds the list, on longer signatures of
a byte for each coordinate, in the first list that two of them share. Only members
with a match above the threshold leave the task: pages of one template meet in
large numbers, but do not pass.
They come together again with their full shingles, and one link is kept for each
member and component. So no table holds pairs that are not links. Long lists are
dealt out as pairs of blocks, and no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.llm.memo import HASHES, hashes_of, window_hashes
from shopwindow.llm.stored import stored

WORDS = 5
#: Two sets with three quarters in common match in 36 of 48 coordinates on average,
#: and in fewer than 22 with a chance of about 1 in 200,000.
COORDINATES, MATCHES = 48, 22
#: The same for the longer signatures: 96 of 128 on average, and under 74 about as rarely.
BYTES, BYTE_MATCHES = 128, 74
LEAST_PERCENT = 75
_RANDOM = np.random.default_rng(20_240_229)
FACTORS = _RANDOM.integers(0, 2**31, BYTES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, BYTES, np.uint32)
#: Shingles that make a block of sets to compare.
BLOCK = 1_000_000


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct five-word runs, sorted; all words as one run if there are fewer."""
    hashes = hashes_of(text.encode("utf-8", "surrogatepass").lower().split())
    return np.unique(window_hashes(hashes, min(WORDS, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def least_hashes(found: np.ndarray) -> np.ndarray:
    """The least of each of the coordinates' hashes over a set."""
    least, halves = np.full(BYTES, 2**32 - 1, np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(halves), 1024):
        least = np.minimum(least, (halves[at : at + 1024, None] * FACTORS + SHIFTS).min(axis=0))
    return least


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, hashes = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py() or "")
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            hashes.append(least_hashes(found))
        least = np.array(hashes, np.uint32).reshape(-1, BYTES)
        flat = pa.array(np.ascontiguousarray(least[:, :COORDINATES]).view(np.int32).ravel())
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32), flat)
        signs = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(map(np.ndarray.tobytes, signs), pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n", "key", "signature", "signs"])
    HASHES.forget()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shingles(text.as_py() or "").tobytes() for text in batch.column("text")], pa.binary())
        yield pa.record_batch([batch.column("member"), found], ["member", "shingles"])
    HASHES.forget()


def links_with(lead: np.ndarray, others: list[np.ndarray], percent: int) -> list[int]:
    """Which of the ``others`` have ``percent`` in 100 of all shingles in common with ``lead``."""
    sizes = np.array([len(s) for s in others])
    there = np.minimum(np.searchsorted(lead, values := np.concatenate(others)), len(lead) - 1)
    common = np.add.reduceat(lead[there] == values, np.cumsum(sizes) - sizes, dtype=np.int64)
    return np.flatnonzero(100 * common >= percent * (sizes + len(lead) - common)).tolist()


def full_sets(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``shingles`` of each ``member`` in ``members``, from the texts of ``docs``.

    Spark passes a Bloom filter of the members to the scan of ``docs``, so the
    texts of others are not shuffled. It does so only for a side that is filtered;
    the predicate on ``needed`` holds for every row.
    """
    docs.sparkSession.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    needed = stored(members.select("member").distinct().withColumn("needed", F.lit(1)), "needed").where("needed > 0")
    texts = docs.select(F.col("doc_id").cast("long").alias("member"), "text").join(needed, "member").select("member", "text")
    return texts.mapInArrow(_sets, "member long, shingles binary")


def confirmed_links(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between each group's lead ``g`` and its members, confirmed on the texts of ``docs``.

    ``groups`` has columns g (a doc_id), part (together the group) and member (a doc_id).
    The lead is a member of each of its groups. No set is empty.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, lead = None, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("g", "part", "member")]
            members, sets, links = [], [], []
            for g, part, member, found in zip(*columns, batch.column("shingles")):
                found = np.frombuffer(found.as_py(), np.uint64)
                if (g, part) != now:  # its lead comes first
                    links += [(now[0], members[i]) for i in links_with(lead, sets, percent)] if sets else []
                    now, lead, members, sets = (g, part), found, [], []
                elif member != g:
                    members.append(member)
                    sets.append(found)
            links += [(now[0], members[i]) for i in links_with(lead, sets, percent)] if sets else []
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    key = ["g", "part"]
    dealt = groups.join(full_sets(groups, docs), "member").repartition(*key).sortWithinPartitions(*key, F.col("member") != F.col("g"))
    return stored(dealt.select(*key, "member", "shingles").mapInArrow(link, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches: columns ``member`` and ``component``.

    Alternates two steps until nothing changes: link every larger neighbour of an
    id to its least neighbour, then every smaller one. Long chains halve.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        moved = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = stored(moved.where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("member"), F.col("b").alias("component"))
        state = now


def posting_lists(sets: DataFrame) -> DataFrame:
    """``sets`` (member, n, signature) under the rarer of their coordinate-value pairs that others have too.

    Columns: at, value, member, n, ``shared`` (how many sets have the member's pairs)
    and ``posted`` (a bit for each coordinate under which the member is posted).
    """
    pair = ["at", "value"]
    posted = sets.select("member", "n", F.posexplode("signature").alias(*pair))
    often = posted.groupBy(*pair).agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("member")
    ranked = posted.join(often, pair).select(
        "*", F.row_number().over(own.orderBy(F.desc("often"), *pair)).alias("rank"), F.sum("often").over(own).alias("shared")
    )
    # Pairs that occur once would come last: of 48 pairs, those from the 22nd on are posted.
    bits = F.sum(F.when(F.col("rank") >= MATCHES, F.expr("shiftleft(1L, at)"))).over(own)
    return stored(ranked.withColumn("posted", bits).where(F.col("rank") >= MATCHES).select(*pair, "member", "n", "shared", "posted"), "postings")


def hub_groups(lists: DataFrame, block: int) -> DataFrame:
    """Blocks of the sets that have one hub, the most shared set in any of their ``lists``, with the hub in each."""
    pair = ["at", "value"]
    hubs = lists.groupBy(*pair).agg(F.max(F.struct("shared", F.negative("member").alias("id"))).alias("hub"), F.count("*").alias("size"))
    families = lists.join(hubs.where("size > 1"), pair).groupBy("member", "n").agg(F.negative(F.max("hub").getField("id")).alias("g"))
    families = stored(families.where("member != g"), "families")
    totals = families.groupBy("g").agg(F.ceil(F.sum("n") / block).cast("long").alias("blocks"))
    within = families.join(totals, "g").select("g", F.pmod(F.xxhash64("member"), "blocks").alias("part"), "member")
    return stored(within.union(within.select("g", "part", F.col("g").alias("member")).distinct()), "groups")


def groups_of(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The ``columns`` of the rows with one ``g``, for each in turn; rows come in order of g."""
    held = None
    for batch in chain(batches, [None]):  # None: no more rows follow
        if batch is not None:
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns}
            held = rows if held is None else {c: np.concatenate([held[c], rows[c]]) for c in columns}
        elif held is None:
            return
        g = held["g"]
        bounds = [0, *(np.flatnonzero(g[1:] != g[:-1]) + 1).tolist()] + ([len(g)] if batch is None and len(g) else [])
        for start, end in zip(bounds, bounds[1:]):
            yield {c: v[start:end] for c, v in held.items()}
        held = {c: v[bounds[-1] :] for c, v in held.items()}


def first_shared(rows: dict[str, np.ndarray], i: int, others: np.ndarray) -> np.ndarray:
    """Those of the ``others`` that share no list with member ``i`` before this one."""
    signatures = np.stack(rows["signature"][np.append(others, i)])
    both = (signatures[:-1] == signatures[-1]) & ((rows["posted"][others] & rows["posted"][i])[:, None] >> np.arange(COORDINATES) & 1 == 1)
    return others[both.argmax(axis=1) == rows["at"][i]]


def matches_in(rows: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Members of one list (sorted by n) and the others that they match often enough without being linked.

    Each such pair comes once. Sizes too different for three quarters in common are no match.
    """
    n, component, block = (rows[c] for c in ("n", "component", "block"))
    signs = np.frombuffer(b"".join(rows["signs"]), np.uint8).reshape(-1, BYTES)
    kinds, sizes = np.unique(component, return_counts=True)
    outside = component != kinds[sizes.argmax()]  # of two that are not linked, one at least is
    two_blocks = (block != block[0]).any()
    low, high = np.searchsorted(n, 0.75 * n - 0.01), np.searchsorted(n, n / 0.75 + 0.01, "right")
    for i in np.flatnonzero(outside).tolist():
        start, end = int(low[i]), int(high[i])
        apart = component[start:end] != component[i]
        apart[: i - start] &= ~outside[start:i]  # both outside: the first has seen the other
        if two_blocks:  # those of one block meet in a group of their own
            apart &= block[start:end] != block[i]
        others = start + np.flatnonzero(apart)
        others = others[np.count_nonzero(signs[others] == signs[i], axis=1) >= BYTE_MATCHES]
        if len(others):
            yield i, others


MET = "g long, n long, component long, block long, member long, signs binary"


def _matching_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in MET.split(", ")]
    for rows in groups_of(batches, [*names, "at", "posted", "signature"]):
        found = [np.append(others, i) for i, near in matches_in(rows) if len(others := first_shared(rows, i, near))]
        if found:
            places = np.unique(np.concatenate(found))
            yield pa.record_batch([pa.array(rows[c][places], pa.binary() if c == "signs" else pa.int64()) for c in names], names)


def links_in_lists(lists: DataFrame, found: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) between members of a posting list that ``found`` (member, component) does not link."""
    pair = ["at", "value"]
    placed = lists.join(found, "member", "left").select(*pair, "member", "n", "posted", F.coalesce("component", "member").alias("component"))
    placed = stored(placed, "placed-postings")
    open_lists = placed.groupBy(*pair).agg(F.sum("n").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("size") / block).cast("long")
    open_lists = stored(open_lists.where("low < high").select(*pair, blocks.alias("blocks")), "open-lists")
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).alias("block")
    dealt = placed.join(open_lists, pair).select(*pair, "member", "n", "posted", "component", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    group = F.xxhash64(*pair, F.least("block", "other"), F.greatest("block", "other")).alias("g")
    columns = ["n", "component", "block", "member", "at", "posted"]
    rows = dealt.select(group, *columns).join(sets.select("member", "signs", "signature"), "member")
    in_order = lambda df: df.repartition("g").sortWithinPartitions("g", "n")
    met = stored(in_order(rows).select("g", *columns, "signs", "signature").mapInArrow(_matching_members, MET), "matches")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, ["g", "n", "component", "block", "member", "signs", "shingles"]):
            full, pairs = [np.frombuffer(s, np.uint64) for s in rows["shingles"]], []
            for i, others in matches_in(rows):
                linked = others[links_with(full[i], [full[j] for j in others.tolist()], percent)]
                one_each = linked[np.unique(rows["component"][linked], return_index=True)[1]]
                pairs += [(rows["member"][i], rows["member"][j]) for j in one_each.tolist()]
            if pairs:
                yield pa.record_batch([pa.array([x[k] for x in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return stored(in_order(met.join(full_sets(met, docs), "member")).mapInArrow(link, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """For every document the group that similarity links it to, directly or through others.

    Two documents are linked if their common distinct five-word shingles (words
    are parted by white space, A-Z lower-cased) are at least ``percent`` in 100 of
    those in either. Columns: doc_id, n_shingles, ``component_id`` (the least
    doc_id of the group) and ``kept`` (true for that document alone). Documents
    without a word, null texts included, are linked with nothing. Rows that
    repeat a doc_id should have one text; then all have the same answer.
    ``percent`` is 75 at least: signatures find less similar documents too seldom.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}")
    kind = "doc_id long, n long, key binary, signature array<int>, signs binary"
    prints = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_prints, kind), "prints")
    filled = prints.where("n > 0 and doc_id is not null")
    first = filled.groupBy("key").agg(F.min(F.struct("doc_id", "n", "signature", "signs")).alias("first"))
    sets = stored(first.select("key", F.col("first.doc_id").alias("member"), "first.n", "first.signature", "first.signs"), "sets")
    lists = posting_lists(sets)
    links = confirmed_links(hub_groups(lists, block), docs, percent)
    found = components(links)
    more = links_in_lists(lists, found, sets, docs, percent, block)
    if not more.isEmpty():
        found = components(links.union(more))
    of_set = sets.join(found, "member", "left").select("key", F.coalesce("component", "member").alias("component"))
    joined = prints.join(of_set, "key", "left")
    answer = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), answer.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group, with their columns.

    Rows without a doc_id, or with one that other rows have too, are told apart by their texts.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1 or doc_id is null")
    unclear = stored(repeated.select(F.col("doc_id").alias("_unclear")), "unclear-ids")
    named, by_text = docs.withColumn("_name", F.col("doc_id").cast("long")), None
    if not unclear.isEmpty():
        same = F.col("doc_id").eqNullSafe(F.col("_unclear"))
        named = named.join(unclear, same, "left_anti")
        # Above all usual ids, so that a row with an id of its own is preferred.
        by_text = docs.join(unclear, same, "left_semi").withColumn("_name", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))
    every = named.union(by_text) if by_text is not None else named
    groups = near_duplicate_groups(every.select(F.col("_name").alias("doc_id"), "text"))
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    left = named.join(gone, F.col("_name") == F.col("_gone"), "left_anti")
    if by_text is not None:
        rest = by_text.join(gone, F.col("_name") == F.col("_gone"), "left_anti")
        has_word = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
        left = left.union(rest.where(has_word).dropDuplicates(["_name", "text"])).union(rest.where(~has_word))
    return left.drop("_name")
