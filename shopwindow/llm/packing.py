"""Packing of documents into few sequences of bounded length.

Documents are cut into pieces of at most the sequence length. The plan is made
from the number of pieces of each length alone, a table with as many rows as a
sequence has places, whatever the number of documents:

1. Large pieces, in order of length, fall into groups of equal size; each group
   counts as pieces of its largest length (linear grouping).
2. With these few sizes, the best mix of fillings (configurations) is found by
   column generation: a linear programme whose new columns come from a knapsack.
3. The actual pieces take the places of their group.
4. Small pieces go where they leave the least room, largest first (best fit),
   and so do the large ones that rounding the programme's answer leaves over.

Each piece then finds its place from its length and its number among the pieces
of that length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.stored import numbered
from shopwindow.llm.word_bpe import loaded


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every text, the end id included.

    Columns: doc_id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    Only documents over the capacity are cut. A null text counts as empty and
    has the end id alone; other columns are not read.
    """
    with open(tokenizer_path, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())  # a megabyte or two, whatever the input
    end, step = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(data.value)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = coder.encode(text.as_py()) + end
                rows += [(doc_id, at // step, at // 4, len(ids[at : at + step]) // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence with ``sizes`` and how often to use each, never more than ``demand`` in all.

    Column generation: start with one size for each filling; price the sizes by
    the current solution, and let an unbounded knapsack find a filling worth
    more than one sequence, until there is none. The answer is rounded down.
    """
    count, need = len(sizes), np.array(demand, float)
    basis = np.diag([float(capacity // s) for s in sizes])
    use = need / np.diag(basis)
    for _ in range(40 * count):
        prices = np.linalg.solve(basis.T, np.ones(count))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):
            options = [(worth[room - s] + p, i) for i, (s, p) in enumerate(zip(sizes, prices)) if s <= room]
            best, i = max(options)
            worth[room], last[room] = (best, i) if best > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(count), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        use = np.maximum(use - ratio[leaves] * change, 0)
        use[leaves] = ratio[leaves]
        basis[:, leaves] = column
    return [(basis[:, i].astype(int), int(use[i] + 1e-6)) for i in range(count) if use[i] >= 1]


class Plan:
    """Where the pieces of each length go, made from ``counts`` (pieces by length).

    ``spans`` are rows (length, first number, pieces for each sequence, first
    sequence, offset): the pieces of that length from that number on fill one
    sequence after the other.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 100, small: float = 0.45):
        self.capacity, self.sequences, self.spans = capacity, 0, []
        self.left, self.taken = dict(counts), dict.fromkeys(counts, 0)
        self.rooms: list[tuple[int, int, int]] = []  # room left, first sequence, sequences
        self._place_large(sorted((s for s in counts if s > capacity * small), reverse=True), groups)
        for size in sorted(self.left, reverse=True):
            self._best_fit(size)
        self.spans.sort()

    def _put(self, size: int, sequence: int, sequences: int, each: int, offset: int, pieces: int) -> None:
        self.spans.append((size, self.taken[size], each, sequence, offset))
        self.taken[size] += pieces
        self.left[size] -= pieces

    def _place_large(self, sizes: list[int], groups: int) -> None:
        total = sum(self.left[s] for s in sizes)
        if not total:
            return
        members: list[list[list[int]]] = [[]]  # of each group: length and pieces, the longest first
        share, room = -(-total // groups), -(-total // groups)
        for size in sizes:
            count = self.left[size]
            while count:
                if not room:
                    members.append([])
                    room = share
                now = min(count, room)
                members[-1].append([size, now])
                count, room = count - now, room - now
        merged: dict[int, list[list[int]]] = {}
        for group in members:  # groups with one largest length are one size
            merged.setdefault(group[0][0], []).extend(group)
        rounded = list(merged)
        for column, times in best_configurations(rounded, [sum(n for _, n in merged[s]) for s in rounded], self.capacity):
            slots = [s for s, n in zip(rounded, column) for _ in range(n)]
            while times and slots:
                heads = [merged[s][0] for s in slots]
                uses = {id(h): sum(h is x for x in heads) for h in heads}
                run = min(times, *(h[1] // uses[id(h)] for h in heads))
                if not run:  # a length that ends inside one sequence
                    run, heads = 1, []
                    for s in slots:
                        heads.append([merged[s][0][0], 1])
                        self._shorten(merged[s], 1)
                else:
                    for s in slots:
                        self._shorten(merged[s], run)
                offset = 0
                for size, _ in heads:
                    self._put(size, self.sequences, run, 1, offset, run)
                    offset += size
                self.rooms.append((self.capacity - offset, self.sequences, run))
                self.sequences += run
                times -= run
        self.rooms.sort()

    @staticmethod
    def _shorten(group: list[list[int]], pieces: int) -> None:
        """Take ``pieces`` off the group's longest."""
        while pieces:
            now = min(pieces, group[0][1])
            group[0] = [group[0][0], group[0][1] - now]
            pieces -= now
            if not group[0][1] and len(group) > 1:
                group.pop(0)

    def _best_fit(self, size: int) -> None:
        while self.left[size]:
            at = bisect.bisect_left(self.rooms, (size, -1, 0))
            if at < len(self.rooms):
                room, first, sequences = self.rooms.pop(at)
            else:
                room, first, sequences = self.capacity, self.sequences, -(-self.left[size] // (self.capacity // size))
                self.sequences += sequences
            each = room // size
            full = min(sequences, self.left[size] // each)
            if full:
                self._put(size, first, full, each, self.capacity - room, full * each)
                bisect.insort(self.rooms, (room - each * size, first, full))
            if full < sequences and (rest := self.left[size]):
                self._put(size, first + full, 1, rest, self.capacity - room, rest)
                bisect.insort(self.rooms, (room - rest * size, first + full, 1))
                full += 1
            if full < sequences:
                bisect.insort(self.rooms, (room, first + full, sequences - full))

    def locate(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        spans = np.array(self.spans, np.int64).reshape(-1, 5)
        sizes, starts = np.unique(spans[:, 0], return_index=True)
        ends = np.append(starts[1:], len(spans))
        at = np.empty(len(length), np.int64)
        which = np.searchsorted(sizes, length)
        for k in np.unique(which):
            rows = which == k
            at[rows] = starts[k] + np.searchsorted(spans[starts[k] : ends[k], 1], number[rows], side="right") - 1
        _, first, each, sequence, offset = spans[at].T
        return sequence + (number - first) // each, offset + (number - first) % each * length


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences of two that draw the line between small and large pieces differently.

    Pieces over half a sequence each need one of their own; whether the ones just
    below are better paired first or used as filling depends on the lengths.
    """
    return min((Plan(counts, capacity, small=small) for small in (0.45, 0.6)), key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity``.

    ``length`` (1 to ``capacity``, never null) is all that is read of a piece;
    its other columns stay. Pieces of one length may be any share of the rows.
    A repeated row is a piece of its own; no pieces give no rows.
    """
    ranked = numbered(pieces, "length", "_number")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    plan = best_plan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.locate(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
