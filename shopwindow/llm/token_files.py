"""Token sequences of equal length in memory-mapped Arrow files.

The documents' ids follow each other in ascending doc_id order, every document
closed by an end id, cut into sequences of one length. A file holds batches of
two fixed-size lists: ``ids`` and ``mask`` (true for a token, false for the
padding of the file's last sequence, a bit each). Any sequence is found by its number alone and read
without copying.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.llm.word_bpe import loaded

#: Sequences in a batch of a file.
BATCH = 256


class SequenceWriter:
    """Writes ids, as they come, to one file of equal-length sequences."""

    def __init__(self, url: str, length: int, id_type: str):
        self.length, self.kind, self.held, self.size = length, np.dtype(id_type), [], 0
        store, path = fs.FileSystem.from_uri(url)
        lists = [pa.field(n, pa.list_(pa.from_numpy_dtype(t), length)) for n, t in (("ids", self.kind), ("mask", np.bool_))]
        self.schema = pa.schema(lists)
        self.out = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.out, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            self._write(self.size // (BATCH * self.length) * BATCH)  # full batches, so that a number finds its batch

    def _write(self, rows: int) -> None:
        flat = np.concatenate(self.held)
        now, rest = flat[: rows * self.length], flat[rows * self.length :]
        padding = rows * self.length - len(now)
        values = (np.pad(now, (0, padding)), np.arange(rows * self.length) < len(now))
        for at in range(0, rows, BATCH):
            part = slice(at * self.length, min(at + BATCH, rows) * self.length)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v[part]), self.length) for v in values]
            self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.held, self.size = [rest], len(rest)

    def close(self) -> None:
        if self.size:
            self._write(-(-self.size // self.length))
        self.file.close()
        self.out.close()


class SequenceFile:
    """Random access to a file of sequences; a local file is memory-mapped."""

    def __init__(self, url: str):
        store, path = fs.FileSystem.from_uri(url)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = lru_cache(maxsize=4)(self.file.get_batch)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``number``; the ids are a view of the file."""
        batch, row = self.batch(number // BATCH), number % BATCH
        ids, mask = (batch.column(i).values.slice(row * self.length, self.length) for i in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        per_batch, parts = BATCH * self.length, []
        for number in range(start // per_batch, -(-(start + count) // per_batch)):
            ids = self.batch(number).column(0).values.to_numpy()
            parts.append(ids[max(0, start - number * per_batch) : start + count - number * per_batch])
        return np.concatenate(parts) if parts else np.empty(0, np.uint16)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Write the texts' ids under ``folder``; returns where each document lies.

    Columns: doc_id, ``file``, ``place`` (ids before it in that file), ``start``
    (ids of all documents before it) and ``n_tokens`` (with the end id). A null
    text counts as empty; rows that repeat a doc_id follow each other, by text;
    other columns are not read. An empty table gives no files.

    Every task writes a range of ids to a file of its own and reports it in the
    same committed output, so a task that ran twice leaves at most a file that
    nothing refers to.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        data = spark.sparkContext.broadcast(file.read())  # a megabyte or two, whatever the input

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, out, place = loaded(data.value), None, 0
        small = coder.library.get_vocab_size() <= 1 << 16
        for batch in batches:
            if out is None:
                url = posixpath.join(folder, f"tokens-{uuid.uuid4().hex}.arrow")
                out = SequenceWriter(url, length, "uint16" if small else "uint32")
            sizes = []
            for text in batch.column("text"):
                ids = np.append(np.frombuffer(coder.encode(text.as_py()), "<u4"), np.uint32(end_id))
                out.add(ids)
                sizes.append(len(ids))
            ends = place + np.cumsum(sizes, dtype=np.int64)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "file": [url] * len(sizes), "place": ends - sizes, "n_tokens": pa.array(sizes, pa.int64())}
            )
            place = int(ends[-1]) if sizes else place
        if out:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = posixpath.join(folder, "index")
    ranges.mapInArrow(write, "doc_id long, file string, place long, n_tokens long").write.parquet(index)
    places = spark.read.parquet(index)
    files = places.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("ids"))
    # One row for each file, in order: as many as tasks wrote.
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return places.join(F.broadcast(bases), "file").select("doc_id", "file", "place", (F.col("base") + F.col("place")).alias("start"), "n_tokens")


def read_token_files(places: DataFrame) -> DataFrame:
    """The documents' ids, read from the files that ``places`` (of ``write_token_files``) names.

    Columns: doc_id, start, n_tokens and ``ids`` (packed little-endian unsigned
    32-bit integers, the end id last).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=2)(SequenceFile)
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens")))
            ids = [opened(file).tokens(place, count).astype("<u4").tobytes() for file, place, count in rows]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return places.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
