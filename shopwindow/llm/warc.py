"""WARC archives as a Spark data source: ``format("warc")``, to read and to write.

Reading plans a partition for each stretch of a file. A task parses the headers
of a record first; a record whose type or other header fails a pushed-down
predicate is passed over without decoding its content, and with the option
``payload=false`` no content is decoded at all.

Each record is a gzip member of its own, as the standard asks, so any tool can
read the files. An extra field of the member (named ``sl``) holds its length,
which makes passing over it a jump. Archives of other writers lack it; their
members are inflated to their end. Uncompressed archives are read as well.

A task writes one file. The folder's ``manifest-*.json`` names the files of
committed writes, with places where reading can start; without one, every
archive in the folder is read whole.
"""

from __future__ import annotations

import base64
import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwindow.llm.stored import stored

#: Columns that are headers of a record; predicates on them are decided before its content is decoded.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", headers map<string, string>, payload_bytes long, payload binary"
GAP = b"\r\n\r\n"
CHUNK = 1 << 16
#: Compressed bytes after which a new stretch of a file can start, and content that a task hands over at a time.
STRETCH, HANDED = 32 << 20, 8 << 20


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that states its own length in the extra field ``sl``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHQ", 12, b"sl", 8, len(body) + 32)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def stated_length(data: bytes) -> int | None:
    """The length in the extra field ``sl`` of a gzip member's first bytes, if there."""
    if len(data) > 24 and data[3] == 4 and data[12:14] == b"sl":
        return struct.unpack_from("<Q", data, 16)[0]
    return None


class Content:
    """A record's bytes, decoded from ``at`` on only as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.seen = file, b""
        file.seek(at)
        first = file.read(CHUNK)
        self.inflater = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        self.jump = at + length if self.inflater and (length := stated_length(first)) else None
        self.raw, self.at = first, at + len(first)  # read but not decoded, and where reading goes on

    def more(self) -> bool:
        """Decode one more chunk; False at the end of the member or file."""
        if self.inflater is None:
            found, self.raw = self.raw, b""
            if not found:
                found = self.file.read(CHUNK)
                self.at += len(found)
            self.seen += found
            return bool(found)
        if self.inflater.eof:
            return False
        if not self.raw:
            self.raw = self.file.read(CHUNK)
            self.at += len(self.raw)
            if not self.raw:
                raise ValueError("an archive ends inside a record")
        self.seen += self.inflater.decompress(self.raw, 4 * CHUNK)
        self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def take_head(self) -> bytes:
        """The bytes up to the next empty line, which are then behind."""
        while GAP not in self.seen and self.more():
            pass
        head, _, self.seen = self.seen.partition(GAP)
        return head

    def take(self, count: int) -> bytes:
        """The next ``count`` bytes."""
        parts, size = [self.seen], len(self.seen)
        self.seen = b""
        while size < count and self.more():
            parts.append(self.seen)
            size += len(self.seen)
            self.seen = b""
        whole = b"".join(parts)
        self.seen = whole[count:]
        return whole[:count]

    def end(self, left: int) -> int:
        """Where the next record starts, ``left`` bytes of this one's block being unread."""
        if self.jump:
            return self.jump
        if self.inflater is None:
            return self.at - len(self.raw) - len(self.seen) + left + len(GAP)
        while self.more():
            self.seen = b""
        return self.at - len(self.raw)


def parsed_headers(head: bytes) -> dict[str, str]:
    """The named fields of a header block, without its first line; names as written."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip(): value.strip() for name, colon, value in fields if colon}


def records(file: pa.NativeFile, start: int, end: int, wanted: Callable[[dict[str, str]], bool], payload: bool) -> Iterator[tuple]:
    """Headers, payload length and payload (None unless asked for) of the wanted records in a stretch of a file."""
    at = start
    while at < end:
        content = Content(file, at)
        headers = parsed_headers(content.take_head())
        left = int(headers.get("Content-Length", 0))
        if wanted(headers):
            stated = None
            if headers.get("Content-Type", "").startswith("application/http"):
                head = content.take_head()
                left = max(0, left - len(head) - len(GAP))
                stated = parsed_headers(head).get("Content-Length")
            if headers.get("WARC-Type") == "revisit":  # it leaves its content out, and its HTTP header tells how long that was
                yield headers, int(stated or 0), None
            else:
                yield headers, left, content.take(left) if payload else None
                left = 0 if payload else left
        at = content.end(left)


def in_base32(digest: str) -> str:
    """A labelled SHA-1 digest in base 32, as archives have it; it may come in hexadecimal digits."""
    label, _, value = digest.partition(":")
    return f"{label}:{base64.b32encode(bytes.fromhex(value)).decode()}" if len(value) == 40 else digest


def record(row: dict) -> bytes:
    """One record of a row with the columns of ``SCHEMA``; ``payload`` is left out where it is null."""
    row = row | {"payload_digest": row["payload_digest"] and in_base32(row["payload_digest"])}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}".encode() + GAP
    block = http + (row["payload"] or b"")
    named = {title: row[name] for name, title in HEADERS.items() if row[name] is not None}
    named |= {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in named.items()]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + GAP + block + GAP


@dataclass
class Written(datasource.WriterCommitMessage):
    """A task's file, its size (0 if it had no rows, and so no file) and the places where a reader can start."""

    file: str
    size: int
    starts: list[int]


class WarcWriter(datasource.DataSourceArrowWriter):
    """One file for each task; a manifest makes them count once all are written."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name, at, starts, out = f"{uuid.uuid4().hex}.warc.gz", 0, [0], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    store, path = fs.FileSystem.from_uri(self.folder)
                    out = store.open_output_stream(posixpath.join(path, name), compression=None)
                if at - starts[-1] >= STRETCH:
                    starts.append(at)
                member = gzip_member(record({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
                out.write(member)
                at += len(member)
        if out:
            out.close()
        return Written(name, at, starts)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        lines = [json.dumps({"file": m.file, "size": m.size, "starts": m.starts}) for m in messages if m and m.size]
        with store.open_output_stream(posixpath.join(path, f"manifest-{uuid.uuid4().hex}.json"), compression=None) as out:
            out.write("\n".join(lines).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files that no manifest names do not count."""


@dataclass
class Stretch(datasource.InputPartition):
    """A part of a file that starts and ends between records."""

    file: str
    start: int
    end: int


#: Predicates that can be decided on a header's value, which is None if the header is missing.
DECIDED = {
    datasource.EqualTo: lambda f: lambda v: v is not None and v == f.value,
    datasource.In: lambda f: lambda v: v is not None and v in f.value,
    datasource.IsNull: lambda f: lambda v: v is None,
    datasource.IsNotNull: lambda f: lambda v: v is not None,
    datasource.StringStartsWith: lambda f: lambda v: v is not None and v.startswith(f.value),
    datasource.StringContains: lambda f: lambda v: v is not None and f.value in v,
}


class WarcReader(datasource.DataSourceReader):
    """Plans stretches of files, and reads the records whose headers pass the pushed-down predicates."""

    def __init__(self, folder: str, schema: StructType, payload: bool):
        self.folder, self.schema, self.payload, self.filters = folder, schema, payload, []

    def pushFilters(self, filters: list[datasource.Filter]) -> Iterator[datasource.Filter]:
        for found in filters:
            column = ".".join(found.attribute) if hasattr(found, "attribute") else None
            if column in HEADERS and type(found) in DECIDED:
                self.filters.append((HEADERS[column], found))
            else:
                yield found

    def partitions(self) -> list[Stretch]:
        store, path = fs.FileSystem.from_uri(self.folder)
        files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
        manifests = [f for f in files if f.base_name.startswith("manifest-")]
        if not manifests:
            return [Stretch(f.base_name, 0, f.size) for f in files if f.base_name.endswith((".warc", ".warc.gz"))]
        found = []
        for manifest in manifests:
            with store.open_input_file(manifest.path) as lines:
                for written in map(json.loads, lines.read().splitlines()):
                    ends = [*written["starts"][1:], written["size"]]
                    found += [Stretch(written["file"], *span) for span in zip(written["starts"], ends)]
        return found

    def read(self, partition: Stretch | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        tests = [(header, DECIDED[type(f)](f)) for header, f in self.filters]
        kind, rows, size = to_arrow_schema(self.schema), [], 0

        def wanted(headers: dict[str, str]) -> bool:
            return all(test(headers.get(header)) for header, test in tests)

        store, path = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(posixpath.join(path, partition.file)) as file:
            for headers, length, payload in records(file, partition.start, partition.end, wanted, self.payload):
                row = {name: headers.get(title) for name, title in HEADERS.items()}
                rows.append(row | {"headers": list(headers.items()), "payload_bytes": length, "payload": payload})
                size += len(payload or b"") + 500
                if size >= HANDED:
                    yield pa.RecordBatch.from_pylist(rows, schema=kind)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=kind)


class WarcDataSource(datasource.DataSource):
    """``format("warc")``; the option ``payload=false`` leaves contents undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with predicates pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of the rows with one content, that with the largest page_id is a response;
    the others are revisits, which name it and leave the content out. A null html
    is empty content. A row without page_id has a record without a number, and is
    a response only if all rows of its content lack one. Rows that repeat a
    page_id and content are alike. Control characters and white space in an
    address are percent-encoded; other columns are not read.
    """
    spark = pages.sparkSession
    use_warc(spark)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", content.alias("content"), F.sha1(content).alias("digest"))
    # Contents that occur once need no partner. Written first, so that Spark can split a digest with many pages.
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    named = rows.join(stored(repeated.select("digest", "first"), "repeated-pages"), "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    named.select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.regexp_replace(F.regexp_replace("url", r"[\r\n]", "%0A"), r"[\x00-\x20]", "%20").alias("target_uri"),
        F.when(revisit, name("first")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.lit(None).cast("map<string, string>").alias("headers"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("content")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``, with the columns of ``SCHEMA``."""
    use_warc(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest (bare), record_type and refers_to of pages' records."""
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
