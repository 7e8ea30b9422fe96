"""WARC archives: what is written is read back, and unwanted records are passed over. All pages are made up."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopwindow.llm import stored, warc

PAGES = [
    (1, "http://a.example/ b\n", "x" * 200_000), (2, None, "x" * 200_000), (3, "u", None), (4, "u", ""), (5, "é", "é\r\n\r\nWARC/1.1"),
    (None, "u", "alone"), (None, "u", "x" * 200_000), (7, "u", "twice"), (7, "u", "twice"), (8, "", "last"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    stored.prepare_workers(spark)
    folder = f"file://{tmp_path_factory.mktemp('warc')}/pages"
    pages = spark.createDataFrame([(*p, "other") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    warc.archive_pages(pages, folder)
    return folder


def test_pages_come_back(spark, archives):
    records = warc.read_archives(spark, archives)
    found = sorted(warc.archived_pages(records).collect(), key=str)
    contents = {p: html or "" for p, _, html in PAGES if p}
    want = []
    for page_id, _, html in PAGES:
        content = (html or "").encode()
        first = max((p for p, c in contents.items() if c == (html or "")), default=None)
        revisit = first is not None and page_id != first
        want.append((page_id, len(content), base64.b32encode(hashlib.sha1(content).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    assert [tuple(r) for r in found] == sorted(want, key=lambda r: str(found[0].__class__(**dict(zip(found[0].__fields__, r)))))
    whole = records.where("record_type = 'response'").select("record_id", F.col("payload").cast("string")).collect()
    assert all(text == contents[int(name[10:-1])] for name, text in whole if name != "<urn:page:>")
    assert records.where("record_type = 'revisit' and payload is not null").isEmpty()


def test_header_predicates_are_decided_while_reading(spark, archives):
    chosen = warc.read_archives(spark, archives).where("record_type = 'revisit' and refers_to = '<urn:page:2>'")
    assert "Filter (" not in chosen._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["record_id"] for r in chosen.collect()) == ["<urn:page:1>", "<urn:page:>"]


def test_unwanted_contents_are_not_decoded(tmp_path):
    records = [warc.record({**dict.fromkeys(warc.HEADERS), "record_type": kind, "content_type": "application/http", "payload": content, "payload_bytes": len(content)}) for kind, content in (("request", random.Random(1).randbytes(10**6)), ("response", b"ok"))]
    members = bytearray(b"".join(map(warc.gzip_member, records)))
    members[500_000:900_000] = bytes(400_000)  # made-up damage inside the first record's content
    (tmp_path / "a").write_bytes(members)
    store, path = warc.fs.FileSystem.from_uri(f"file://{tmp_path}/a")
    with store.open_input_file(path) as file:
        found = list(warc.records(file, 0, len(members), lambda headers: headers["WARC-Type"] == "response", True))
    assert [(size, payload) for _, size, payload in found] == [(2, b"ok")]


@pytest.mark.parametrize("payload", [True, False])
def test_archives_of_other_writers(spark, archives, tmp_path, payload):
    """The same records uncompressed, and in gzip members without a stated length."""
    stored.prepare_workers(spark)
    plain, packed = tmp_path / "plain", tmp_path / "packed"
    plain.mkdir(), packed.mkdir()
    for i, file in enumerate(sorted(Path(archives.removeprefix("file://")).glob("*.warc.gz"))):
        text = gzip.decompress(file.read_bytes())
        (plain / f"{i}.warc").write_bytes(text)
        (packed / f"{i}.warc.gz").write_bytes(gzip.compress(text) if text.count(b"WARC-Type") == 1 else b"".join(gzip.compress(r) for r in split_records(text)))
    columns = ["record_id", "payload_bytes", "payload"]
    want = sorted(map(str, warc.read_archives(spark, archives, payload).select(columns).collect()))
    for folder in (plain, packed):
        assert sorted(map(str, warc.read_archives(spark, f"file://{folder}", payload).select(columns).collect())) == want


def split_records(text):
    found = []
    while text:
        head = text.index(b"\r\n\r\n")
        size = int(text[:head].split(b"\r\nContent-Length: ")[1].split(b"\r\n")[0])
        found.append(text[: head + size + 8])
        text = text[head + size + 8 :]
    return found


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []
