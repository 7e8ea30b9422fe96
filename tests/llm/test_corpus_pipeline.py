"""The whole pipeline on a small corpus, quality measures against a recount, and every job on empty tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopwindow.llm import jobs, quality, stored

TABLES = ["documents", "embeddings", "labels"]
JOBS = [
    jobs.byte_balanced_shards,
    jobs.nearest_vectors,
    jobs.document_languages,
    jobs.byte_token_round_trip,
    jobs.document_quality,
    jobs.near_duplicates,
    jobs.token_files,
    jobs.packed_documents,
    jobs.document_licences,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false")
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    stored.prepare_workers(spark)
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored.stored(stage(spark, left, folder), "tested-stage")
        now = {r["doc_id"]: r["text"] for r in left.collect()}
        assert left.columns == columns and now and now.items() <= kept.items(), name
        kept = now
    assert len(set(kept.values())) == len(kept)  # no exact copies are left

    pieces = corpus_pipeline.STAGES[-1][1](spark, left, folder).collect()
    assert {r["doc_id"] for r in pieces} == kept.keys()
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048


def recounted(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_a_recount(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    run = "one two three four five six seven eight nine"
    odd = [None, "", " \n\t", "a\n a\na\n\na", f"{run} {run}\n{run}", "é<ß> |日本| \x1c \x85 # $5", "x " * 40, "w" * 100_000]
    docs = docs.union(spark.createDataFrame(list(enumerate(odd, 10**9)), "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = quality.judged(docs, docs.where(F.col("doc_id") % 2 == 0)).collect()
    assert len(found) == len(texts)
    for r in found:
        measured = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert measured == recounted(texts[r["doc_id"]]), r["doc_id"]
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
