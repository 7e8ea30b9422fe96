"""Quality rules: counted measures, and a language-model ratio against trusted documents.

Two multinomials over hashed byte n-grams are counted, one over all documents
and one over trusted ones. A document's score is the mean, over its n-grams, of
the log of how much likelier the trusted documents make them. Text that
resembles trusted text scores above zero; every document under a fixed
threshold is rejected, so the same text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.llm.memo import HASHES, hashes_of, window_hashes, words_of

#: Hashed n-grams fall into so many buckets; a model is one number for each.
BUCKETS = 1 << 14
N = 4
SYMBOLS = b"#*$%&|<>"
#: Lowest score of a document that stays; trusted documents score about 0, most above -0.05.
THRESHOLD = -0.15
MEASURED = "_quality_measures"


def gram_buckets(raw: bytes) -> np.ndarray:
    """Bucket of every run of ``N`` bytes."""
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(codes) < N:
        return np.empty(0, np.uint32)
    packed = codes[: len(codes) - N + 1].copy()
    for i in range(1, N):
        packed |= codes[i : len(codes) - N + 1 + i] << np.uint32(8 * i)
    packed *= np.uint32(2654435761)
    return packed >> np.uint32(32 - 14)


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal a line before them."""
    lines = raw.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.split(None, 1)]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    windows = window_hashes(hashes_of(words), size)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def measures(text: str, ratio: np.ndarray) -> tuple:
    raw, words = text.encode("utf-8", "surrogatepass"), words_of(text)
    spaces = len(raw) - sum(map(len, words))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    grams = gram_buckets(raw)
    score = float(ratio[grams].mean()) if len(grams) else 0.0
    return len(words), len(text) - spaces, symbols, repeated_lines(raw), repeated_words(words), score


MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("score", T.DoubleType())]
)


def trusted_ratio(docs: DataFrame, trusted: DataFrame, sample: int = 4000) -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted documents against all documents.

    The corpus model counts every document of ``docs``. The target model counts
    those of at most ``sample`` ids of ``trusted``, taken by a hash of the id,
    so its bound holds at any size. Each bucket starts at one. Without trusted
    documents all ratios are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
                found = np.bincount(gram_buckets((text.as_py() or "").encode("utf-8", "surrogatepass")), minlength=BUCKETS)
                corpus += found
                if good:
                    target += found
        some = np.flatnonzero(corpus)
        yield pa.record_batch({"bucket": some, "corpus": corpus[some], "target": target[some]})

    ids = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("good", F.lit(True))), "doc_id", "left").select("text", "good")
    counted = marked.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    totals = np.ones((BUCKETS, 2))
    for row in counted.collect():  # a row for each bucket
        totals[row["bucket"]] += row["corpus"], row["target"]
    if totals[:, 1].max() == 1:
        return np.zeros(BUCKETS)
    shares = np.log(totals / totals.sum(axis=0))
    return shares[:, 1] - shares[:, 0]


def measured_column(ratio: np.ndarray) -> Column:
    """A struct column of the measures and ``score`` of ``text``."""

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measures(text or "", ratio) for text in texts], columns=MEASURES.names)
        HASHES.forget()

    return measure("text")


def judged(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The measures and the verdict for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, ``score``, ``base_failed`` (under 20 words, or over 30 in 100
    words inside repeated 8-word windows) and ``kept``. A null text has no words.
    Other columns are not read; repeated rows are judged alike.
    """
    measured = docs.select("doc_id", measured_column(trusted_ratio(docs, trusted)).alias("m")).select("doc_id", "m.*")
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def base_failed(prefix: str = "") -> Column:
    """Too short, or too repetitive."""
    words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with their columns.

    Null texts go, having no words. Repeated rows are judged alike, and all stay or go.
    """
    measured = docs.withColumn(MEASURED, measured_column(trusted_ratio(docs, trusted)))
    return measured.where(~base_failed(f"{MEASURED}.") & (F.col(f"{MEASURED}.score") >= threshold)).select(*docs.columns)
