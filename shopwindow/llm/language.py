"""Language of a text by a string kernel.

Two texts are alike as far as they hold the same short byte strings: the kernel
is the number of distinct n-grams (n from 1 to 4) present in both, divided by
the root of the product of their numbers. Some labelled texts serve as landmarks
(Nyström), one-versus-rest ridge regression on the similarities to them learns
the languages, and texts are scored in batches by matrix products.

The longer a text, the more n-grams it holds by chance, whatever its language.
Long texts are therefore compared in pieces of nearly equal size, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams are told apart by hashes of so many bits.
BITS = 15
LONGEST = 4
#: Characters of a piece at most; longer texts count as the mean of their pieces.
PIECE = 20_000
#: Texts scored by one matrix product.
BATCH = 128
HAS_LETTER = regex.compile(r"\p{L}").search


def present_grams(text: str) -> np.ndarray:
    """1 for each hash whose n-gram is present in ``text``, else 0."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    found, gram = np.zeros(1 << BITS, np.float32), np.zeros(len(codes), np.uint32)
    for n in range(1, min(LONGEST, len(codes)) + 1):
        gram = gram[: len(codes) - n + 1] | codes[n - 1 :] << np.uint32(8 * (n - 1))
        found[(gram * np.uint32(2654435761) + np.uint32(n * 0x3C6EF372)) * np.uint32(2246822519) >> np.uint32(32 - BITS)] = 1
    return found


def pieces(text: str) -> Iterator[np.ndarray]:
    """``present_grams`` of each piece of ``text``."""
    count = max(1, -(-len(text) // PIECE))
    for i in range(count):
        yield present_grams(text[len(text) * i // count : len(text) * (i + 1) // count])


def mean_grams(text: str) -> np.ndarray:
    """The mean of the pieces' n-grams, each piece scaled to length 1."""
    total, count = np.zeros(1 << BITS, np.float32), 0
    for count, found in enumerate(pieces(text), 1):
        total += found / np.sqrt(max(found.sum(), 1))
    return total / np.float32(count)


def usual_grams(text: str) -> np.ndarray:
    """Whether each hash is present in half of the pieces or more: as many as in one piece, from all of the text."""
    total, count = np.zeros(1 << BITS, np.float32), 0
    for count, found in enumerate(pieces(text), 1):
        total += found
    return 2 * total >= count


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: for each hashed n-gram, its part in the value of every language."""

    languages: list[str]
    weights: np.ndarray
    shift: np.ndarray

    def values(self, texts: list[str]) -> np.ndarray:
        """The regressions' answers, near 1 for a text's language and near -1 for others."""
        out = [np.empty((0, len(self.languages)), np.float32)]
        for at in range(0, len(texts), BATCH):
            out.append(np.stack([mean_grams(t) for t in texts[at : at + BATCH]]) @ self.weights + self.shift)
        return np.concatenate(out)


def fit(texts_grams: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression by landmarks, the first ``landmarks`` rows; scales ``texts_grams`` in place."""
    languages = sorted(set(labels))
    texts_grams /= np.sqrt(np.maximum(texts_grams.sum(axis=1, keepdims=True), 1))
    base = texts_grams[:landmarks]
    sizes, axes = np.linalg.eigh((base @ base.T).astype(float))
    usable = sizes > 1e-6 * sizes.max()
    whiten = axes[:, usable] / np.sqrt(sizes[usable])
    mapped = (texts_grams @ base.T) @ whiten
    wanted = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    shift, centre = wanted.mean(axis=0), mapped.mean(axis=0)
    side = mapped - centre
    solved = np.linalg.solve(side.T @ side + ridge * len(labels) / 100 * np.eye(side.shape[1]), side.T @ (wanted - shift))
    return LanguageModel(languages, (base.T @ (whiten @ solved)).astype(np.float32), (shift - centre @ solved).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """A model of the non-null values of ``lang`` from at most ``per_language`` texts of each.

    The texts are taken by a hash of the text's id, so the sample is bounded at
    any size and the same on every run. Null texts are left out; None if no row
    is left.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language).drop("lang")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(usual_grams(t.as_py())).tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("_rank"), batch.column("lang"), pa.array(bits, pa.binary())], ["rank", "lang", "grams"])

    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").where("lang is not null and text is not null")
    found = texts.select("_rank", "lang", "text").mapInArrow(grams, "rank int, lang string, grams binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["rank"], r["lang"], r["grams"]))  # landmarks: the first texts of every language
    bits = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in found), np.uint8)).reshape(len(found), -1)
    return fit(bits.astype(np.float32), [r["lang"] for r in found])


def language_column(model: LanguageModel | None) -> Column:
    """A struct of ``text``: ``lang_pred`` and ``score``, 0 to 1.

    ``und`` and 0 for null texts, texts without a letter, and without a model.
    The score is 0.5 where the best language is as likely as the rest together.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        rows = [i for i, text in enumerate(texts) if model and text and HAS_LETTER(text)]
        if rows:
            values = model.values([texts.iloc[i] for i in rows])
            names[rows] = np.array(model.languages, object)[values.argmax(axis=1)]
            scores[rows] = np.clip((values.max(axis=1).astype(float) + 1) / 2, 0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict("text")


def held_out() -> Column:
    """Whether a document is kept from learning, for tests of accuracy: a quarter of all, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``held_out``, ``lang_pred`` and ``score``, learned from the documents not held out."""
    model = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_column(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def documents_in_a_language(docs: DataFrame, least: float = 0.35) -> DataFrame:
    """The rows of ``docs`` in a language that the model knows, with their columns.

    Null texts and texts without a letter go. Repeated rows are judged alike, and all
    stay or go; without a labelled text there is no model, and every row goes.
    """
    language = "_language_found"
    found = docs.withColumn(language, language_column(learn_languages(docs.where(~held_out()))))
    return found.where((F.col(f"{language}.lang_pred") != "und") & (F.col(f"{language}.score") >= least)).select(*docs.columns)
