"""From raw documents to packed training sequences.

``STAGES`` are applied in turn; each works on all that the one before it kept,
and what it rejects is gone. ``run`` writes every stage's result as Parquet
under the session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwindow.llm.jobs import tokenizer_file
from shopwindow.llm.language import documents_in_a_language
from shopwindow.llm.near_duplicates import without_near_duplicates
from shopwindow.llm.packing import cut_documents, pack
from shopwindow.llm.quality import good_documents
from shopwindow.llm.stored import prepare_workers, stored, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    prepare_workers(spark)
    return documents_in_a_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good, neither tiny nor repetitive."""
    return good_documents(docs, table(spark, folder, "labels").where("quality = 1"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of at most 2048 tokens."""
    return pack(cut_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, end_id=0), 2048)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training data of the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
