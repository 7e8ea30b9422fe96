"""Named jobs over a data folder: ``job(spark, folder) -> DataFrame``.

Each reads whole tables and applies one operator. Tokenizer files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.byte_bpe import encoded_and_decoded
from shopwindow.llm.language import predicted_languages
from shopwindow.llm.licences import scanned_licences
from shopwindow.llm.near_duplicates import near_duplicate_groups
from shopwindow.llm.packing import cut_documents, pack
from shopwindow.llm.quality import judged
from shopwindow.llm.search import coded, top_inner_products
from shopwindow.llm.sharding import sharded_by_bytes
from shopwindow.llm.stored import table
from shopwindow.llm.token_files import read_token_files, write_token_files
from shopwindow.llm.warc import archive_pages, archived_pages, read_archives
from shopwindow.session import run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharded_by_bytes(table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    vectors = coded(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning."""
    return predicted_languages(table(spark, folder, "documents"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and of the bytes they decode to."""
    coded_texts = encoded_and_decoded(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded_texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document; documents labelled good are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return judged(table(spark, folder, "documents"), trusted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to sequence files, and read them back."""
    places = write_token_files(table(spark, folder, "documents"), run_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(places).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048."""
    pieces = cut_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return scanned_licences(table(spark, folder, "documents"))


def archived_and_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write a record for every page to WARC archives, and read their headers back."""
    archives = run_dir(spark, "archives")
    archive_pages(table(spark, folder, "pages"), archives)
    return archived_pages(read_archives(spark, archives, payload=False))
