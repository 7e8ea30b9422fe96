"""Byte-level BPE by a SentencePiece model that is written from a rank file.

A rank file lists byte strings by merge order. Each byte stands for one
printable character, so every entry becomes a text piece; its score is the
negative rank, which makes SentencePiece merge in rank order. The model file is
serialised here, nothing is trained.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.memo import Memo

#: How the rank files' vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the next from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by byte string from lines of base64 text and rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines())}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_file(ranks: dict[bytes, int]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    letters, by_rank = byte_characters(), {rank: piece for piece, rank in ranks.items()}
    size, normal, unknown, unused = max(by_rank) + 1, 1, 2, 5
    out = []
    for rank in range(size):
        text = "".join(letters[b] for b in by_rank[rank]) if rank in by_rank else f"<unused {rank}>"
        kind = normal if rank in by_rank else unused
        out.append(_field(1, _field(1, text.encode()) + _field(2, -float(rank)) + _field(3, kind)))
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    bpe, none = 2, 2**64 - 1  # the model type; -1 as a varint
    trainer = _field(3, bpe) + _field(4, size + 1) + _field(40, size) + b"".join(_field(n, none) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, trimming or escapes
    return b"".join([*out, _field(2, trainer), _field(3, normalizer)])


class ByteBpe:
    """Encodes and decodes texts by the ranks of a file's content."""

    def __init__(self, data: bytes):
        self.ranks = read_ranks(data)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_file(self.ranks))
        self.letters = byte_characters()
        self.split = regex.compile(SPLIT).findall
        self.open_space = regex.compile(r" (?:\s|\Z)").search
        back = {letter: b for b, letter in enumerate(self.letters)}
        pieces = map(self.model.id_to_piece, range(len(self.ranks)))
        self.bytes_of = [bytes(map(back.__getitem__, piece)) for piece in pieces]
        self.tokens = Memo(self._token)
        self.after_space = Memo(lambda chunk: self._tokens(" " + chunk))

    def _token(self, token: str) -> bytes:
        raw = token.encode()
        whole = self.ranks.get(raw)  # an entry of the vocabulary is taken as it is
        ids = self.model.encode("".join(map(self.letters.__getitem__, raw))) if whole is None else [whole]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _tokens(self, text: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        The split pattern always starts a new match at a space before a
        non-space, so texts are looked up in parts cut there.
        """
        if self.open_space(text):
            return self._tokens(text)
        first, *rest = text.split(" ")
        return self._tokens(first) + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def loaded(data: bytes) -> ByteBpe:
    """The encoder of a file's content, made once in a process."""
    return ByteBpe(data)


def byte_bpe_columns(spark: SparkSession, ranks_path: str):
    """Two column functions for the rank file at ``ranks_path``: ``encode(text)`` and ``decode(ids)``.

    ``encode`` gives a text's ids as packed little-endian unsigned 32-bit
    integers; null and empty texts have none. ``decode`` gives the text's UTF-8
    bytes back. Special tokens' names in a text are ordinary text.
    """
    with open(ranks_path, "rb") as file:
        data = spark.sparkContext.broadcast(file.read())  # about a megabyte, whatever the input

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        work = loaded(data.value).encode
        return pd.Series([work(text or "") for text in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        work = loaded(data.value).decode
        return pd.Series([work(x or b"") for x in ids], dtype=object)

    def both(name):
        return lambda column: (encode if name == "encode" else decode)(column)

    return both("encode"), both("decode")


def encoded_and_decoded(docs, ranks_path: str, text: Column | str = "text"):
    """Per document: doc_id, ``ids`` (packed) and ``decoded`` (the bytes they stand for)."""
    encode, decode = byte_bpe_columns(docs.sparkSession, ranks_path)
    ids = encode(F.col(text) if isinstance(text, str) else text)
    return docs.select("doc_id", ids.alias("ids")).withColumn("decoded", decode("ids"))
