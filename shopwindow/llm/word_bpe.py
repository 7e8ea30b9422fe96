"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

The tokenizer of the file lower-cases, drops white space and never joins what
spaces part, so a text's ids are the ids of its parts in turn. Parts repeat a
lot; each is encoded once while it is remembered, from task to task.

A text's new parts of Latin letters are merged by ``tiktoken``, all in one call. It
merges in order of rank, so it is used only if the file numbers its pieces in the
order of their merges.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shopwindow.llm.byte_bpe import byte_characters
from shopwindow.llm.memo import Memo

#: The words that the file's pre-tokenizer finds in lower-case Latin text.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall
#: Printable ASCII and precomposed Latin letters, which need no normalising but lower case.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ɏ]*").fullmatch
#: ``WORDS`` for such text in lower case, and the spaces.
WORDS_AND_SPACES = re.compile(r"[a-zß-öø-ɏ]+| |'(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+").findall

#: Parts held before all are forgotten, of at most ``LONGEST`` characters: about 40 MB in a process.
REMEMBERED, LONGEST = 200_000, 40
#: Ends a word for ``tiktoken``, where the file has the suffix ``</w>``; white space is in no word.
END, SUFFIX = b"\n", "</w>"


def ranked_merges(content: dict, letters: list[str]) -> Callable[[str], list[int]] | None:
    """A function from a word and ``END`` to its ids, if the pieces of ``content`` are numbered in the order of their merges."""
    pieces, merges = content["model"]["vocab"], content["model"]["merges"]
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    single = [letter + end for end in ("", SUFFIX) for letter in letters]
    if content["model"].get("end_of_word_suffix") != SUFFIX or [pieces.get(p) for p in joined] != list(range(len(single), len(single) + len(joined))):
        return None
    if {pieces.get(p) for p in single[: len(letters)]} != set(range(len(letters))) or {pieces.get(p) for p in single[len(letters) :]} != set(range(len(letters), len(single))):
        return None
    byte_of = {letter: bytes([i]) for i, letter in enumerate(letters)}
    ranks = {b"".join(byte_of[c] for c in p.removesuffix(SUFFIX)) + END * p.endswith(SUFFIX): pieces[p] for p in single + joined}
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}).encode_ordinary if len(ranks) == len(single) + len(joined) else None


class WordBpe:
    """Encodes texts by a tokenizer file's content."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_str(data.decode())
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.letters = self.library.model, byte_characters()
        self.merged = ranked_merges(json.loads(data), self.letters)
        self.words, self.known = Memo(self._word), {}
        self.space = self.merged(" \n") if self.merged else None  # in no word

    def _word(self, word: str) -> bytes:
        mapped = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        ids = [token.id for token in self.model.tokenize(mapped)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        if LATIN(part):
            return b"".join(map(self.words.__getitem__, WORDS(part.lower())))
        ids = self.library.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, parts: Iterable[str]) -> None:
        """Encode new parts; the ids of a space tell where each Latin one ends."""
        latin = [part for part in parts if LATIN(part)] if self.merged else []
        if latin:
            words = WORDS_AND_SPACES(" ".join(latin).lower() + " ")
            ids = np.array(self.merged("\n".join(words) + "\n"), "<u4")
            data, start = ids.tobytes(), 0
            for part, end in zip(latin, (4 * np.flatnonzero(ids == self.space[0])).tolist()):
                self.known[part] = data[start:end]
                start = end + 4
        for part in parts:
            if part not in self.known:
                self.known[part] = self._part(part)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null or empty text has none."""
        parts = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(parts).difference(self.known)
        self._learn(new)
        ids = b"".join(map(self.known.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST:
                del self.known[part]
        return ids


@lru_cache(maxsize=2)
def loaded(data: bytes) -> WordBpe:
    """The encoder of a file's content, made once in a process."""
    return WordBpe(data)
