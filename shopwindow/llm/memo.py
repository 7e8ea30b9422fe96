"""Answers kept for repeated arguments, and hashes of words."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np


class Memo(dict):
    """``memo[x]`` is ``work(x)``, computed once while it is remembered.

    Answers are held in two generations of ``limit`` each: when the younger is
    full it becomes the older, whose answers are taken over as they are asked
    for again. Arguments of more than ``longest`` characters are worked out each
    time. That bounds a process's memory in bytes on any vocabulary and keeps
    what is frequent.
    """

    def __init__(self, work: Callable, limit: int = 200_000, longest: int = 40):
        super().__init__()
        self.work, self.limit, self.longest, self.older = work, limit, longest, {}

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.work(key)
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        """Give the memory back; a process may have other work after a task."""
        self.clear()
        self.older = {}


def word_hash(word: bytes) -> int:
    """A 64-bit hash of a word, equal in every process."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


HASHES = Memo(word_hash)
#: An odd number; its powers weigh the places of a window's words.
PLACE = 0x9E3779B97F4A7C15


def words_of(text: str) -> list[bytes]:
    """Words are runs of anything but space and the control characters 9 to 13."""
    return text.encode("utf-8", "surrogatepass").split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words that follow each other (none if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(PLACE)
        total += hashes[i : i + count]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)
