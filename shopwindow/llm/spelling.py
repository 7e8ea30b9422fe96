"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Words are read into two tries, one from the front and one from the back. Every
node has a number, which follows from its parent's number and the letter alone,
so tasks agree on it without a common table. A word is then a set of integer
pairs (node of what comes before, node of what comes after): one pair for each
place between letters, and one for each letter that is skipped. Words that skip a
letter to the same pair differ in that letter; a word that skips a letter to a
pair between the letters of another has that letter more. No more than one word
for each letter of the alphabet can meet under a pair, so groups are small
whatever the vocabulary. Numbers are 64 bits wide and could collide, so the words
that met are compared at last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.stored import stored

#: Letters are A-Z, a-z and U+00C0 to U+00FF. In Latin-1 each is a byte; only A-Z are lower-cased, all else is a space.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Different words that a task counts before it hands them on.
COUNTED = 300_000
#: How a word meets a pair: between letters, skipping a letter like the one before it, or skipping another one.
BETWEEN, SKIP_SAME, SKIP = 0, 1, 2
FIRST_NODE, NODE_FACTOR, MASK = 0xCBF29CE484222325, 0x100000001B3, 2**64 - 1


def words_of(text: str) -> list[bytes]:
    """The lower-cased runs of letters, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, change: Callable[[str, bytes], bytes] | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs`` (doc_id, text), for words long and frequent enough.

    ``change`` may alter a document's words before they are counted. A null
    text has no words; a null doc_id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()

        def handed() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in totals], pa.string())
            return pa.record_batch([words, pa.array(totals.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for word, n in Counter(words_of(text.as_py() or "")).items():
                    if len(word) < least_length:
                        continue
                    if change:
                        word = change(doc_id or "", word)
                        if len(word) < least_length:
                            continue
                    totals[word] += n
                if len(totals) >= COUNTED:
                    yield handed()
                    totals.clear()
        yield handed()

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def nodes_of(letters: list[int]) -> list[int]:
    """Numbers of the trie nodes on the way along ``letters``, the root first."""
    return list(accumulate(letters, lambda node, letter: (node ^ letter) * NODE_FACTOR & MASK, initial=FIRST_NODE))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, 5000) for whole in batches for at in range(0, len(whole), 5000)):
        before, after, kinds, repeats = [], [], [], []
        for word in batch.column("word").to_pylist():
            letters = list(word.encode()) if word.isascii() else [ord(letter) for letter in word]
            front, back = nodes_of(letters), nodes_of(letters[::-1])[::-1]
            before += front[:-1] + front
            after += back[1:] + back
            kinds += [SKIP_SAME if i and letters[i] == letters[i - 1] else SKIP for i in range(len(letters))] + [BETWEEN] * len(front)
            repeats.append(2 * len(letters) + 1)
        rows = np.repeat(np.arange(len(repeats)), repeats)
        nodes = [pa.array(np.array(side, np.uint64).view(np.int64)) for side in (before, after)]
        yield pa.record_batch([*nodes, pa.array(kinds, pa.int32()), batch.column("word").take(rows), batch.column("n").take(rows)], ["before", "after", "kind", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    pairs = words.mapInArrow(_node_pairs, "before long, after long, kind int, word string, n long")
    met = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("kind", "word", "n")).alias("met")).where(F.size("met") > 1)
    # Of equal letters in a row only the first is skipped to a longer word's pair, so two words meet once.
    one = met.select(F.explode("met").alias("one"), "met")
    skipped = (F.col("one.kind") != BETWEEN) & (F.col("other.kind") != BETWEEN)
    longer = F.array_sort(F.array("one.kind", "other.kind")) == F.array(F.lit(BETWEEN), F.lit(SKIP))
    both = one.select("one", F.explode("met").alias("other")).where((skipped | longer) & (F.levenshtein("one.word", "other.word", 1) == 1))
    return both.select(F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from it, for the rows (word, form) of ``forms``.

    Forms become more frequent from one to the next, so there are no circles. A
    round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word of ``words`` (word, n) with the more frequent word that it is a variant of.

    Columns: word, ``form`` (the near word of largest n, the first in code-point
    order of equals, if its n is ``times`` the word's at least; else null),
    ``root`` (the last of the forms that follow from it, or the word itself), n,
    ``n_near`` (number of near words) and ``form_n``. Words are never null and
    not repeated. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(F.negative("near_n").alias("less"), "near")).alias("best")
    )
    near = stored(best.select("word", "n_near", F.col("best.near").alias("near"), F.negative("best.less").alias("near_n")), "near-words")
    often = F.col("near_n") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(often, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("near_n")).alias("form_n")
    )
    formed = stored(formed, "forms")
    roots = followed(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
