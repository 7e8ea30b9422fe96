"""Spelling variants against a plain version that tries every change of a letter. All texts are made up."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwindow.llm import spelling, stored

LOWER = {i: i + 32 for i in range(65, 91)}
TEXTS = [
    "Letters letters LETTERS leters lettters letterz lettersx, étéétéé étéétée ÉtéÉté", None, "", "aaaaaaa aaaaaab aaaaaa aaaaaaaa baaaaaa×÷",
    "letters " * 400 + "lettrs " * 40 + "lettrz " * 6, "日本語letters中 a_letters9letters", "z" * 3000,
]


def plain(counts, times=5):
    letters, found = {c for w in counts for c in w}, {}
    for word, n in counts.items():
        near = {word[:i] + word[i + 1 :] for i in range(len(word))} | {word[:i] + c + word[i + k :] for k in (0, 1) for i in range(len(word) + 1 - k) for c in letters}
        near = [w for w in near if w in counts and w != word]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= times * n else None, n, len(near))
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {w: (form, roots[w], n, near, counts.get(form)) for w, (form, n, near) in found.items()}


def counted(rows, every):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            sign = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if sign % every == 0:
                run = run[: sign % len(run)] + run[sign % len(run) + 1 :]
            counts[run] += len(run) >= 6
    return {w: n for w, n in counts.items() if n >= 2}


def slips(every):
    """Leaves a letter out of some words, as ``counted`` does."""

    def slip(doc_id, word):
        sign = zlib.crc32(f"{doc_id}:{word.decode('latin-1')}".encode())
        return word if sign % every else word[: sign % len(word)] + word[sign % len(word) + 1 :]

    return slip


@pytest.mark.parametrize("every", [1, 3, 199])
def test_variants_equal_a_plain_version(spark, monkeypatch, every):
    stored.prepare_workers(spark)
    rows = [(i if i % 5 else None, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    words = spelling.word_counts(docs, least_count=2, change=slips(every))
    counts = counted(rows, every)
    assert {r["word"]: r["n"] for r in words.collect()} == counts
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    short = {w: n for w, n in counts.items() if len(w) < 100}  # the plain version is too slow for a word of 3000 letters
    assert {w: r for w, r in found.items() if w in short} == plain(short)


def test_forms_are_followed_to_the_last(spark):
    stored.prepare_workers(spark)
    words = [("a" * 6 + "b" * i, 6**i) for i in range(9)] + [("😀abcde", 1), ("😁abcde", 9)]
    found = {r["word"]: r["root"] for r in spelling.spelling_variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert found == {w: words[8][0] if w[0] == "a" else "😁abcde" for w, _ in words}


def test_letters_alike_meet_once(spark):
    words = spark.createDataFrame([("xaaay", 1), ("xaay", 1), ("xaaaay", 1)], "word string, n long")
    near = spelling.near_words(words).groupBy("word").agg(F.count("*"), F.count_distinct("near")).collect()
    assert sorted(map(tuple, near)) == [("xaaaay", 1, 1), ("xaaay", 2, 2), ("xaay", 1, 1)]


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect() == []
