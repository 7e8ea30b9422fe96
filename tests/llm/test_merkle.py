"""The hash tree against a plain version that holds every level. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shopwindow.llm import merkle, stored


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def plain(rows):
    trees = {}
    for lang, _, leaf, now in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(lang, []).append((leaf, now))
    built = [levels([leaf for leaf, _ in tree]) for tree in trees.values()]
    top, found = levels([tree[-1][0] for tree in built]), []
    for t, tree in enumerate(trees.values()):
        for i, (leaf, now) in enumerate(tree):
            proof = ""
            for way, at in ((built[t], i), (top, t)):
                for level in way[:-1]:
                    other = level[at ^ 1] if at ^ 1 < len(level) else ""
                    proof, now, at = proof + other, digest(other, now) if at & 1 else digest(now, other), at >> 1
            found.append((leaf, built[t][-1][0], top[-1][0], proof, now))
    return sorted(found)


@pytest.mark.parametrize("sizes, height", [({"en": 37, None: 1, "é": 2, "": 5}, 1), ({"en": 37, "de": 64, None: 9}, 2), ({"en": 37, "de": 1}, 12), ({"en": 1}, 3)])
def test_proofs_equal_a_plain_version(spark, sizes, height):
    stored.prepare_workers(spark)
    rows = [(lang, i // 2 if i % 7 else None, digest(str((lang, i))), digest(str((lang, i)), "!" * (i % 3 == 0))) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, doc_id long, leaf string, now string, tree long").repartition(5)
    hashes = table.select("lang", "doc_id", F.unhex("leaf").alias("leaf"), F.unhex("now").alias("now"))
    found = merkle.merkle_proofs(hashes, "lang", "doc_id", height).collect()
    texts = sorted(tuple(bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof", "folded")) for r in found)
    assert texts == plain(rows)
    altered = {r["leaf"] for r in found if r["folded"] != r["root"]}
    assert altered == {r["leaf"] for r in found if r["leaf"] != r["now"]}


def test_leaf_hash(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert bytes(row.select(merkle.leaf_hash(*map(F.col, "abcd"))).first()[0]).hex() == digest("2:12-2:é0:")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, leaf binary, now binary")
    assert merkle.merkle_proofs(empty, "lang", "doc_id").collect() == []
