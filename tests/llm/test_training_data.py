"""The training-data operators against plain versions, on small tables made up for the tests."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopwindow.llm import byte_bpe, language, near_duplicates, packing, quality, search, sharding, stored, token_files, tool_calls, word_bpe
from shopwindow.llm.licences import SENTENCES, licence_sentences, licences_of, scanned_licences

ODD = [None, "", " ", "a  b \n c", "it's I'LL 'sabc", "İstanbul ΣΑΣ ẞ ﬁ é", "日本語 текст 🎉", "x" * 5000, "\x1c a\x1fb \x85c", "<|endoftext|> a"]
FILES = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FILES, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    stored.prepare_workers(spark)
    rng = np.random.default_rng(5)
    names = [f"w{i}" for i in range(300)]
    texts = ODD + [" ".join(rng.choice(names, rng.integers(1, 90))) for _ in range(60)]
    for i in range(40):  # near copies of one text, and exact ones
        words = texts[20].split() + names[:60]
        words[int(rng.integers(0, len(words)))] = f"new{i}"
        texts.append(" ".join(words))
    texts += texts[30:40]
    rows = [(i * 3, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long").repartition(4)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_byte_tokens_equal_tiktoken(docs):
    path = os.path.join(FILES, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(file.read()), special_tokens={})
    found = by_id(byte_bpe.encoded_and_decoded(docs, path))
    for row in docs.collect():
        got = found[row["doc_id"]]
        assert np.frombuffer(got["ids"], "<u4").tolist() == plain.encode_ordinary(row["text"] or "")
        assert bytes(got["decoded"]) == (row["text"] or "").encode()


def whole_ids(rows, end):
    with open(WORDS, "rb") as file:
        library = word_bpe.WordBpe(file.read()).library
    return {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, end] for r in rows}


def test_token_files_give_every_text_back(docs, tmp_path):
    want, start = whole_ids(docs.collect(), 1), 0
    found = by_id(token_files.read_token_files(token_files.write_token_files(docs, f"file://{tmp_path}/out", WORDS, length=16)))
    for doc_id in sorted(want):
        row = found[doc_id]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want[doc_id])
        start += len(want[doc_id])
    file = token_files.SequenceFile(str(next((tmp_path / "out").glob("*.arrow"))))
    assert [len(part) for part in file.sequence(0)] == [16, 16]


def test_packed_pieces_fill_sequences_without_gaps(docs):
    want, pieces = whole_ids(docs.collect(), 0), packing.pack(packing.cut_documents(docs, WORDS, 64), 64).collect()
    sequences, texts = {}, {}
    for row in pieces:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        texts.setdefault(row["doc_id"], []).append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    assert {d: [x for _, ids in sorted(parts) for x in ids] for d, parts in texts.items()} == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.1 * sum(map(len, want.values())) / 64 + 1


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 300, 60])
def test_near_duplicates_equal_brute_force(docs, block):
    rows = sorted(docs.collect())
    sets = {}
    for r in rows:
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = by_id(near_duplicates.near_duplicate_groups(docs, block=block))
    assert {d: r["component_id"] for d, r in found.items()} == group
    assert {d: r["n_shingles"] for d, r in found.items()} == {d: len(s) for d, s in sets.items()}


@pytest.fixture
def written(monkeypatch):
    """Sizes of the groups of sets that near_duplicates compares on their full shingles."""
    sizes, plain = [], near_duplicates.stored

    def measured(df, name):
        result = plain(df, name)
        if name in ("groups", "matches"):
            sizes.extend(r["count"] for r in result.groupBy(["g", "part"] if name == "groups" else "g").count().collect())
        return result

    monkeypatch.setattr(near_duplicates, "stored", measured)
    return sizes


def test_pages_of_one_template_stay_in_bounded_groups(spark, written):
    """Pages made up for the test that share 60% of their words; every eleventh has a near copy."""
    stored.prepare_workers(spark)
    common = " ".join(f"t{i}" for i in range(120))
    pages = [(i, " ".join([common, *[f"p{i}x{k}" for k in range(80)]])) for i in range(550)]
    pages += [(550 + i, f"{pages[11 * i][1]} end") for i in range(50)]
    docs = spark.createDataFrame(pages, "doc_id long, text string").repartition(4)
    found = by_id(near_duplicates.near_duplicate_groups(docs, block=10_000))
    assert {d: r["component_id"] for d, r in found.items()} == {i: i if i < 550 else (i - 550) * 11 for i in range(600)}
    assert max(written) < 120 and sum(written) < 3000  # a block holds about 50 pages


def test_four_times_the_template_pages_are_four_times_the_work(spark, written):
    """Pages made up for the test: half of each is common, and every tenth has a near copy."""
    stored.prepare_workers(spark)
    common, counts = " ".join(f"t{i}" for i in range(100)), []
    for size in (250, 1000):
        pages = [(i, " ".join([common, *[f"p{i}x{k}" for k in range(100)]])) for i in range(size)]
        pages += [(size + i, f"{text} end") for i, text in pages[::10]]
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(pages, "doc_id long, text string").repartition(4))
        assert found.where("kept").count() == size
        counts.append(sum(written))
        written.clear()
    assert counts[1] < 5 * counts[0], counts


def test_links_join_what_no_hub_joins(spark):
    """A made-up chain of texts: each is near the next, but the ends are far from the middle."""
    stored.prepare_workers(spark)
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[10 * i : 10 * i + 100])) for i in range(30)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_less_similar_documents_than_signatures_find_are_refused(docs):
    with pytest.raises(ValueError, match="at least 75"):
        near_duplicates.near_duplicate_groups(docs, percent=60)


def test_one_row_stays_of_copies_with_repeated_or_missing_ids(spark):
    stored.prepare_workers(spark)
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (None, "g h i j k l"), (None, "m n o p q r"), (None, "M n o p q r")]
    rows += [(3, "s t u v w x"), (3, "other words than those of the row before"), (None, None), (None, None), (4, "y z")]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r["text"] or "").lower() for r in left)
    assert texts == ["", "", "a b c d e f", "g h i j k l", "m n o p q r", "other words than those of the row before", "s t u v w x", "y z"]
    assert (2, "g h i j k l") in left


def test_shards_are_even_and_keep_equal_texts_together(docs):
    found = by_id(sharding.sharded_by_bytes(docs, 4))
    sizes, shard_of, slots = [0] * 4, {}, {}
    for r in docs.collect():
        row = found[r["doc_id"]]
        assert row["size"] == len((r["text"] or "").encode()) + 16 and row["text_crc32"] == zlib.crc32((r["text"] or "").encode())
        assert shard_of.setdefault(r["text"] or "", row["shard"]) == row["shard"]
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes) - min(sizes) <= 5016  # one text has 5000 bytes


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 4, 20).tolist()) for i in range(120)]
    df = spark.createDataFrame(vectors, "vec_id long, codes array<long>")
    found = search.top_inner_products(df, df.where("vec_id % 10 = 0"), 5).collect()
    for q, own in vectors[::10]:
        want = sorted((-int(np.dot(own, v)), i) for i, v in vectors if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [(k, i, -s) for k, (s, i) in enumerate(want, 1)]
    odd = spark.createDataFrame([(1, None), (2, [None]), (3, [float("nan")]), (4, [0.5])], "vec_id long, embedding array<float>")
    assert search.coded(odd).collect() == [(4, [128])]


def test_languages_of_held_out_documents(spark, data_root):
    found = language.predicted_languages(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    lang = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_length_does_not_lower_the_score_of_a_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = language.learn_languages(docs.where(~language.held_out()))
    for lang in ("fr", "de"):
        texts = [r["text"] for r in docs.where(language.held_out() & (F.col("lang") == lang)).orderBy("doc_id").select("text").collect()]
        joined = "\n".join(texts)
        joined *= -(-5_000_000 // len(joined))
        short, long = model.values([joined[:50_000], joined])
        assert model.languages[long.argmax()] == lang
        assert long.max() > short.max() - 0.1


def test_quality_measures(spark, docs):
    text = "a b c d e f g h\n\na b c d e f g h\n# é"
    assert quality.measures(text, np.zeros(quality.BUCKETS))[:5] == (18, 18, 1, 1, 16)
    found = quality.judged(docs, spark.createDataFrame([], "doc_id long"))
    assert found.count() == docs.count() and not by_id(found)[0]["kept"]


def test_licences(spark):
    texts = ["no mark | here\nReleased under the MIT License.", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. All rights reserved.", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["licences"] for r in scanned_licences(df).orderBy("doc_id").collect()] == [["MIT"], ["MPL-2.0", "all-rights-reserved"], []]


def test_licences_that_name_their_holder():
    bsd = [*SENTENCES["BsdGrant"], *SENTENCES["BsdSource"], *SENTENCES["BsdBinary"]]
    for holder in ("the copyright holder", "Example Inc.", "the University of Somewhere"):  # made-up holders
        clause = SENTENCES["BsdNames"][0].replace("...", holder)
        assert licences_of([name for *_, name in licence_sentences("\n".join([*bsd, clause]))]) == ["BSD-3-Clause"]
    assert licences_of([name for *_, name in licence_sentences("\n".join(bsd))]) == ["BSD-2-Clause"]


@pytest.mark.parametrize(
    "name, licence",
    [("LgplLater21", "LGPL-2.1-or-later"), ("LgplLater3", "LGPL-3.0-or-later"), ("AgplLater3", "AGPL-3.0-or-later"), ("CcBySa", "CC-BY-SA-4.0"), ("Cc0", "CC0-1.0"), ("Unlicense", "Unlicense")],
)
def test_common_licences_are_known(name, licence):
    for text in SENTENCES[name]:
        assert licences_of([found for *_, found in licence_sentences(text.replace("...", "A. Writer has"))]) == [licence]


def test_tool_calls(spark):
    calls = '[{"id":"b","name":"add","arguments":"{\\"y\\": \\"$a\\", \\"x\\": 1}"},{"id":"a","name":"add","arguments":"{\\"x\\":\\"1\\",\\"z\\":2}"},{"id":null,"name":"no","arguments":"{"}]'
    rows = [(1, 0, "assistant", None, calls, None), (1, 1, "tool", "3", None, "a"), (1, 2, "tool", "4", None, "a"), (2, 0, "user", "hi", "junk", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)], "name string, parameter string, type string, required boolean")
    found = [r for r in tool_calls.linked_tool_calls(messages, tools).collect() if r["name"]]
    assert [(r["call_id"], r["level"], r["result"], r["n_results"], r["problems"]) for r in found] == [
        ("a", 0, "3", 2, ["type of x", "unknown z"]),
        (None, 0, None, 0, ["unknown tool"]),
        ("b", 1, None, 0, []),
    ]
    assert found[-1]["canonical"] == '{"arguments":{"x":1,"y":"$a"},"id":"b","name":"add"}'
