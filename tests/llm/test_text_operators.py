"""Text operators on small rows made up for the test, held against plain Python versions."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwise.llm.byte_pairs import encoded_documents, tokenizer_definition
from tagwise.llm.language import in_known_languages, language_of, train
from tagwise.llm.licenses import document_licenses, license_places
from tagwise.llm.mixing import flight, mix, mixed_documents, share_out
from tagwise.llm.near_duplicates import near_duplicates, one_of_each_group
from tagwise.llm.repeats import cut_repeats, without_repeats
from tagwise.llm.token_shards import END_OF_DOCUMENT, TOKENIZER_FILE, Shard, compress, read_token_shards, write_token_shards
from tagwise.llm.tokens import WordTable
from tagwise.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, unit int"
WORDS = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
BASE = " ".join(WORDS[:120])
TEXTS = [
    BASE, BASE, BASE.replace("wordba", "changed"), " ".join(WORDS[150:280]), None, "", " ", "one", "one", "one two",
    "é" * 60 + " " + BASE, "中文 <|endoftext|>  x", "a\n\n b\t c  ", BASE + " " + " ".join(WORDS[150:280]),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "en" if k % 2 else None, None if k == 3 else f"s{k % 3}", 0, 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, BASE, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, empty):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, width=2).collect() if r.doc_id is not None}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert near_duplicates(empty).count() == 0
    kept = [r.doc_id for r in one_of_each_group(documents).select("doc_id").collect()]
    assert kept.count(0) == 1 and 1 not in kept and 4 in kept


def linked_pairs(spark, groups):
    """Texts of single words, made up for the test: per group one text for each number, with so many words of its own and the shared ones."""
    rows = []
    for g, (shared, own) in enumerate(groups):
        for k, n in enumerate(own):
            words = [f"g{g}s{w}" for w in range(shared)] + [f"g{g}t{k}w{w}" for w in range(n)]
            rows.append((1000 * g + k, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1)
    return {(r.component_id, r.doc_id) for r in found.where("NOT kept").collect()}


def test_similar_pair_among_texts_of_one_template(spark):
    # the first two texts share 19 of 23 words; no other two share four fifths
    assert linked_pairs(spark, [(19, [2, 2] + [3] * 100)] * 12) == {(1000 * g, 1000 * g + 1) for g in range(12)}


def test_short_texts_of_exactly_four_fifths(spark):
    # 28 of 35 words are shared
    assert linked_pairs(spark, [(28, [3, 4])] * 30) == {(1000 * g, 1000 * g + 1) for g in range(30)}


def test_repeats_equal_a_scan_of_all_windows(documents, empty):
    data = [(t or "").encode() for t in TEXTS]
    first = {}
    for k, b in enumerate(data):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], k)
    want = {}
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < k:
                gone[p : p + 50] = True
        want[k] = int(gone.sum())

    def finish(rows, p, marked):
        return pa.record_batch({"doc_id": rows["doc_id"].combine_chunks(), "n": np.diff(np.concatenate([[0], np.cumsum(marked)])[p.starts])})

    found = without_repeats(documents, 50, finish, "doc_id long, n long").where("doc_id IS NOT NULL").distinct().collect()
    assert {r.doc_id: r.n for r in found} == want
    cut = cut_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()
    assert cut_repeats(empty).count() == 0


def test_token_shards_give_back_the_ids(spark, documents, empty):
    definition = tokenizer_definition(file=TOKENIZER_FILE)
    tokenizer, path = Tokenizer.from_str(definition), new_work_dir(spark, "test-shards")
    write_token_shards(documents.where("doc_id > 0"), path, definition)
    rows = read_token_shards(spark, path, lambda ids: ids.tolist(), "array<long>").orderBy("start").collect()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT] for t in TEXTS[1:]]
    assert [r.found for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:k])) for k in range(len(want))]
    shard = Shard(compress(definition, 1, np.arange(60), pa.array([BASE] * 60)))
    ids = shard.ids()
    assert len(shard.symbols) < len(ids) / 10
    assert (shard.stretch(100, 500) == ids[100:500]).all() and (shard.document(7) == ids[: len(ids) // 60]).all()
    write_token_shards(empty, path + "-empty", definition)
    assert read_token_shards(spark, path + "-empty", len, "long").count() == 0


def test_byte_pairs_round_trip(documents, empty):
    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    for r in encoded_documents(documents.where("doc_id IS NOT NULL"), definition).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.ids, r.decoded) == (tokenizer.encode(text, add_special_tokens=False).ids, text)
    assert encoded_documents(empty, definition).count() == 0


def test_mix_reaches_targets(documents, empty, spark):
    assert share_out([10, 100], [5, 1], 110, 2) == [20.0, 90.0]
    sizes, chances = np.arange(1, 1001), np.full(1000, 0.3)
    moved = flight(sizes, chances, 1)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert abs(moved.sum() - 300) < 1e-6 and abs(moved @ sizes - chances @ sizes) < 1e-3
    rows = spark.range(600).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 50)) AS text", "concat('s', id % 3) AS source")
    found = mix(rows).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 50 for r in found)
    assert mixed_documents(documents).columns == documents.columns
    assert mix(empty).count() == 0


def test_languages_and_rejection(spark, empty):
    english, german = "the house and the garden are there ", "das haus und der garten sind nicht hier "
    rows = [(k, (english if k % 2 else german) * (1 + k % 5), "en" if k % 2 else "de") for k in range(80)]
    models = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    cases = ["The garden and the house", "Der Garten und das Haus", None, "123 !", "qxzj vkqw zzxq jjqv " * 5]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(cases)], "k int, text string").select("k", language_of(spark, models, "text").alias("l")).orderBy("k").collect()
    assert [r.l.lang_pred for r in found][:4] == ["en", "de", "und", "und"]
    assert [r.l.rejected for r in found] == [False, False, True, True, True]
    assert in_known_languages(empty).count() == 0


def test_license_places(spark, empty):
    cases = {"  Under the MIT license. CC BY-NC": [("cc-by-nc", 4), ("mit", 0)], "under the license": [], "": []}
    rows = spark.createDataFrame([(t, 5) for t in [*cases, None]], "text string, n_words int")
    for r in license_places(rows).collect():
        assert sorted((p.label, p.start) for p in r.places) == cases[r.text or ""]
    assert license_places(empty).count() == 0


def test_license_scores_end_at_one(spark, tmp_path):
    notice = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    rows = [(0, notice + " as published by the Free Software Foundation."), (1, "under the MIT license"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[1].base_labels == "mit" and (found[1].first_word, found[1].last_word, found[2].n_words) == (0, 0, 0)


def test_plain_words_are_cut_into_runs_together():
    words = ["Word7", "a-b", "x", "42", "(end)", "WORD7", "don't", "é"]
    table = WordTable(tokenizer_definition(file=TOKENIZER_FILE), drops_blanks=True)
    want = [np.array(table.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32).tobytes() for w in words]
    assert table._through_runs(words[:6]) == want[:6]
    assert table.ids_of(words) == table.ids_of(words) == want
