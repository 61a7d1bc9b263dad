"""Licence places against a plain scan of all words.  The texts are made up for the test."""

import random
import re

from tagwise.llm.licenses import PHRASES, TEMPLATES, license_places


def scanned(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    places = {(label, k) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
    return len(words), places


def test_places_equal_a_plain_scan(spark):
    rng = random.Random(8)
    parts = ["under the MIT", "license", "(Apache) License, Version 2", "CC-BY-NC", "cc by", "the", "mit é", "\n", "under", "version 2"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(120)]
    texts += [None, "", " ,", "under the mit license", "x " * 30_000 + "cc by nc " * 3, texts[0]]
    rows = [(k, t, f"w{k}", k, "l", "r") for k, t in enumerate(texts)]
    found = license_places(spark.createDataFrame(rows, "doc_id long, text string, words string, rare int, lead string, row string")).collect()
    assert len(found) == len(rows) and sum(bool(scanned(t)[1]) for t in texts) > 20
    for r in found:
        assert (r.text, r.words, r.rare, r.lead, r.row) == (texts[r.doc_id], f"w{r.doc_id}", r.doc_id, "l", "r")
        assert (r.n_words, {(p.label, p.start) for p in r.places if p.base}) == scanned(r.text)


def test_passages_may_differ_but_not_in_their_key_phrase(spark):
    rows = []
    for label, passage, key in TEMPLATES:
        first = next(w for w in passage.split() if w not in key.split())
        rows += [(f"{label} whole", f"so {passage} end"), (f"{label} changed", f"so {passage.replace(first, 'other', 1)} end"), (f"{label} broken", passage.replace(key, key + "x"))]
    found = {r.name: {p.label: p for p in r.places if not p.base} for r in license_places(spark.createDataFrame(rows, "name string, text string")).collect()}
    for label, _, _ in TEMPLATES:
        whole = found[f"{label} whole"][label]
        assert whole.start == 1 and abs(whole.support - 1) < 1e-9
        assert 0.7 <= found[f"{label} changed"][label].support < 1 and label not in found[f"{label} broken"]
