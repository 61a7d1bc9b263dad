"""Token alignment and the filter audit on small rows made up for the test, held against plain Python versions."""

import os
import re
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagwise.llm.byte_pairs import pieces_of, tokenizer_definition
from tagwise.llm.filter_audit import audit_filters
from tagwise.llm.token_alignment import PIECE_FILE, Aligner, align_tokens
from tagwise.llm.tokens import WordTable

TEXTS = [
    "the house, the garden", "the house  of   Ümläute\n\n\tand so on", "", None, " ", "  leading and trailing  ", "中文 text 中 文 \U0001f600 !",
    "a <|endoftext|> b </s> <0x0A>", "a literal ▁ mark", "\x00\x01 control", "the house, the garden", "x" * 3000 + " y", "don't can't 12345 1 2 3   z",
    "word " * 5000,
]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


def plain_groups(text, first, second, pieces):
    """Groups of ids as pairs of lists, by walking both token lists side by side."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelled = [[pieces[i] for i in a]]
    spelled.append([bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))])
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    ends = []
    for s in spelled:
        at, found = 0, []
        for p in s:
            at += len(p)
            found.append(at)
        ends.append(found)
    shared, groups, at = set(ends[0]) & set(ends[1]), [], 0
    for cut in sorted(shared):
        groups.append(([i for i, e in zip(a, ends[0]) if at < e <= cut], [i for i, e in zip(b, ends[1]) if at < e <= cut]))
        at = cut
    return groups


def test_alignment_equals_a_plain_walk(spark):
    definition, piece_model = tokenizer_definition(), model()
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    data, at = pieces_of(definition)
    pieces = [data[s:e].tobytes() for s, e in zip(at[:-1], at[1:])]
    groups = [plain_groups(t, first, second, pieces) if len(t or "") < 9000 else None for t in TEXTS]
    groups[-1] = plain_groups("word word", first, second, pieces)[:1] * 4999 + plain_groups("word word ", first, second, pieces)[1:]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(p for found in links for p in set(found))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)

    rows = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs int").repartition(3)
    found = {r.doc_id: r for r in align_tokens(rows, definition, piece_model).collect()}
    assert len(found) == len(TEXTS)
    for k, g in enumerate(groups):
        r = found[k]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g), TEXTS[k]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert (r.n_links, r.count_sum) == (len(links[k]), sum(count[p] for p in links[k]))
        assert r.n_best == sum(count[p] == best[p[0]] for p in links[k])
    assert found[8].n_a == 0 and found[6].n_groups > 0
    assert align_tokens(rows.limit(0), definition, piece_model).count() == 0


AUDITED = [
    "plain words here", "plain words here", None, "", "SHOUTING TEXT " * 3, "a | b", " ".join(f"w{k}" for k in range(60)), " ".join(f"w{k}" for k in range(60)),
    "same " * 80, "same " * 80, "A" + " fine" * 2, " ".join(f"v{k}" for k in range(5000)), "tab\tand\x0bline\r\nends $",
]


def plain_audit(documents, labels):
    """The report by running every order of the filters over the documents one by one."""
    first = {}
    for k, text, _ in sorted(documents):
        first.setdefault(text or "", k)
    fails = {}
    for k, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[k] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < k,
        }
    rows = {}
    for part in {p or "" for _, _, p in documents}:
        ids, total = [k for k, _, p in documents if (p or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if fails[k][f]}
                left -= gone
                total[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[k][f] for k in ids) - len(gone), sum(fails[k][f] and sum(fails[k].values()) == 1 for k in ids),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


@pytest.fixture(scope="module")
def audited(spark):
    documents = [(k, t, [None, "", "web", "books"][k % 4]) for k, t in enumerate(AUDITED)]
    labels = {k: (k % 3 % 2, k % 2 if k % 5 else None) for k in range(0, len(AUDITED), 2)}
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame([(k, q, t) for k, (q, t) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    return documents, labels, frame, marks


def test_audit_equals_running_every_order(audited):
    documents, labels, frame, marks = audited
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in audit_filters(frame, marks).collect()}
    assert found == plain_audit(documents, labels)


def test_audit_of_nothing_and_of_unlabelled_documents(audited):
    _, _, frame, marks = audited
    assert audit_filters(frame.limit(0), marks).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(frame, marks.limit(0)).collect()} == {(0, 0)}


def test_known_words_are_bounded_by_their_text():
    aligner, table = Aligner(tokenizer_definition(), model()), WordTable(tokenizer_definition(), drops_blanks=False)
    for k in range(40):
        text = f" {k}" + "z" * 500_000  # made up: without blanks a text is one word
        aligner._encode([text])
        table.ids_of([text])
    assert len(aligner.words) < 40 and len(table.known) < 40
