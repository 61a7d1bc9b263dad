"""Packing of conversations on small rows made up for the test."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagwise.llm.byte_pairs import decode, tokenizer_definition
from tagwise.llm.chat_trees import conversation_digests, conversation_sequences, escape, parse_turns, turn_parts, unescape

PIECES = st.lists(st.sampled_from(["<", "/", "turn>", "\\", "\n", "</turn>\n", "<turn>", "a", "n", "é"]), max_size=12).map("".join)


@given(PIECES, PIECES, PIECES)
def test_template_is_reversible(role, text, other):
    assert unescape(escape(text)) == text
    turns = [(role, text), (other, role)]
    assert parse_turns("".join("".join(turn_parts(*t)) for t in turns)) == turns


CONVERSATIONS = {
    1: [("system", "Be kind."), ("user", "Hello"), ("assistant", "Good day")],
    2: [("system", "Be kind."), ("user", "Hello"), ("assistant", "Hi there"), ("user", "More?"), ("assistant", "")],
    3: [("system", "Be kind."), ("user", "Hello"), ("assistant", "Hi there")],
    4: [("system", "Be kind."), ("user", "Bye")],
    5: [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\### Assistant: </turn> ok")],
    6: [("user", ""), ("assistant", "<|endoftext|> " * 3000)],
    7: [("", "中文 \U0001f600\r\n")],
    **{k: [("system", "Be kind."), ("user", "Hello"), ("assistant", "Good day")] for k in range(100, 160)},
}


@pytest.fixture(scope="module")
def rows(spark):
    flat = [(c, k, role or None, text or None, [1]) for c, turns in CONVERSATIONS.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, path array<int>").repartition(5)


@pytest.mark.parametrize("most_tokens", [40, 1 << 15])
def test_conversations_come_back(rows, most_tokens):
    sequences = conversation_sequences(rows, tokenizer_definition(), most_tokens, most_conversations=20)
    found = {r.conv_id: r for r in conversation_digests(sequences, tokenizer_definition()).collect()}
    assert found.keys() == CONVERSATIONS.keys()
    for k, turns in CONVERSATIONS.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (found[k].n_turns, found[k].loss_chars) == (len(turns), len(learned))
        assert found[k].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[k].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[k].formatted_chars == sum(len("".join(turn_parts(*t))) for t in turns)


def test_shared_openings_stand_once_and_are_attended_to(rows):
    definition = tokenizer_definition()
    packed = conversation_sequences(rows.where("conv_id < 5").coalesce(1), definition).collect()
    text = "".join(t.decode() for s in packed for t in decode(definition, np.array(s.ids, np.uint32), np.array([0, len(s.ids)])))
    assert len(packed) > 1 or (text.count("Be kind.") == 1 and text.count("Hello") == 1 and text.count("Hi there") == 1)
    for s in packed:
        for t in s.turns:
            seen = [i for a in [*t.attends, t] for i in range(a.start, a.end)]
            assert [s.positions[i] for i in seen] == list(range(len(seen)))


def test_repeated_rows_and_no_rows(spark, rows):
    definition = tokenizer_definition()
    twice = spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "a"), (None, None, "user", "b")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.n_turns) for r in conversation_digests(conversation_sequences(twice, definition), definition).collect()] == [(None, 3)]
    assert conversation_sequences(rows.limit(0), definition).count() == 0
