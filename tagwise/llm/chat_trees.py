"""Conversations as training sequences in which shared openings appear once.

Conversations that begin with the same turns form a tree.  Sorted by their turns
they follow each other depth first, so a task packs them in one pass: a turn that
the conversation before already has is not written again.  A token carries its
position within its own conversation, and each turn lists the intervals of its
ancestors, the only tokens before it that it may attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.byte_pairs import decode
from tagwise.llm.tokens import WordTable

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"
_CONTROL, _ESCAPED = re.compile(r"<(\\*/?turn>)"), re.compile(r"<\\(\\*/?turn>)")

SEQUENCE_SCHEMA = (
    "sequence long, ids array<int>, positions array<int>, loss array<boolean>, "
    "turns array<struct<start int, end int, attends array<struct<start int, end int>>>>, "
    "conversations array<struct<conv_id long, last_turn int>>"
)


def escape(text: str) -> str:
    """The text without control strings: each gets one more backslash behind its ``<``."""
    return _CONTROL.sub(r"<\\\1", text) if "turn>" in text else text


def unescape(text: str) -> str:
    """The way back from :func:`escape`."""
    return _ESCAPED.sub(r"<\1", text) if "turn>" in text else text


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before, in and behind the text of a turn."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{escape(name)}\n", escape(text), CLOSE


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        name, text = part.removeprefix(OPEN).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(text)))
    return turns


@dataclass
class Sequence:
    """One training sequence while it is packed."""

    ids: list[np.ndarray] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    loss: list[np.ndarray] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)  # turns of the conversation packed last
    size: int = 0

    def add_turn(self, ids: np.ndarray, learned: slice | None) -> None:
        """Write a turn below the end of the path."""
        above = self.turns[self.path[-1]] if self.path else None
        attends = list(above["attends"]) if above else []
        position = sum(a["end"] - a["start"] for a in attends)
        if above:
            position += above["end"] - above["start"]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            else:
                attends.append({"start": above["start"], "end": above["end"]})
        loss = np.zeros(len(ids), bool)
        if learned:
            loss[learned] = True
        self.ids.append(ids)
        self.positions.append(np.arange(position, position + len(ids), dtype=np.int32))
        self.loss.append(loss)
        self.path.append(len(self.turns))
        self.turns.append({"start": self.size, "end": self.size + len(ids), "attends": attends})
        self.size += len(ids)

    def row(self, number: int) -> dict:
        def joined(parts):
            return np.concatenate(parts) if parts else []

        return {
            "sequence": number, "ids": joined(self.ids), "positions": joined(self.positions), "loss": joined(self.loss),
            "turns": self.turns, "conversations": self.conversations,
        }


def conversation_sequences(rows: DataFrame, definition: str, most_tokens: int = 1 << 15, most_conversations: int = 4096) -> DataFrame:
    """Pack conversations (``conv_id, turn, role, text``) into training sequences.

    Columns: ``sequence`` (a number); ``ids``; ``positions``; ``loss`` (true for the
    texts of the assistant, without the marks around them); ``turns``: where each
    begins and ends, and the intervals that it attends to besides itself;
    ``conversations``: ids with the number of their last turn.

    A sequence is closed once it has ``most_tokens`` or ``most_conversations``, and
    the next repeats the turns above its first new one, as no token can attend to
    another sequence.  A longer conversation is one sequence.

    Turns are taken by ``turn``, ties by role and text; repeated rows are turns of
    their own.  A null role or text counts as empty; rows with a null ``conv_id`` are
    one conversation.  Special tokens inside texts are plain text.  Without rows
    there are no sequences.  Other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # equal openings give equal beginnings of the path; conv_id deals out copies of one conversation
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    dealt = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    columns = dealt.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value, drops_blanks=False)
        table.tokenizer.encode_special_tokens, table.specials = True, ()
        open_, number, last, tokens = Sequence(), TaskContext.get().partitionId() << 32, [], []
        schema = None

        def close() -> pa.RecordBatch:
            nonlocal schema
            schema = schema or pa.schema([
                ("sequence", pa.int64()), ("ids", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
                ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))),
                ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
            ])
            return pa.RecordBatch.from_pylist([open_.row(number)], schema)

        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200).to_pylist()
                # turns that the conversation before lacks, encoded together
                fresh, parts, before = [], [], last
                for r in rows:
                    turns = list(zip(r["roles"], r["texts"], strict=True))
                    same = next((k for k, (a, b) in enumerate(zip(turns, before, strict=False)) if a != b), min(len(turns), len(before)))
                    fresh.append((r["conv_id"], turns, same))
                    for t in turns[same:]:
                        parts += turn_parts(*t)
                    before = turns
                ids, starts = table.encode(pa.array(parts, pa.large_string()))
                ids, part = ids.view(np.int32), 0
                for conv_id, turns, same in fresh:
                    new = []
                    for role, _ in turns[same:]:
                        a, b, c, d = starts[part : part + 4]
                        new.append((ids[a:d].copy(), slice(b - a, c - a) if role == LEARNED_ROLE else None))
                        part += 3
                    tokens = tokens[:same] + new
                    # turns of the path are in the open sequence already
                    del open_.path[same:]
                    size = sum(len(t) for t, _ in tokens[len(open_.path) :])
                    if open_.conversations and (open_.size + size > most_tokens or len(open_.conversations) >= most_conversations):
                        yield close()
                        open_, number = Sequence(), number + 1
                    for t in tokens[len(open_.path) :]:
                        open_.add_turn(*t)
                    open_.conversations.append({"conv_id": conv_id, "last_turn": open_.path[-1]})
                    last = turns
        if open_.conversations:
            yield close()

    return columns.mapInArrow(pack, SEQUENCE_SCHEMA)


def read_conversations(sequences: DataFrame, definition: str, finish: Callable[[str, list[str]], dict], schema: str) -> DataFrame:
    """Conversations as the packed sequences hold them: ``conv_id`` and what ``finish`` makes of each.

    ``finish`` takes the formatted conversation, joined from the tokens that its last
    turn attends to, and its texts under the loss mask; it returns the columns of
    ``schema``.  Copies of a conversation are read once per sequence.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(definition)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch[n].slice(k, 1).flatten() for n in ("ids", "loss", "turns", "conversations")}
                ids, loss = row["ids"].to_numpy().view(np.uint32), row["loss"].to_numpy(zero_copy_only=False)
                turns, found, out = row["turns"], {}, []
                for c in row["conversations"].to_pylist():
                    last = c["last_turn"]
                    if last not in found:
                        t = turns[last].as_py()
                        spans = [(a["start"], a["end"]) for a in [*t["attends"], t]]
                        seen = np.concatenate([ids[a:b] for a, b in spans])
                        under = np.concatenate([[False], *(loss[a:b] for a, b in spans), [False]])
                        begins, ends = np.flatnonzero(~under[:-1] & under[1:]), np.flatnonzero(under[:-1] & ~under[1:])
                        bounds = np.concatenate([[0], np.stack([begins, ends], axis=1).ravel(), [len(seen)]]).astype(np.int64)
                        texts = [x.decode() for x in decode(shared.value, seen, bounds)]
                        found[last] = finish("".join(texts), [unescape(x) for x in texts[1::2]])
                    out.append({"conv_id": c["conv_id"]} | found[last])
                yield pa.RecordBatch.from_pylist(out)

    return sequences.select("ids", "loss", "turns", "conversations").mapInArrow(read, f"conv_id long, {schema}")


DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(sequences: DataFrame, definition: str) -> DataFrame:
    """Per packed conversation: turns, learned characters and formatted characters, with digests of both texts."""

    def finish(formatted: str, learned: list[str]) -> dict:
        turns, loss = parse_turns(formatted), "".join(learned)
        return {
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
            "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
            "formatted_chars": len(formatted),
        }

    return read_conversations(sequences, definition, finish, DIGEST_SCHEMA)
