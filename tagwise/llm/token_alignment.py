"""Which tokens of two tokenizers cover the same text, and how often two ids meet.

Both tokenizers read every whole text.  Where tokens of both end at one byte the
text can be cut; such a cut before a token that opens a word is an anchor.  The
windows between anchors repeat all over a corpus, so each is aligned once per
worker and known by its ids from then on.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwise.llm.byte_pairs import TOKENIZER_FILE, pieces_of, tokenizer_definition
from tagwise.llm.tokens import TABLE_CHARACTERS, TABLE_WORDS
from tagwise.llm.words import Words, slices, spread, sums
from tagwise.session import write_shared
from tagwise.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
BLANK = "▁"  # how the piece model writes a space
_PLAIN = re.compile(r" [!-&(-~]+").fullmatch  # one blank, then visible ASCII but for the apostrophe
_RUNS = re.compile(r" ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+").findall
# first bytes of characters that are surely not white space
_OPENS_WORD = np.zeros(256, bool)
_OPENS_WORD[0x21:0x7F] = _OPENS_WORD[0xC3:0xF5] = True
_OPENS_WORD[0xE1:0xE4] = False
_SECOND = np.uint32(1 << 31)  # marks ids of the second tokenizer inside a window


def led_words(texts: pa.Array) -> Words:
    """Cut texts, each behind a space of its own, before every single blank between two words.

    Neither tokenizer joins anything across such a place.  The parts keep all bytes.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds - bounds[0] + np.arange(len(texts) + 1)
    led = np.full(starts[-1], 0x20, np.uint8)
    own = np.ones(len(led), bool)
    own[starts[:-1]] = False
    led[own] = data
    cut = np.zeros(len(led) + 1, bool)
    cut[1 : len(led) - 1] = (led[1:-1] == 0x20) & _OPENS_WORD[led[2:]] & (led[:-2] != 0x20)
    cut[starts] = True
    at = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(led)).dictionary_encode()
    return Words(parts.dictionary, parts.indices.to_numpy(), np.searchsorted(at, starts))


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All parts one after the other, and where each begins (and the last ends)."""
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])


class Aligner:
    """Two tokenizers with the words and windows that they have seen."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", n) for n in names):
            raise ValueError("the piece model joins words across a blank")
        spelled = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace(BLANK, " ").encode() for i, n in enumerate(names)]
        self.pieces = [pieces_of(definition), _joined(spelled)]
        self.sizes = [np.diff(at) for _, at in self.pieces]
        self.opens = [data[np.minimum(at[:-1], len(data) - 1)] == 0x20 for data, at in self.pieces]
        # "17," "17|" and "17;" for every id
        texts = [f"{i}{end}".encode() for end in ",|;" for i in range(max(map(len, self.sizes)))]
        self.numbers = _joined(texts)
        self.forget()

    def forget(self) -> None:
        """Drop all words and windows, so that an idle worker holds no memory for them."""
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, tuple[bytes, bytes, bool]] = {}
        self.windows: dict[bytes, tuple[bytes, bytes]] = {}
        self.word_characters = self.window_bytes = 0

    def _first_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word under the byte-level tokenizer, which reads letters, digits and signs apart."""
        runs, tokenize, found, rest = self.runs, self.tokenizer.model.tokenize, [b""] * len(words), []
        for k, w in enumerate(words):
            if not _PLAIN(w):
                rest.append(k)
                continue
            ids = []
            for run in _RUNS(w):
                known = runs.get(run)
                if known is None:
                    known = runs[run] = array("I", [t.id for t in tokenize(run.replace(" ", "\u0120"))]).tobytes()
                ids.append(known)
            found[k] = b"".join(ids)
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = array("I", e.ids).tobytes()
        return found

    def _misspelled(self, k: int, words: list[str], ids: list[bytes]) -> np.ndarray:
        """Which words differ from the bytes of their pieces."""
        want = [w.encode() for w in words]
        at = [np.concatenate([[0], np.cumsum(np.fromiter(map(len, x), np.int64, len(x)))]) for x in (want, ids)]
        data, piece_at = spread(*self.pieces[k], np.frombuffer(b"".join(ids), np.uint32))
        ends = piece_at[at[1] // 4]
        wrong = np.diff(ends) != np.diff(at[0])
        if not wrong.any():
            apart = np.flatnonzero(data != np.frombuffer(b"".join(want), np.uint8))
            wrong[np.searchsorted(ends, apart, "right") - 1] = True
            return wrong
        raw = data.tobytes()
        return np.array([raw[a:b] != w for a, b, w in zip(ends[:-1], ends[1:], want, strict=True)])

    def _encode(self, words: list[str]) -> list[tuple[bytes, bytes, bool]]:
        """Ids of each word under both tokenizers, and whether one of them spells it otherwise."""
        if len(self.words) + len(self.runs) > TABLE_WORDS or self.word_characters > TABLE_CHARACTERS:
            self.words, self.runs, self.word_characters = {}, {}, 0
        new = [w for w in words if w not in self.words]
        self.word_characters += sum(map(len, new))
        if new:
            first = self._first_ids(new)
            second = [array("I", ids).tobytes() for ids in self.second.encode([w[1:] for w in new], num_threads=1)]
            wrong = self._misspelled(0, new, first) | self._misspelled(1, new, second)
            self.words.update(zip(new, zip(first, second, wrong.tolist(), strict=True), strict=True))
        return [self.words[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of all texts under each tokenizer, where each text's begin, and which texts have any.

        A text that is empty, or that pieces do not spell, has no ids.
        """
        words = led_words(texts)
        known = self._encode(words.distinct.to_pylist())
        wrong = np.array([k[2] for k in known])
        usable = pc.binary_length(texts).to_numpy() > 0
        usable &= sums(wrong[words.codes].astype(int), words.starts) == 0
        codes = words.codes[np.repeat(usable, np.diff(words.starts))]
        starts = np.concatenate([[0], np.cumsum(np.diff(words.starts) * usable)])
        ids, bounds = [], []
        for k in (0, 1):
            data, at = _joined([x[k] for x in known])
            flat, word_starts = spread(data.view(np.uint32), at // 4, codes)
            ids.append(flat)
            bounds.append(word_starts[starts])
        return ids, bounds, usable

    def shared_ends(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of first and second tokens that stand before each place where both end."""
        ends = [np.cumsum(self.sizes[k][ids[k]]) for k in (0, 1)]
        at = np.searchsorted(ends[1], ends[0])
        both = np.flatnonzero(ends[1][np.minimum(at, len(ends[1]) - 1)] == ends[0]) if len(ends[1]) else np.zeros(0, int)
        return both + 1, at[both] + 1

    def _align(self, windows: list[bytes]) -> None:
        """Work out groups and links of new windows, all in one go."""
        flat = np.frombuffer(b"".join(windows), np.uint32)
        sizes = np.fromiter(map(len, windows), np.int64, len(windows)) // 4
        second = flat >= _SECOND
        ids = [flat[~second], flat[second] & ~_SECOND]
        cuts = [np.concatenate([[0], c]) for c in self.shared_ends(ids)]
        n = [np.diff(c) for c in cuts]  # tokens of each group

        # every link: all first tokens of a group with all its second ones
        links = n[0] * n[1]
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        a = ids[0][cuts[0][group] + nth // n[1][group]].astype(np.int64)
        b = ids[1][cuts[1][group] + nth % n[1][group]].astype(np.int64)
        pairs = (a << 32 | b).tobytes()

        # the groups as text: numbers with a comma, bar or semicolon behind them
        number = np.empty(len(flat), np.int64)
        per_end = len(self.numbers[1]) // 3
        for k, end in ((0, 1), (1, 2)):
            place = np.arange(len(ids[k])) + np.repeat(cuts[1][:-1] if k == 0 else cuts[0][1:], n[k])
            number[place] = ids[k]
            number[place[cuts[k][1:] - 1]] += end * per_end
        text, text_at = spread(*self.numbers, number)
        text = text.tobytes()

        token_at = np.concatenate([[0], np.cumsum(sizes)])
        groups_at = np.searchsorted(cuts[0][1:] + cuts[1][1:], token_at[1:], "right")
        link_at = np.concatenate([[0], np.cumsum(links)[groups_at - 1]]) * 8
        shown = text_at[token_at].tolist()
        for k, w in enumerate(windows):
            self.windows[w] = text[shown[k] : shown[k + 1]], pairs[link_at[k] : link_at[k + 1]]

    def block(self, texts: pa.Array) -> dict:
        """Groups of every text, and its pairs of ids as places in one list of distinct pairs."""
        ids, bounds, usable = self.encode(texts)
        after = self.shared_ends(ids)
        more = after[0] < len(ids[0])
        nexts = [np.minimum(after[k], max(len(ids[k]) - 1, 0)) for k in (0, 1)]
        anchor = ~more | np.isin(after[0], bounds[0])
        anchor |= self.opens[0][ids[0][nexts[0]]] & self.opens[1][ids[1][nexts[1]]]
        cuts = [np.concatenate([[0], a[anchor]]) for a in after]

        # first and second ids of each window side by side
        n = [np.diff(c) for c in cuts]
        mixed = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        mixed[np.arange(len(ids[0])) + np.repeat(cuts[1][:-1], n[0])] = ids[0]
        mixed[np.arange(len(ids[1])) + np.repeat(cuts[0][1:], n[1])] = ids[1] | _SECOND
        windows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n[0]), [None, pa.py_buffer((cuts[0] + cuts[1]) * 4), pa.py_buffer(mixed)]).dictionary_encode()
        distinct, codes = windows.dictionary.to_pylist(), windows.indices.to_numpy()
        if len(self.windows) > TABLE_WORDS // 2 or self.window_bytes > 4 * TABLE_CHARACTERS:
            self.windows, self.window_bytes = {}, 0
        new = [w for w in distinct if w not in self.windows]
        self.window_bytes += sum(map(len, new))
        if new:
            self._align(new)
        known = [self.windows[w] for w in distinct]
        window_starts = np.searchsorted(cuts[0], bounds[0])

        shown, pairs = [k[0] for k in known], [k[1] for k in known]
        text, at = spread(*_joined(shown), codes)
        pair_data, pair_at = _joined(pairs)
        listed, place = np.unique(pair_data.view(np.int64), return_inverse=True)
        link, link_at = spread(place, pair_at // 8, codes)
        link_starts, text_starts = link_at[window_starts], at[window_starts]
        document = np.repeat(np.arange(len(texts)), np.diff(link_starts))
        held, times = np.unique(document * max(len(listed), 1) + link, return_counts=True)
        owner, held = np.divmod(held, max(len(listed), 1))
        raw = text.tobytes()
        return {
            "groups": [raw[a : max(a, b - 1)] for a, b in zip(text_starts[:-1].tolist(), text_starts[1:].tolist(), strict=True)],
            "n_a": np.diff(bounds[0]),
            "n_b": np.diff(bounds[1]),
            "n_groups": sums((text == ord(";")).astype(np.int64), text_starts),
            "n_links": np.diff(link_starts),
            "pairs": listed,
            "n_documents": np.bincount(held, minlength=len(listed)),
            "held_starts": np.searchsorted(owner, np.arange(len(texts) + 1)),
            "held": held.astype(np.int32),
            "times": times.astype(np.int32),
        }


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(documents: DataFrame, definition: str, model: bytes, show: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Tokens of every text under a byte-level tokenizer (a) and a piece model (b), matched by their bytes.

    Per row of ``documents``: doc_id; ``n_a``, ``n_b``: tokens; ``n_groups``: the
    smallest stretches that both tokenizers can be cut into; ``groups``: their ids,
    such as ``12,5|80;7|9``; ``n_links``: pairs of an a and a b token in one group;
    ``count_sum``: over these links, the number of documents that link the same
    two ids; ``n_best``: links whose number is the highest for their a id.
    ``show`` turns the groups into the text that is kept of them.

    A space leads each text.  Special tokens inside texts are plain text.  A text
    that is null or empty, or that the pieces do not spell byte by byte, has no
    tokens: all numbers are 0 and ``groups`` is empty.  Repeated rows and ids count as
    documents of their own.  Other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((definition, model))
    lists = {"doc_ids": "long", "groups": "string", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long"}
    inner = {"pairs": "long", "n_documents": "long", "held_starts": "int", "held": "int", "times": "int"}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], BLOCK_BYTES):
                found = aligner.block(texts)
                found["groups"] = [show(g) if g else "" for g in found["groups"]]
                found["doc_ids"] = batch["doc_id"].slice(at, len(texts))
                columns = {"block": pa.array([number], pa.int64())}
                for name, kind in (lists | inner).items():
                    values = found[name] if isinstance(found[name], pa.Array) else pa.array(found[name])
                    values = values.cast({"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                    columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch(columns)
                at, number = at + len(texts), number + 1
        aligner.forget()

    schema = "block long, " + ", ".join(f"{n} array<{k}>" for n, k in (lists | inner).items())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = write_shared(texts.mapInArrow(align, schema), "token-alignment")

    # each block asks once for every pair it holds, however often the pair occurs in it
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n_documents")).alias("at", "p")).select("block", "at", "p.pairs", "p.n_documents")
    counts = asked.groupBy("pairs").agg(F.sum("n_documents").alias("count"))
    # an a id meets at most as many b ids as the piece model has
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.withColumn("best", F.col("count") == highest)
    told = asked.join(counts, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("told"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch[n].slice(k, 1).flatten() for n in batch.schema.names}
                if len(row["told"]):
                    count, best = (row["told"].field(n).to_numpy(zero_copy_only=False) for n in ("count", "best"))
                else:
                    count, best = np.zeros(0, np.int64), np.zeros(0, bool)
                held, times, starts = (row[n].to_numpy() for n in ("held", "times", "held_starts"))
                columns = {("doc_id" if n == "doc_ids" else n): row[n] for n in lists}
                columns["n_best"] = sums((times * best[held]).astype(np.int64), starts)
                columns["count_sum"] = sums((times * count[held]).astype(np.int64), starts)
                yield pa.record_batch({n: c if isinstance(c, pa.Array) else pa.array(c) for n, c in columns.items()})

    needed = blocks.select("block", *lists, "held_starts", "held", "times").join(told, "block", "left").drop("block")
    shown = ", ".join(f"{'doc_id' if n == 'doc_ids' else n} {k}" for n, k in lists.items())
    return needed.mapInArrow(finish, f"{shown}, n_best long, count_sum long")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of matched tokens of every document, with a digest of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        model = f.read()
    aligned = align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_definition(file=TOKENIZER_FILE), model, lambda groups: hashlib.sha256(groups).hexdigest()
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
