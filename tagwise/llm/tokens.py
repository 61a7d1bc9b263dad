"""Token ids of whole columns of text through tables of distinct words."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagwise.llm.words import Words, as_large_strings, split_words, spread

TABLE_WORDS = 400_000
TABLE_CHARACTERS = 1 << 24  # text without blanks is one long word
_RUNS = re.compile(r"[a-z]+|[0-9]|\n|[^a-z0-9\n]+")
_WORD_END = b"\xff" * 4  # no id is that large
_PLAIN = re.compile(r"[!-&(-;=-~]+").fullmatch  # visible ASCII but for the apostrophe and "<"

# bytes after a blank that surely begin something other than white space
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[0x21:0x7F] = True
_BEGINS_WORD[0xC3:0xF5] = True
_BEGINS_WORD[[0xE1, 0xE2, 0xE3]] = False


def blank_led_words(texts: pa.Array, whole: tuple[str, ...] = ()) -> Words:
    """Cut texts before each blank that leads a word; nothing is left out.

    Byte-level tokenizers never join anything across such a place, so ids of the
    parts are ids of the text.  Texts that contain one of ``whole`` stay uncut,
    since special tokens change how white space beside them is read.
    """
    texts = as_large_strings(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if bounds[0] == bounds[-1]:
        return Words(pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds - bounds[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & _BEGINS_WORD[data[2:]]
    for special in whole:
        for row in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
            cut[starts[row] : starts[row + 1]] = False
    cut[starts] = True
    at = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
    coded = parts.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(at, starts))


class WordTable:
    """Ids of words, each worked out once while the table has room.

    ``drops_blanks`` says that the tokenizer ignores white space and case and
    splits letters, single digits and signs, so that words are cut finer and
    more of them are equal.
    """

    def __init__(self, definition: str, drops_blanks: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_blanks, self.known, self.runs, self.characters = drops_blanks, {}, {}, 0
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def forget(self) -> None:
        """Drop all words, so that an idle worker holds no memory for them."""
        self.known, self.runs, self.characters = {}, {}, 0

    def _through_library(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _through_runs(self, words: list[str]) -> list[bytes]:
        """Ids of words of plain characters, all cut into runs at once."""
        self.runs["\n"] = _WORD_END
        found = _RUNS.findall("\n".join(words).lower())
        for run in set(found).difference(self.runs):
            self.runs[run] = array("I", [t.id for t in self.tokenizer.model.tokenize(run)]).tobytes()
        return b"".join(map(self.runs.__getitem__, found)).split(_WORD_END)

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) + len(self.runs) > TABLE_WORDS or self.characters > TABLE_CHARACTERS:
            self.forget()
        new = [w for w in words if w not in self.known]
        self.characters += sum(map(len, new))
        if self.drops_blanks:
            plain = list(filter(_PLAIN, new))
            self.known.update(zip(plain, self._through_runs(plain), strict=True) if plain else ())
            new = [w for w in new if w not in self.known]
        for at in range(0, len(new), 20_000):
            self.known.update(zip(new[at : at + 20_000], self._through_library(new[at : at + 20_000]), strict=True))
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin (and the last end)."""
        words = split_words(texts) if self.drops_blanks else blank_led_words(texts, self.specials)
        ids = self.ids_of(words.distinct.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        found, starts = spread(flat, np.concatenate([[0], np.cumsum(sizes)]), words.codes)
        return found, starts[words.starts]


@lru_cache(maxsize=2)
def word_table(definition: str, drops_blanks: bool) -> WordTable:
    """One table per tokenizer and worker process, kept from task to task."""
    return WordTable(definition, drops_blanks)
