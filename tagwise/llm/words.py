"""Whole columns of text as word codes, without a Python object per word.

Arrow splits and dictionary-encodes the words of a batch in native code, so
work that depends only on the word is done once per distinct word of the batch
and spread to the positions with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of a batch of texts.

    ``codes`` holds, for all words in order, their place in ``distinct``;
    text ``i`` owns ``codes[starts[i]:starts[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def as_large_strings(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array with 64-bit offsets and empty strings for nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Words between ASCII white space (space, tab to carriage return)."""
    lists = pc.ascii_split_whitespace(as_large_strings(texts))
    flat, bounds = lists.flatten(), lists.offsets.to_numpy()
    bounds = bounds - bounds[0]
    encoded = flat.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    # white space at either end of a text leaves an empty word there
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:
        full = codes != blank
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        codes = codes[full]
    return Words(encoded.dictionary, codes, bounds.astype(np.int64))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows) over the runs that ``starts`` bounds; empty runs give 0."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        total[full] = np.add.reduceat(values, starts[full], axis=0)
    return total


def spread(values: np.ndarray, value_starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate, for each code, the run of ``values`` that belongs to it.

    Returns the values and the start of every code's run in them (one more
    entry closes the last run).
    """
    sizes = np.diff(value_starts)[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(value_starts[codes] - starts[:-1], sizes)
    at += np.arange(starts[-1])
    return values[at], starts


def hash_bytes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, equal in every process."""
    import xxhash

    h = xxhash.xxh3_64_intdigest
    return np.fromiter((h(s) for s in strings.cast(pa.large_binary()).to_pylist()), np.uint64, len(strings))


def slices(texts: pa.Array | pa.ChunkedArray, most: int = 8 << 20) -> list[pa.Array]:
    """Runs of whole texts, each of at most ``most`` bytes unless one text alone is longer."""
    whole = as_large_strings(texts)
    ends = np.cumsum(pc.binary_length(whole).to_numpy(zero_copy_only=False)) if len(whole) else np.zeros(0, np.int64)
    cuts, at = [], 0
    while at < len(whole):
        size_before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, size_before + most, "right")))
        cuts.append(whole.slice(at, to - at))
        at = to
    return cuts
