"""Cut passages that an earlier document already has, found by a depth-limited radix sort of suffixes.

A passage of ``length`` bytes repeats if two suffixes agree in their first
``length`` bytes.  Sorting all suffixes would move many times the text, so each
passage is sorted under its anchor: the place inside it whose next bytes have the
smallest hash, which is the same wherever the passage stands.  The first digit of
the sort is the anchor's bytes, the second all bytes around it that passages with
this anchor cover, and the last, where that still leaves a group undecided, the
passage itself.  Groups with one document leave the sort after each digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.words import as_large_strings, slices
from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table

BLOCK_BYTES = 3 << 19
BUCKET_BYTES = 8 << 20
COVERED, UNDECIDED = 1, 2
BASE = 0x9E3779B97F4A7C15
ENTRIES = "bucket long, block long, base int, keys binary, contents binary, docs binary"
REPLIES = "block long, places binary, states binary"


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors, dtype=np.uint64))
    return found[0], found[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Passages:
    """All passages of a block of texts, in runs that share an anchor.

    Run ``k`` holds the passages that begin at ``first[k]`` to ``last[k]``.
    Runs with equal ``key`` have equal bytes at the anchor, and with equal
    ``content`` too, equal bytes throughout.  ``leaders`` are the runs that stand
    for all equal ones: those of the block's smallest document.
    """

    def __init__(self, texts: pa.Array, ids: np.ndarray, length: int):
        texts = as_large_strings(texts)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.starts, self.ids, self.length = bounds - bounds[0], ids, length
        n, gram = len(self.data), max(1, length * 3 // 8)
        power, self.inverse = _powers(1 << max(21, n.bit_length()))
        codes = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[self.data] * power[:n])])
        opens = np.zeros(n + 1, np.int8)
        long = np.diff(self.starts) >= length
        np.add.at(opens, self.starts[:-1][long], 1)
        np.add.at(opens, self.starts[1:][long] - length + 1, -1)
        begin = np.flatnonzero(np.cumsum(opens[:n], dtype=np.int8))
        if not len(begin):
            self.first = self.last = self.doc = self.leaders = self.leader_of = np.zeros(0, np.int64)
            self.key = self.content = np.zeros(0, np.uint64)
            return
        grams = _mix((self.sums[gram:] - self.sums[:-gram]) * self.inverse[: n - gram + 1])
        bits = np.uint64(n.bit_length())
        least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        width, reach = length - gram + 1, 1
        while reach < width:  # the least of `reach` following places
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchor = (least[begin] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        del least
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        self.first, self.last, anchor = begin[new], begin[np.append(new[1:], len(begin)) - 1], anchor[new]
        self.doc = ids[np.searchsorted(self.starts, self.first, "right") - 1]
        self.key = _mix(grams[anchor] + np.uint64(BASE)) >> np.uint64(16)  # the least hashes are small; spread them again
        shape = (anchor - self.first) * 4096 + self.last - self.first
        self.content = _mix(self.hashes(self.first, self.last - self.first + length) + _mix(shape.astype(np.uint64)))
        self.leaders, self.leader_of = leaders(self.key, self.content, self.doc)

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def states(self, replies: list[dict]) -> np.ndarray:
        """What is known of each run: :data:`COVERED`, :data:`UNDECIDED` or nothing."""
        found = _merge(replies, len(self.leaders))[self.leader_of]
        found[self.doc > self.doc[self.leaders][self.leader_of]] = COVERED
        return found

    def undecided(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, documents, leaders and leaders' places of the single passages in undecided runs."""
        runs = np.flatnonzero(states == UNDECIDED)
        size = self.last[runs] - self.first[runs] + 1
        ends = np.cumsum(size)
        start = np.repeat(self.first[runs] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        doc = np.repeat(self.doc[runs], size)
        key = _mix(self.hashes(start, self.length))
        return start, doc, key, *leaders(key >> np.uint64(16), key, doc)


def leaders(key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document's entry of each group of equal ones, sorted by key, and every entry's group."""
    order = np.lexsort((doc, content, key))
    k, c = key[order], content[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (c[1:] != c[:-1])])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


def _merge(replies: list[dict], n: int) -> np.ndarray:
    found = np.zeros(n, np.uint8)
    for r in replies:
        found[np.frombuffer(r["places"], np.uint32)] = np.frombuffer(r["states"], np.uint8)
    return found


def _entries(block: int, buckets: int, key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Entries, sorted by their 48-bit key, as one row for each range of keys."""
    width = (1 << 48) // buckets + 1
    cuts = np.searchsorted(key, np.arange(buckets + 1, dtype=np.uint64) * np.uint64(width)) if buckets < len(key) else None
    bucket = (key // np.uint64(width)).astype(np.int64) if cuts is None else None
    if cuts is None:
        used, at = np.unique(bucket, return_index=True)
        at = np.append(at, len(key))
    else:
        used = np.flatnonzero(np.diff(cuts))
        at = np.append(cuts[:-1][used], len(key))
    packed = np.ascontiguousarray(key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    short = content.astype("<u4")
    pieces = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
    return pa.record_batch(
        {
            "bucket": pa.array(used, pa.int64()),
            "block": pa.array([block] * len(pieces), pa.int64()),
            "base": pa.array(at[:-1], pa.int32()),
            "keys": pa.array([packed[a:b].tobytes() for a, b in pieces], pa.binary()),
            "contents": pa.array([short[a:b].tobytes() for a, b in pieces], pa.binary()),
            "docs": pa.array([pa.compress(doc[a:b].astype("<i8").tobytes(), "zstd", asbytes=True) for a, b in pieces], pa.binary()),
        }
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its entries a smaller document has too, bucket by bucket."""
    for _, rows in groupby(_rows(batches), key=lambda r: r["bucket"]):
        yield _compare_bucket(list(rows))


def _compare_bucket(rows: list[dict]) -> pa.RecordBatch:
    sizes = np.array([len(r["contents"]) // 4 for r in rows])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :6] = np.frombuffer(b"".join(r.pop("keys") for r in rows), np.uint8).reshape(-1, 6)
    key = wide.view("<u8")[:, 0]
    content = np.frombuffer(b"".join(r.pop("contents") for r in rows), "<u4")
    doc = np.concatenate([np.frombuffer(pa.decompress(r.pop("docs"), int(8 * n), "zstd"), "<i8") for r, n in zip(rows, sizes, strict=True)])
    order = np.lexsort((doc, content, key))
    k, c, d = key[order], content[order], doc[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new = new_key | np.concatenate([[True], c[1:] != c[:-1]])
    group, same = np.cumsum(new_key) - 1, np.cumsum(new) - 1
    state = np.zeros(len(order), np.uint8)
    # several contents under one key, not all in one document, may still share a passage
    state[(np.bincount(group, new) > 1)[group] & (np.maximum.reduceat(d, np.flatnonzero(new_key)) > np.minimum.reduceat(d, np.flatnonzero(new_key)))[group]] = UNDECIDED
    state[d > d[np.flatnonzero(new)][same]] = COVERED
    found = np.empty(len(order), np.uint8)
    found[order] = state
    out, at = [], 0
    for r, n in zip(rows, sizes.tolist(), strict=True):
        places = np.flatnonzero(found[at : at + n])
        if len(places):
            out.append({"block": r["block"], "places": (places + r["base"]).astype(np.uint32).tobytes(), "states": found[at + places].tobytes()})
        at += n
    return pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("states", pa.binary())]))


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def _order_ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def without_repeats(
    documents: DataFrame, length: int, finish: Callable[[pa.Table, Passages, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Find every byte that lies in a ``length``-byte passage which also begins in a document with a smaller ``doc_id``.

    ``documents`` has ``doc_id, text`` and any other columns.  Whole texts are
    read as UTF-8 (a null is empty) and judged as they came in.  ``finish`` gets
    the rows of a block, its :class:`Passages` and a mark for each byte, and
    returns rows of ``schema``.  Documents with equal ids do not cut each other,
    and one without an id counts as the last.  An empty table stays empty.

    Texts are kept in compressed blocks of a few MB.  A block sends each group of
    equal passages once, so a passage in many documents costs one entry per block.
    """
    spark = documents.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            part, at = batch["_part"][0].as_py() if len(batch) else 0, 0
            rows = batch.drop_columns(["_part"])
            for texts in slices(batch["text"], BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
                    out.write_batch(rows.slice(at, len(texts)))
                size = int(pc.sum(pc.binary_length(texts)).as_py() or 0)
                yield pa.record_batch({"block": [(part << 32) + count], "size": [size], "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                at, count = at + len(texts), count + 1

    def load(data: bytes) -> tuple[pa.Table, Passages]:
        rows = _unpack(data)
        return rows, Passages(rows["text"], _order_ids(rows), length)

    with scratch_tables(spark, "repeats") as keep:
        blocks = keep(documents.withColumn("_part", F.spark_partition_id()).mapInArrow(pack, "block long, size long, data binary"))
        buckets = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))

        def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                p = load(row["data"])[1]
                yield _entries(row["block"], buckets, p.key[p.leaders], p.content[p.leaders], p.doc[p.leaders])

        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                p = load(row["data"])[1]
                _, doc, key, lead, _ = p.undecided(p.states(row["runs"]))
                yield _entries(row["block"], buckets, key[lead] >> np.uint64(16), key[lead], doc[lead])

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                rows, p = load(row["data"])
                states = p.states(row["runs"] or [])
                start, doc, _, lead, group = p.undecided(states)
                gone = (_merge(row["passages"] or [], len(lead))[group] == COVERED) | (doc > doc[lead][group])
                edge = np.zeros(len(p.data) + 1, np.int32)
                np.add.at(edge, np.concatenate([p.first[states == COVERED], start[gone]]), 1)
                np.add.at(edge, np.concatenate([p.last[states == COVERED], start[gone]]) + length, -1)
                yield finish(rows, p, np.cumsum(edge[:-1]) > 0)

        def compared(entries: DataFrame, name: str) -> DataFrame:
            found = entries.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_compare, REPLIES)
            return keep(found.groupBy("block").agg(F.collect_list(F.struct("places", "states")).alias(name)))

        first = compared(blocks.select("block", "data").mapInArrow(runs, ENTRIES), "runs")
        second = compared(blocks.join(first, "block").select("block", "data", "runs").mapInArrow(passages, ENTRIES), "passages")
        replies = first.join(second, "block", "left")
        return write_shared(blocks.join(replies, "block", "left").select("data", "runs", "passages").mapInArrow(mark, schema), "repeats")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def whole_characters(data: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Unmark characters of which only some bytes are marked."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(begins):
        return marked
    return np.repeat(np.logical_and.reduceat(marked, begins), np.diff(np.append(begins, len(data))))


def cut_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated passages cut from their texts; other columns stay as they are.

    Any passage of more than 50 words has at least 100 bytes.  Characters stay
    whole.  Every row stays, if need be with an empty text; a null text stays null.
    """

    def finish(rows: pa.Table, p: Passages, marked: np.ndarray) -> pa.RecordBatch:
        marked = whole_characters(p.data, marked)
        left = np.concatenate([[0], np.cumsum(~marked)])[p.starts]
        texts = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(left), pa.py_buffer(np.ascontiguousarray(p.data[~marked])))
        at = rows.schema.get_field_index("text")
        texts = pc.if_else(rows["text"].is_null(), None, texts.cast(pa.string()))
        return rows.set_column(at, "text", texts).combine_chunks().to_batches()[0]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return without_repeats(documents, length, finish, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""

    def finish(rows: pa.Table, p: Passages, marked: np.ndarray) -> pa.RecordBatch:
        begins = marked.copy()
        begins[1:] &= ~marked[:-1]
        inner = p.starts[:-1][np.diff(p.starts) > 0]
        begins[inner] = marked[inner]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[p.starts]) for x in (marked, begins))
        digests = []
        for a, b, n in zip(p.starts[:-1].tolist(), p.starts[1:].tolist(), removed.tolist(), strict=True):
            own = p.data[a:b]
            digests.append(hashlib.sha256(np.ascontiguousarray(own[~marked[a:b]] if n else own)).hexdigest())
        return pa.record_batch({"doc_id": rows["doc_id"].combine_chunks(), "n_bytes": np.diff(p.starts), "n_removed": removed, "n_spans": spans, "kept_sha256": digests})

    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(documents, 50, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
