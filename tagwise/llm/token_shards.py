"""Token ids on disk as small grammars: frequent pairs of ids become symbols of their own."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.byte_pairs import tokenizer_definition
from tagwise.llm.tokens import word_table
from tagwise.llm.words import slices, split_words, spread, sums
from tagwise.session import new_work_dir
from tagwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SYMBOLS = 1 << 16  # a stored symbol has 16 bits
WORD_PASSES, TEXT_PASSES, LEAST_USES = 6, 4, 24
SHARD_SCHEMA = (
    "part int, block int, n_tokens long, doc_ids binary, doc_tokens binary, doc_symbols binary, "
    "first_rule int, rules binary, lengths binary, symbols binary"
)


@dataclass
class Grammar:
    """Symbols from ``first`` on stand for the two symbols of their rule."""

    first: int
    rules: list[np.ndarray] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.first + sum(map(len, self.rules))

    def shorten(self, symbols: np.ndarray, closed: np.ndarray, uses: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Give every pair that is used ``LEAST_USES`` times or more a symbol of its own.

        ``closed`` marks symbols that no pair may cross to the right; ``uses`` says
        how often each symbol stands in the text (once if None).  Returns the
        shorter symbols, their marks and the places that stayed.

        Pairs are counted by a hash of 20 bits; of those that share a hash one is
        counted exactly, and the others get their turn in a later pass.
        """
        if len(symbols) < 2:
            return symbols, closed, np.arange(len(symbols))
        first = np.flatnonzero(~closed[:-1])
        pair = (symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:])[first]
        slot = ((pair * np.uint32(2654435761)) >> np.uint32(12)).astype(np.int64)  # what numpy indexes by
        owner = np.zeros(1 << 20, np.uint32)
        owner[slot] = pair
        fits = np.flatnonzero(owner[slot] == pair)
        first, slot = first[fits], slot[fits]
        count = np.bincount(slot, None if uses is None else uses[first], len(owner))
        best = np.flatnonzero(count >= LEAST_USES)
        best = best[np.argsort(-count[best], kind="stable")][: SYMBOLS - self.size]
        if not len(best):
            return symbols, closed, np.arange(len(symbols))
        name = np.zeros(len(owner), np.uint16)
        name[best] = self.size + np.arange(len(best))
        self.rules.append(np.stack([owner[best] >> np.uint32(16), owner[best] & np.uint32(0xFFFF)], 1).astype(np.uint16))
        names = name[slot]
        named = np.flatnonzero(names)
        first, names = first[named], names[named]
        # of overlapping pairs, every second one is replaced
        begins = np.diff(first, prepend=-2) > 1
        even = (first - np.maximum.accumulate(np.where(begins, first, 0))) % 2 == 0
        first, names = first[even], names[even]
        symbols, closed = symbols.copy(), closed.copy()
        symbols[first], closed[first] = names, closed[first + 1]
        stay = np.ones(len(symbols), bool)
        stay[first + 1] = False
        return symbols[stay], closed[stay], np.flatnonzero(stay)


def compress(definition: str, end: int, doc_ids: np.ndarray, texts: pa.Array) -> dict:
    """One shard: the ids of the texts, each closed by ``end``, as symbols and rules."""
    table, words = word_table(definition, drops_blanks=True), split_words(texts)
    ids = [*table.ids_of(words.distinct.to_pylist()), np.uint32(end).tobytes()]
    symbols = np.frombuffer(b"".join(ids), np.uint32).astype(np.uint16)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    codes = np.insert(words.codes, words.starts[1:], len(sizes) - 1)
    text_ends = np.cumsum(np.diff(words.starts) + 1)
    doc_tokens = sums(sizes[codes], np.concatenate([[0], text_ends]))

    # pairs inside words are found among distinct words, weighted by their use
    grammar = Grammar(table.tokenizer.get_vocab_size())
    word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    uses = np.bincount(codes, minlength=len(sizes)).astype(np.float64)[word]
    for _ in range(WORD_PASSES):
        closed = np.append(word[1:] != word[:-1], True)
        symbols, _, stay = grammar.shorten(symbols, closed, uses)
        word, uses = word[stay], uses[stay]
    starts = np.searchsorted(word, np.arange(len(sizes) + 1))
    symbols, at = spread(symbols, starts, codes)
    closed = np.zeros(len(symbols), bool)
    closed[at[text_ends] - 1] = True
    for _ in range(TEXT_PASSES):
        symbols, closed, _ = grammar.shorten(symbols, closed, None)

    rules = np.concatenate([np.zeros((0, 2), np.uint16), *grammar.rules])
    length = np.ones(grammar.size, np.uint32)
    at = grammar.first
    for part in grammar.rules:
        length[at : at + len(part)] = length[part].sum(axis=1)
        at += len(part)
    return {
        "n_tokens": int(doc_tokens.sum()),
        "doc_ids": doc_ids.astype("<i8").tobytes(),
        "doc_tokens": doc_tokens.astype("<u4").tobytes(),
        "doc_symbols": np.diff(np.flatnonzero(closed), prepend=-1).astype("<u4").tobytes(),
        "first_rule": grammar.first,
        "rules": rules.astype("<u2").tobytes(),
        "lengths": length[grammar.first :].astype("<u4").tobytes(),
        "symbols": symbols.astype("<u2").tobytes(),
    }


class Shard:
    """A stored shard, from which the ids of all documents, of one, or of a stretch can be read."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.doc_tokens = np.frombuffer(row["doc_tokens"], "<u4").astype(np.int64)
        self.doc_symbols = np.frombuffer(row["doc_symbols"], "<u4").astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], "<u2")
        self.lengths = np.concatenate([np.ones(row["first_rule"], np.int64), np.frombuffer(row["lengths"], "<u4")])
        runs = [np.uint32(i).tobytes() for i in range(row["first_rule"])]
        for a, b in np.frombuffer(row["rules"], "<u2").reshape(-1, 2).tolist():
            runs.append(runs[a] + runs[b])
        self.flat = np.frombuffer(b"".join(runs), "<u4")
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def ids(self) -> np.ndarray:
        return spread(self.flat, self.starts, self.symbols)[0]

    def document(self, k: int) -> np.ndarray:
        """Ids of the ``k``-th document; the others are not expanded."""
        end = self.doc_symbols[: k + 1].sum()
        return spread(self.flat, self.starts, self.symbols[end - self.doc_symbols[k] : end])[0]

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, found through the expansion lengths."""
        ends = np.cumsum(self.lengths[self.symbols])
        low, high = np.searchsorted(ends, [start, stop - 1], "right")
        before = ends[low - 1] if low else 0
        return spread(self.flat, self.starts, self.symbols[low : high + 1])[0][start - before : stop - before]


def write_token_shards(documents: DataFrame, path: str, definition: str, end: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of all documents to ``path`` in ascending ``doc_id`` order.

    Every whole text is encoded without special tokens and closed by the id
    ``end``; a null or empty text has that id alone.  Rows with a null ``doc_id``
    are left out, repeated ones are all written.  Each Parquet row is a shard of
    about 8 MB of text with its own rules, the expansion length of each rule and
    the size of each document; ``part`` and ``block`` give their order.  An empty
    table gives no shard.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()), ("doc_tokens", pa.binary())]
        + [("doc_symbols", pa.binary()), ("first_rule", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                row = compress(shared.value, end, batch["doc_id"].to_numpy()[at : at + len(texts)], texts)
                row |= {"part": batch["part"][0].as_py(), "block": block}
                yield pa.RecordBatch.from_pylist([row], schema)
                at, block = at + len(texts), block + 1

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str, describe: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """``doc_id, start, n_tokens, found`` of every document in the shards below ``path``.

    ``start`` counts the ids of all documents before it.  ``found``, of the SQL
    type ``kind``, is what ``describe`` makes of the document's ids.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            shard = Shard(row)
            ids, ends = shard.ids(), np.cumsum(shard.doc_tokens)
            found = [describe(ids[b - n : b]) for b, n in zip(ends, shard.doc_tokens, strict=True)]
            yield pa.record_batch(
                {
                    "part": pa.array([row["part"]] * len(found), pa.int32()),
                    "block": pa.array([row["block"]] * len(found), pa.int32()),
                    "doc_id": shard.doc_ids,
                    "before": ends - shard.doc_tokens,
                    "n_tokens": shard.doc_tokens,
                    "found": found,
                }
            )

    sizes = shards.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start")).join(parts, "part")
    read = shards.mapInArrow(documents, f"part int, block int, doc_id long, before long, n_tokens long, found {kind}")
    start = (F.col("part_start") + F.col("block_start") + F.col("before")).alias("start")
    return read.join(starts, ["part", "block"]).select("doc_id", start, "n_tokens", "found")


def document_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of ``documents`` as shards, read them back and give each document's place and checksum."""
    path = new_work_dir(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_definition(file=TOKENIZER_FILE))
    found = read_token_shards(spark, path, lambda ids: zlib.crc32(np.ascontiguousarray(ids, "<u4")), "long")
    return found.withColumnRenamed("found", "ids_crc32")
