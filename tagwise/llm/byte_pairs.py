"""Byte-pair encoding of documents and the way back from ids to text."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tokens import word_table
from tagwise.llm.words import slices, spread
from tagwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


@lru_cache(maxsize=2)
def pieces_of(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every id of a byte-level vocabulary, one after the other, and where each id's begin."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes written as their own character
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    table = json.loads(definition)
    names = {i: piece for piece, i in table["model"]["vocab"].items()} | {t["id"]: t["content"] for t in table["added_tokens"]}
    pieces = [bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
    return np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])


def decode(definition: str, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The text of each run of ids, as UTF-8; broken characters become U+FFFD."""
    data, at = spread(*pieces_of(definition), ids)
    raw, at = data.tobytes(), at[starts]
    if (data < 0x80).all():
        return [raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    return [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip(at[:-1], at[1:], strict=True)]


def tokenizer_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, text: Column | str, definition: str) -> Column:
    """Ids of each whole text under a byte-level tokenizer, as an array of int.

    A null or empty text has no ids.  Words are told apart within each batch,
    each distinct one is encoded once by the tokenizer, and its ids return to
    all its places; a worker keeps the words it knows for later batches.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        table, parts = word_table(shared.value, drops_blanks=False), []
        for part in slices(texts):
            ids, starts = table.encode(part)
            parts.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded_text(spark: SparkSession, ids: Column | str, definition: str) -> Column:
    """The text that ids stand for, special tokens included; null or no ids give an empty text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        texts: list[str] = []
        for at in range(0, len(rows), 1000):
            texts += [t.decode() for t in decode(shared.value, *_runs(rows.slice(at, 1000)))]
        return pa.array(texts, pa.string())

    return text_of(ids)


def _runs(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.fill_null([]) if rows.null_count else rows
    starts = rows.offsets.to_numpy().astype(np.int64)
    return rows.flatten().to_numpy(zero_copy_only=False).view(np.uint32), starts - starts[0]


def encoded_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, lang, source`` with the token ids of the text, their number, and the text decoded from them.

    Rows stay as they are otherwise: repeated ones repeat, and an empty table
    gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value, drops_blanks=False)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 1 << 20):
                ids, starts = table.encode(texts)
                rows = batch.slice(at, len(texts)).drop_columns(["text"])
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32)))
                decoded = pa.array([t.decode() for t in decode(shared.value, ids, starts)], pa.string())
                columns = {"ids": lists, "n_tokens": pa.array(np.diff(starts)), "decoded": decoded}
                yield pa.record_batch({n: rows[n] for n in rows.schema.names} | columns)
                at += len(texts)
        table.forget()

    rows = documents.select("doc_id", "lang", "source", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(encode, f"{kinds}, ids array<int>, n_tokens long, decoded string")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    definition = tokenizer_definition()
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pa.Array) -> pa.Array:
        out: list[dict] = []
        for at in range(0, len(rows), 1000):
            flat, starts = _runs(rows.slice(at, 1000))
            raw = memoryview(flat.tobytes())
            texts = decode(shared.value, flat, starts)
            out += [
                {"n_tokens": b - a, "ids_sha256": hashlib.sha256(raw[4 * a : 4 * b]).hexdigest(), "decoded_sha256": hashlib.sha256(t).hexdigest()}
                for a, b, t in zip(starts[:-1].tolist(), starts[1:].tolist(), texts, strict=True)
            ]
        return pa.array(out, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", digests(token_ids(spark, "text", definition)).alias("d")).select("doc_id", "d.*")
