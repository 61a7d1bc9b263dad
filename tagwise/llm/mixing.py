"""Mix sources of text to target weights with balanced sampling (the cube method)."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.words import as_large_strings
from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table

CHUNK_ROWS = 20_000
MOST_COPIES = 2
UNITS = "unit long, source string, size long, chance double"


def count_words(texts: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space; a null has none."""
    counts = []
    for at in range(0, len(texts), 1000):
        part = as_large_strings(texts.slice(at, 1000))
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        blank = (data == 32) | ((data > 8) & (data < 14))
        begins = ~blank
        begins[1:] &= blank[:-1]
        starts = bounds - bounds[0]
        inner = starts[:-1][starts[:-1] < starts[1:]]
        begins[inner] = ~blank[inner]
        total = np.concatenate([[0], np.cumsum(begins)])
        counts.append(np.diff(total[starts]))
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def word_count(text: Column | str) -> Column:
    return F.arrow_udf(count_words, "long")(text)


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times its size; what is cut goes to the others by weight."""
    shares, open_, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit > most * sizes[k]]
        for k in full or open_:
            shares[k] = float(most * sizes[k]) if full else weights[k] * unit
        if not full:
            break
        left -= sum(shares[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return shares


def flight(sizes: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1 until at most two lie between.

    Three open units at a time are moved along the one direction that changes
    neither their expected number nor their expected size, by a random step that
    keeps every unit's chance on average.
    """
    rng, result = random.Random(seed), chances.tolist()
    size, held = sizes.tolist(), []
    for new in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        held.append(new)
        while len(held) == 3:
            i, j, k = held
            way = [size[k] - size[j], size[i] - size[k], size[j] - size[i]]
            if not any(way):
                way = [1, -1, 0]
            up = min((1 - result[u] if w > 0 else result[u]) / abs(w) for u, w in zip(held, way, strict=True) if w)
            down = min((result[u] if w > 0 else 1 - result[u]) / abs(w) for u, w in zip(held, way, strict=True) if w)
            step = up if rng.random() * (up + down) < down else -down
            for u, w in zip(held, way, strict=True):
                moved = result[u] + step * w
                result[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            held = [u for u in held if 0 < result[u] < 1]
    return np.array(result)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last open units, at most two, so that the total size is missed by least."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    ways = [[(n >> k) & 1 for k in range(len(open_))] for n in range(1 << len(open_))]
    result = chances.copy()
    result[open_] = min(ways, key=lambda w: abs(float(sizes[open_] @ (np.array(w) - chances[open_]))))
    return result


def _decide(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "unit"], ascending=[False, True], ignore_index=True)  # small ones stay open last
        chances = flight(rows["size"].to_numpy(), rows["chance"].to_numpy(), int(rows["unit"].min()))
        return rows.assign(chance=land(rows["size"].to_numpy(), chances) if last else chances)[["unit", "source", "size", "chance"]]

    return run


def balanced_sample(units: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide for every unit whether it is in the sample.

    ``units`` has ``unit, source, size, chance``.  The sample of each source has
    about the expected number and the expected total size; a unit is in it with
    its own chance.  Returns ``unit, taken`` (0 or 1).

    Sources are cut into chunks of about ``chunk_rows`` units, so a large one
    spreads over many tasks.  Each chunk leaves at most two units open, which are
    decided together in the next pass, until a source is a single chunk.
    """
    with scratch_tables(units.sparkSession, "sample") as keep:
        done, open_ = units.where("chance <= 0 OR chance >= 1").select("unit", "chance"), keep(units.where("chance > 0 AND chance < 1").select("unit", "source", "size", "chance"))
        while True:
            chunks = open_.groupBy("source").agg(F.ceil(F.count("*") / chunk_rows).alias("chunks"))
            most = chunks.agg(F.max("chunks")).first()[0]
            if most is None:
                break
            chunk = F.pmod(F.xxhash64("unit"), "chunks").alias("chunk")
            chunked = open_.join(F.broadcast(chunks), open_["source"].eqNullSafe(chunks["source"])).select(open_["*"], chunk)
            moved = keep(chunked.groupBy("source", "chunk").applyInPandas(_decide(most == 1), UNITS))
            done = done.union(moved.where("chance <= 0 OR chance >= 1").select("unit", "chance"))
            if most == 1:
                break
            open_ = moved.where("chance > 0 AND chance < 1")
        return write_shared(done.select("unit", F.col("chance").cast("int").alias("taken")), "sample")


def repeated_weights(weights: list[float]):
    """Weights for sources in code point order, null last, starting anew after the last weight."""

    def of(sources: list[str | None]) -> list[float]:
        return [weights[k % len(weights)] for k in range(len(sources))]

    return of


def row_unit() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mix(documents: DataFrame, weights=repeated_weights([5, 2, 1]), share: float = 1.5) -> DataFrame:
    """How often each document enters a mix in which sources have target weights.

    ``documents`` has ``doc_id, text, source``; the size of a document is its
    number of words, 0 for a null text.  ``weights`` maps the sources, in code
    point order and null last, to numbers.  They share ``share`` times the size
    of all documents, no source more than twice its own size.

    Returns, for each row, ``unit, doc_id, size, source_size, target`` (of its
    source) and ``copies`` (0 to 2).  Every document of a source gets the whole
    part of ``target / source_size`` and perhaps one copy more by balanced
    sampling.  The same table gives the same mix again; rows that are equal in
    id, source and text share one decision.  Documents without a word follow the
    same rule; an empty table gives an empty mix.
    """
    spark = documents.sparkSession
    with scratch_tables(spark, "mix") as keep:
        sized = keep(documents.select(row_unit().alias("unit"), "doc_id", "source", word_count("text").alias("size")))
        sources = sorted(
            ((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
            key=lambda r: (r[0] is None, r[0] or ""),
        )
        names, sizes = [s for s, _ in sources], [n for _, n in sources]
        targets = share_out(sizes, weights(names), share * sum(sizes), MOST_COPIES) if sources else []
        rates = [t / n if n else 0.0 for t, n in zip(targets, sizes, strict=True)]
        rows = list(zip(names, sizes, targets, rates, strict=True))
        plan = F.broadcast(spark.createDataFrame(rows, "name string, source_size long, target double, rate double"))
        planned = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        units = planned.groupBy("unit").agg(
            F.first("source").alias("source"), F.sum("size").alias("size"), F.first(F.col("rate") - F.floor("rate")).alias("chance")
        )
        copies = (F.floor("rate") + F.col("taken")).cast("int").alias("copies")
        mixed = planned.join(balanced_sample(units), "unit")
        return write_shared(mixed.select("unit", "doc_id", "size", "source_size", "target", copies), "mix")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of the mix: documents as they are, left out or repeated as :func:`mix` says."""
    copies = mix(documents, **options).groupBy("unit").agg(F.first("copies").alias("copies")).where("copies > 0")
    rows = documents.withColumn("_unit", row_unit()).join(copies.withColumnRenamed("unit", "_unit"), "_unit")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[rows[c] for c in documents.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside the size and target of its source."""
    found = mix(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
