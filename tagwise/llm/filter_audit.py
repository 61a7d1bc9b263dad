"""How quality filters interact: what each one removes in every order they could run in.

A document is reduced to the set of filters that it fails, so a part of the
corpus is described by the number of documents in each of 2**n such cells.
From those cells the survivors of every subset of filters follow, and a step of
any order is the difference of two subsets.  The texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.session import write_shared
from tagwise.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on the text alone.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of
    the characters are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def survivors(cells: np.ndarray) -> np.ndarray:
    """Documents left by every subset of filters, from the documents in every cell.

    ``cells[part, mask]`` holds counts of documents that fail exactly the filters
    of ``mask``; the result has the same shape, with subsets in place of masks.
    Subsets are visited in Gray-code order, so one filter is switched at a time:
    each cell keeps the number of active filters that it fails, and its documents
    leave or rejoin the running survivors when that number leaves or reaches 0.
    """
    masks = np.arange(cells.shape[1])
    active_failures = np.zeros(len(masks), int)
    running, states, subset = cells.sum(axis=1), np.zeros_like(cells), 0
    states[:, 0] = running
    for step in range(1, len(masks)):
        switched = step & -step  # the bit in which two neighbouring Gray codes differ
        subset ^= switched
        failing = masks & switched > 0
        if subset & switched:
            running = running - cells[:, failing & (active_failures == 0)].sum(axis=1)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            running = running + cells[:, failing & (active_failures == 0)].sum(axis=1)
        states[:, subset] = running
    return states


def steps(cells: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """One row per part, order of the filters and step, from ``cells[part, mask, (all, good, toxic)]``."""
    states, masks = survivors(cells), np.arange(cells.shape[1])
    orders = np.array(list(permutations(range(len(names)))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    gone = states[:, before] - states[:, after]  # part, order, step, kind
    failing = np.stack([cells[:, masks >> f & 1 > 0, 0].sum(axis=1) for f in range(len(names))], axis=1)
    removed = gone[..., 0]
    by_filter = np.stack([removed[:, orders == f].sum(axis=1) for f in range(len(names))], axis=1)
    parts = len(cells)
    order_names = np.array(["".join(names[f] for f in order) for order in orders])
    return {
        "filter_order": np.tile(np.repeat(order_names, len(names)), parts),
        "step": np.tile(np.arange(1, len(names) + 1), parts * len(orders)),
        "kept": states[:, after, 0].ravel(),
        "removed": removed.ravel(),
        "redundant": (failing[:, orders] - removed).ravel(),
        "unique_fails": cells[:, 1 << orders, 0].ravel(),
        "good_lost": gone[..., 1].ravel(),
        "toxic_lost": gone[..., 2].ravel(),
        "shapley": by_filter[:, orders].ravel(),
    }


def audit_filters(documents: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None,
                  part: str = "source") -> DataFrame:
    """What each filter removes, per value of ``part``, at each step of each order of the filters.

    ``failures`` maps one-letter names to conditions on a text without nulls
    (default :func:`text_failures`).  A last filter, ``E``, fails copies: texts
    that a document with a smaller ``doc_id`` also has, in any part.

    A null text counts as empty, a null part as the empty string, an unknown
    condition as passed.  A row that repeats a ``doc_id`` is a copy.  Where labels
    repeat, one good or toxic row is enough.  Without documents there are no rows.
    Other columns of either table are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    failures = failures or text_failures(text)
    names = [*failures, COPY]
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    tested = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    # a few bytes per document; read twice below
    known = write_shared(tested.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-audit")

    # of equal texts only the first passes the last filter, so no document has to be joined with its copies
    kinds = ["part", "mask", "good", "toxic"]
    first = known.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *kinds)).alias("d")).select("d.*")
    copy_bit = 1 << len(failures)
    counted = known.groupBy(*kinds).agg(F.count("*").alias("n")).withColumn("mask", F.col("mask") + copy_bit).unionByName(
        first.groupBy(*kinds).agg(F.count("*").alias("n")).select(*kinds, F.explode(F.array(
            F.struct(F.col("mask").alias("cell"), F.col("n").alias("change")),
            F.struct((F.col("mask") + copy_bit).alias("cell"), (-F.col("n")).alias("change")),
        )).alias("c")).select("part", F.col("c.cell").alias("mask"), "good", "toxic", F.col("c.change").alias("n"))
    )
    cells = counted.groupBy("part", "mask").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    # at most 2**n cells a part
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("cells"))
    letters, n_cells = "".join(names), 2 * copy_bit

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                table = np.zeros((len(rows), n_cells, 3), np.int64)
                for k, found in enumerate(rows["cells"].to_pylist()):
                    for c in found:
                        table[k, c["mask"]] = c["all"], c["good"], c["toxic"]
                columns = steps(table, letters)
                each = len(columns["step"]) // len(rows)
                part_names = rows["part"].take(pa.array(np.repeat(np.arange(len(rows)), each)))
                yield pa.record_batch({"part": part_names} | {n: pa.array(v, pa.int32() if n == "step" else None) for n, v in columns.items()})

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInArrow(audit, f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by source."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
