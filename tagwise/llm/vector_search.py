"""Exact largest inner products of a query set against a whole table of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table

SAMPLE_ROWS = 4096
QUERY_BLOCK = 4096
LEADING = 16


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def rotation_of(sample: np.ndarray) -> np.ndarray:
    """Right singular vectors of a sample, the strongest direction first."""
    return np.linalg.svd(sample, full_matrices=True)[2].T


class Searcher:
    """Finds the best partners of a block of queries among batches of vectors.

    Vectors and queries are rotated so that the leading coordinates carry most
    of their length.  With ``r(x)`` the length of the rest, an inner product is
    at most its leading part plus ``r(query) * r(vector)``; pairs whose bound
    stays under the query's k-th best score so far are skipped.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        turned = queries @ rotation
        self.head, self.rest = turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.score = np.full((len(ids), k), -np.inf)
        self.partner = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the vectors (whole numbers) of one batch into account."""
        length = np.linalg.norm(vectors, axis=1)
        floor = self.score[:, -1]
        # rounding in the bound stays far below this share of the lengths
        slack = 1e-9 * (self.length * length.max(initial=0) + 1)
        open_ = np.flatnonzero(self.length * length.max(initial=0) + slack >= floor)
        if not len(open_) or not len(ids):
            return
        turned = vectors @ self.rotation
        head, rest = turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)
        bound = self.head[open_] @ head.T + self.rest[open_, None] * rest
        maybe = bound + slack[open_, None] >= floor[open_, None]
        live = np.flatnonzero(maybe.any(axis=0))
        exact = self.queries[open_] @ vectors[live].T
        exact[(ids[live] == self.ids[open_, None]) | ~maybe[:, live]] = -np.inf
        score = np.concatenate([self.score[open_], exact], axis=1)
        partner = np.concatenate([self.partner[open_], np.broadcast_to(ids[live], exact.shape)], axis=1)
        if score.shape[1] > 4 * self.k:  # the k-th best value first, so that ties at it all reach the full sort
            cut = -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1 : self.k]
            score[score < cut] = -np.inf
        partner[np.isneginf(score)] = np.iinfo(np.int64).max
        order = np.lexsort((partner, -score), axis=1)[:, : self.k]
        self.score[open_] = np.take_along_axis(score, order, 1)
        self.partner[open_] = np.take_along_axis(partner, order, 1)

    def found(self) -> pa.RecordBatch:
        q, r = np.nonzero(~np.isneginf(self.score))
        return pa.record_batch(
            {"query_id": self.ids[q], "vec_id": self.partner[q, r], "score": self.score[q, r].astype(np.int64)}
        )


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, dim, whole, length``: components as ``floor(256 * x)``; rows that cannot take part are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
        .where(~bad)
        .select("vec_id", F.size("embedding").alias("dim"), whole.alias("whole"))
        .withColumn("length", F.sqrt(F.aggregate("whole", F.lit(0.0), lambda s, x: s + x * x)))
    )


def top_products(vectors: DataFrame, is_query, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` is a column condition on ``vec_id``.  Components become whole
    numbers, ``floor(256 * x)`` of the double value, and scores are exact as
    long as they stay below 2^53.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``, and a query with fewer
    partners returns all of them.

    Null vectors, empty ones and those with null or non-finite components take
    no part, nor do vectors of another length than the query.  Rows that repeat
    a ``vec_id`` are never partners of each other; a repeated query counts once.

    The table is written once in order of falling length.  Queries are taken in
    blocks of ``query_block`` rows, the only data that is broadcast; each task
    keeps the best ``k`` per query, so the final sort reads ``k`` rows per query
    and task.  The rotation comes from at most ``SAMPLE_ROWS`` rows and affects
    speed only.
    """
    spark = vectors.sparkSession
    with scratch_tables(spark, "top-products") as keep:
        whole = keep(whole_vectors(vectors).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")))
        queries = whole.where(is_query).dropDuplicates(["vec_id"])
        sizes = {r["dim"]: r["n"] for r in queries.groupBy("dim").agg(F.count("*").alias("n")).collect()}
        parts = []
        for dim, n in sizes.items():
            same = whole.where(F.col("dim") == dim)
            sample = same.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("whole").toArrow()
            rotation = rotation_of(_matrix(sample["whole"], dim))
            blocks = -(-n // query_block)
            for block in range(blocks):
                mine = queries.where((F.col("dim") == dim) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "whole").toArrow()
                parts.append(keep(_search(same, mine["vec_id"].to_numpy(), _matrix(mine["whole"], dim), rotation, k)))
        schema = "query_id long, vec_id long, score long"
        found = spark.createDataFrame([], schema)
        for part in parts:
            found = found.union(part)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return write_shared(ranked.select("query_id", "rank", "vec_id", "score"), "top-products")


def _search(same: DataFrame, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> DataFrame:
    shared = same.sparkSession.sparkContext.broadcast((ids, queries, rotation))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value, k)
        for batch in batches:
            vectors, names = _matrix(batch["whole"], queries_width), batch["vec_id"].to_numpy()
            for at in range(0, len(names), 512):
                searcher.add(names[at : at + 512], vectors[at : at + 512])
        yield searcher.found()

    queries_width = queries.shape[1]
    return same.select("vec_id", "whole").mapInArrow(scan, "query_id long, vec_id long, score long")


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners of every vector of ``embeddings`` whose id is divisible by 50."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
