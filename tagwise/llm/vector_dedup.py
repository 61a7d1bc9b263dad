"""Near-duplicate embeddings: every pair of vectors with a high cosine, found exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table

TILE_ROWS = 1536


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the step of each row, and the length of what rounding lost."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / step)
    return whole.astype(np.int8), step[:, 0], np.linalg.norm(unit - whole * step, axis=1)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of int8 rows, exact: single precision holds the sum of 1,024 products."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        total += a[:, at : at + 1024].astype(np.float32) @ b[:, at : at + 1024].astype(np.float32).T
    return total


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (of length 1) have a cosine of at least ``threshold``.

    The product of the quantised rows is off by at most
    ``lost(a) * |b| + |quantised a| * lost(b)``.  Only pairs whose cosine may
    lie on either side of the threshold are computed again in double precision.
    """
    (qa, step_a, lost_a), (qb, step_b, lost_b) = quantise(a), quantise(b)
    near = whole_products(qa, qb) * step_a[:, None] * step_b
    slack = lost_a[:, None] + (1 + lost_a)[:, None] * lost_b + 1e-9
    sure = near - slack >= threshold
    left, right = np.nonzero(~sure & (near + slack >= threshold))
    for at in range(0, len(left), 1 << 16):
        i, j = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
        sure[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return sure


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """:func:`linked` over blocks of rows, so that only the yes-or-no matrix is held whole."""
    return np.concatenate([linked(a[at : at + 256], b, threshold) for at in range(0, len(a), 256)])


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that it can reach over the links ``i - j``."""
    root = np.arange(n)
    while True:
        found = root.copy()
        np.minimum.at(found, i, root[j])
        np.minimum.at(found, j, root[i])
        found = found[found]
        if (found == root).all():
            return root
        root = found


def tile_links(threshold: float):
    """Links within one tile, or between the two tiles of a pair, as one row per vector."""

    def scan(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        unit = np.stack(rows["embedding"]).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components finite
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        tile, copies, (low, high) = rows["tile"].to_numpy(), rows["copies"].to_numpy(np.float64), key[-2:]
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, found = np.zeros(len(rows)), np.zeros((0, 0), bool)
        if len(left) and len(right):
            found = links_between(unit[left], unit[right], threshold)
            if low == high:
                np.fill_diagonal(found, False)
            else:
                links[right] = copies[left] @ found
            links[left] = found @ copies[right]
        i, j = np.nonzero(found)
        first = least_reachable(len(rows), left[i], right[j])
        return pd.DataFrame(
            {"id": rows["id"], "code": rows["code"], "links": links.astype(np.int64), "root": rows["id"].to_numpy()[first]}
        )

    return scan


def vector_links(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``threshold`` or more.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.
    Returns, for each row, ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether it is that smallest one).

    Rows whose label is null, or whose vector is null, empty, zero or holds a
    null or a component that is not finite, link with nothing, and so do
    vectors of different lengths.  Repeated rows are vectors of their own that
    link with each other.  An empty table gives an empty result.

    Equal vectors become one row with a count.  The distinct vectors of a label
    are dealt into tiles of about ``tile_rows``, and each pair of tiles is one
    matrix product of bounded size, so a label that holds most rows spreads over
    many tasks.  A product returns one row per vector (its number of links and
    the first vector it reaches), never the pairs.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label", (F.coalesce(fit, F.lit(False)) & F.col("vec_id").isNotNull()).alias("fit"))
    with scratch_tables(spark, "vector-links") as keep:
        distinct = keep(
            rows.where("fit")
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
            .withColumn("code", F.xxhash64("label", "embedding"))
            .withColumn("dim", F.size("embedding"))
        )
        tiles = distinct.groupBy("label", "dim").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
        dealt = (
            distinct.join(tiles, ["label", "dim"])
            .withColumn("tile", F.pmod(F.hash("code"), "tiles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("tile", "other"))
            .withColumn("high", F.greatest("tile", "other"))
        )
        found = keep(
            dealt.groupBy("label", "dim", "low", "high").applyInPandas(
                tile_links(threshold), "id long, code long, links long, root long"
            )
        )
        components = connected_components(found.select("id", "root"))
        per_vector = found.groupBy("id", "code").agg(F.sum("links").alias("links"))
        classes = (
            distinct.join(per_vector, ["id", "code"])
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        )
        joined = rows.where("fit").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
        alone = rows.where("NOT fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return write_shared(joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), "vector-links")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.93."""
    return vector_links(read_table(spark, tables_dir, "embeddings"))
