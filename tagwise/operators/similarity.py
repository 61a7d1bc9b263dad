"""Vector look-alikes: exact k-nearest by Euclidean distance or cosine
similarity for a small query set, approximate all-vs-all cosine neighbors
by a search of the nearest cells, and category-mix similarity between shoppers.

Exact search joins the (size-checked, broadcast) query vectors to every
candidate on vector length, scores pairs with built-in array functions and
keeps the top k per query with a ``row_number`` filter, which Spark turns
into a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.session import write_shared

MAX_BROADCAST_QUERIES = 20000
MAX_CELLS = 4096
SAMPLED_QUERIES = 256
#: Rows of a cell, and of the cells it searches, that one task compares.
CELL_ROWS, PROBED_ROWS = 20_000, 100_000


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def _top_k(pairs: DataFrame, score: str, k: int, descending: bool) -> DataFrame:
    order = F.desc(score) if descending else F.asc(score)
    w = Window.partitionBy("query_vec_id").orderBy(order, F.asc("neighbor_vec_id"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _query_chunks(queries: DataFrame, max_rows: int):
    """Split queries into chunks small enough to broadcast (row count checked)."""
    n = queries.count()
    chunks = max(1, math.ceil(n / max_rows))
    if chunks == 1:
        return [queries]
    bucket = F.pmod(F.xxhash64("query_vec_id"), F.lit(chunks))
    return [queries.filter(bucket == i) for i in range(chunks)]


def exact_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: str = "euclidean",
    max_broadcast_rows: int = MAX_BROADCAST_QUERIES,
) -> tuple[DataFrame, DataFrame]:
    """(neighbors, rejected) for every query vector.

    ``queries`` and ``vectors`` have vec_id and embedding (array<double>).
    Candidates are vectors of the query's length other than the query
    itself; vectors of another length are returned in ``rejected``.  The
    query side is counted and broadcast in chunks of at most
    ``max_broadcast_rows`` rows.
    """
    q = queries.filter(F.col("embedding").isNotNull()).select(
        F.col("vec_id").alias("query_vec_id"),
        F.col("embedding").alias("q_emb"),
        F.size("embedding").alias("q_len"),
        norm(F.col("embedding")).alias("q_norm"),
    )
    c = vectors.filter(F.col("embedding").isNotNull()).select(
        F.col("vec_id").alias("neighbor_vec_id"),
        F.col("embedding").alias("c_emb"),
        F.size("embedding").alias("c_len"),
        norm(F.col("embedding")).alias("c_norm"),
    )
    results, rejected = [], []
    for chunk in _query_chunks(q, max_broadcast_rows):
        b = F.broadcast(chunk)
        pairs = c.join(b, (c["c_len"] == b["q_len"]) & (c["neighbor_vec_id"] != b["query_vec_id"]), "inner")
        if metric == "euclidean":
            scored = pairs.select("query_vec_id", "neighbor_vec_id", F.sqrt(sq_distance(F.col("q_emb"), F.col("c_emb"))).alias("distance"))
            results.append(_top_k(scored, "distance", k, descending=False))
        elif metric == "cosine":
            denom = F.col("q_norm") * F.col("c_norm")
            sim = F.when(denom == 0, F.lit(0.0)).otherwise(dot(F.col("q_emb"), F.col("c_emb")) / F.when(denom == 0, F.lit(1.0)).otherwise(denom))
            scored = pairs.select("query_vec_id", "neighbor_vec_id", sim.alias("similarity"))
            results.append(_top_k(scored, "similarity", k, descending=True))
        else:
            raise ValueError(f"unknown metric {metric!r}")
        rejected.append(
            c.join(b, c["c_len"] != b["q_len"], "inner").select(
                "query_vec_id", "neighbor_vec_id", F.col("q_len").alias("query_length"), F.col("c_len").alias("neighbor_length")
            )
        )
    out, rej = results[0], rejected[0]
    for r in results[1:]:
        out = out.unionByName(r)
    for r in rejected[1:]:
        rej = rej.unionByName(r)
    return out, rej


def _units(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors, all of one length, scaled to norm 1."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    x = embeddings.flatten().to_numpy(zero_copy_only=False).reshape(len(embeddings), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(ids: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``x``, row of ``y`` and cosine of the k most similar others of each row."""
    rows, columns, cosines = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
    step = max(1, 4_000_000 // max(1, len(y)))
    for at in range(0, len(x) if len(y) else 0, step):
        cosine = x[at : at + step] @ y.T
        cosine[ids[at : at + step, None] == others] = -np.inf
        top = np.argpartition(-cosine, min(k, len(y)) - 1, axis=1)[:, :k]
        found = np.take_along_axis(cosine, top, 1)
        row, place = np.nonzero(found > -np.inf)
        rows.append(at + row)
        columns.append(top[row, place])
        cosines.append(found[row, place])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(cosines)


def _probe_order(centers: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """All cells for each of ``cells``, itself first, then by the cosine of their centers."""
    cosine = centers[cells] @ centers.T
    cosine[np.arange(len(cells)), cells] = np.inf
    return np.argsort(-cosine, axis=1, kind="stable").astype(np.int32)


def _probes_for(placed: DataFrame, centers: np.ndarray, k: int, recall: float) -> int:
    """How many cells to search so that ``recall`` of the true neighbors of sampled vectors lie there."""
    sample = placed.orderBy(F.xxhash64("rep", F.lit(1)), "rep").limit(SAMPLED_QUERIES).select("rep", "embedding", "cell").toArrow()
    ids, x = sample["rep"].to_numpy(), _units(sample["embedding"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, other, cosine = _best(ids, x, b["rep"].to_numpy(), _units(b["embedding"]), k)
            yield pa.record_batch({"query_vec_id": row, "neighbor_vec_id": b["rep"].to_numpy()[other], "cell": b["cell"].to_numpy()[other], "similarity": cosine})

    near = placed.select("rep", "embedding", "cell").mapInArrow(scan, "query_vec_id long, neighbor_vec_id long, cell int, similarity double")
    found = _top_k(near, "similarity", k, descending=True).select("query_vec_id", "cell").toArrow()
    if not len(found):
        return 1
    place = np.argsort(_probe_order(centers, sample["cell"].to_numpy()), axis=1)
    places = np.sort(place[found["query_vec_id"].to_numpy(), found["cell"].to_numpy()])
    return int(places[math.ceil(recall * len(places)) - 1]) + 1


def _near_groups(groups: DataFrame, k: int, recall: float) -> DataFrame:
    """``query_vec_id, neighbor_vec_id, similarity, rank`` between groups, by a search of the nearest cells."""
    spark = groups.sparkSession
    most = min(MAX_CELLS, math.isqrt(groups.count()) + 1)
    drawn = groups.orderBy(F.xxhash64("rep"), "rep").limit(most).select("embedding").toArrow()
    centers = _units(drawn["embedding"]) if len(drawn) else np.zeros((1, 1))

    @F.arrow_udf("int")
    def cell_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, int), *(np.argmax(_units(embeddings.slice(at, 1000)) @ centers.T, axis=1) for at in range(0, len(embeddings), 1000))]), pa.int32())

    # the sample, the sizes and both sides of the search read the cells found once
    placed = write_shared(groups.select("rep", "embedding", cell_of("embedding").alias("cell")), "vector-cells")
    probes = _probes_for(placed, centers, k, recall)
    size = np.zeros(len(centers), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        size[cell] = n
    probed = np.concatenate([_probe_order(centers, np.arange(at, min(at + 256, len(centers))))[:, :probes] for at in range(0, len(centers), 256)])
    parts = pd.DataFrame({"asker": np.arange(len(centers)), "asked_parts": -(-size // CELL_ROWS), "stored_parts": -(-size[probed].sum(axis=1) // PROBED_ROWS)})
    parts = parts[parts["asked_parts"] > 0]
    cells = pd.DataFrame({"asker": np.repeat(np.arange(len(centers)), probed.shape[1]), "cell": probed.ravel()}).merge(parts, on="asker")
    if cells.empty:
        return spark.createDataFrame([], "query_vec_id long, neighbor_vec_id long, similarity double, rank int")

    asker, place = F.col("asker").cast("int").alias("asker"), F.xxhash64("rep")  # both sides are dealt by equal types
    row = [F.col(c).alias(c) for c in ("rep", "embedding")]  # new columns, so that the two sides can be told apart
    stored = placed.join(F.broadcast(spark.createDataFrame(cells)), "cell").select(
        asker, F.pmod(place, "stored_parts").alias("s"), F.explode(F.sequence(F.lit(0), F.col("asked_parts") - 1)).alias("a"), *row
    )
    asked = placed.withColumnRenamed("cell", "asker").join(F.broadcast(spark.createDataFrame(parts)), "asker").select(
        asker, F.explode(F.sequence(F.lit(0), F.col("stored_parts") - 1)).alias("s"), F.pmod(place, "asked_parts").alias("a"), *row
    )

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = own["rep"].to_numpy(), others["rep"].to_numpy()
        if not len(ids) or not len(other_ids):
            return pa.table({"query_vec_id": pa.array([], pa.int64()), "neighbor_vec_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        row, other, cosine = _best(ids, _units(own["embedding"]), other_ids, _units(others["embedding"]), k)
        return pa.table({"query_vec_id": ids[row], "neighbor_vec_id": other_ids[other], "similarity": cosine})

    key = ["asker", "s", "a"]
    pairs = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(search, "query_vec_id long, neighbor_vec_id long, similarity double")
    return _top_k(pairs, "similarity", k, descending=True)


def approx_cosine_neighbors(vectors: DataFrame, k: int = 10, dim: int = 32, recall: float = 0.96) -> DataFrame:
    """Approximate k most similar vectors for every vector, by cosine.

    Copies (vectors with equal embeddings) are searched once: each distinct
    embedding is one group carrying its smallest id and its k + 1 smallest
    ids, found with a per-group row limit that Spark applies on the map side,
    so a group of copies holding a large share of all vectors costs no
    pairs.  Groups are dealt to cells around centers drawn from the groups
    themselves, so crowded regions get more cells.  Each cell searches the
    cells nearest to it; how many follows from the exact neighbors of a
    sample, so that ``recall`` of them are found at any size.  Each group
    keeps its k best neighbor groups.  A vector's k nearest then lie among
    its own copies and the k smallest ids of those groups, at most k * k + k
    + 1 candidates per vector.  Zero vectors have similarity 0.0 with
    everything, so their neighbors are simply the k smallest other ids, found
    exactly without a search.
    """
    v = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") == dim)).select(
        "vec_id", "embedding", norm(F.col("embedding")).alias("vnorm")
    )
    live = v.filter(F.col("vnorm") > 0)
    first = Window.partitionBy("embedding").orderBy("vec_id")
    groups = (
        live.withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k + 1)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("rep"), F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vnorm").alias("vnorm"))
    )
    # groups feed the search and the expansion: write them once
    groups = write_shared(groups, "vector-groups")
    near_groups = _near_groups(groups, k, recall)

    # candidates per group: the k smallest ids of each near group, and its own copies
    ids = groups.select(F.col("rep").alias("neighbor_vec_id"), "ids")
    from_near = near_groups.join(ids, "neighbor_vec_id").select(
        F.col("query_vec_id").alias("rep"), F.explode(F.slice("ids", 1, k)).alias("neighbor_vec_id"), "similarity"
    )
    self_sim = dot(F.col("embedding"), F.col("embedding")) / (F.col("vnorm") * F.col("vnorm"))
    own = groups.select("rep", F.explode("ids").alias("neighbor_vec_id"), self_sim.alias("similarity"))
    per_group = from_near.unionByName(own)
    members = live.join(groups.select("embedding", "rep"), "embedding").select(F.col("vec_id").alias("query_vec_id"), "rep")
    pairs = members.join(per_group, "rep").filter(F.col("query_vec_id") != F.col("neighbor_vec_id")).select(
        "query_vec_id", "neighbor_vec_id", "similarity"
    )
    found = _top_k(pairs, "similarity", k, descending=True)

    zero = v.filter(F.col("vnorm") == 0).select(F.col("vec_id").alias("query_vec_id"))
    zero_top = _smallest_others(zero, "query_vec_id", "neighbor_vec_id", _smallest_ids(v, "vec_id", k + 1), k)
    return found.unionByName(zero_top.withColumn("similarity", F.lit(0.0))).select(
        "query_vec_id", "neighbor_vec_id", "similarity", "rank"
    )


def _smallest_ids(df: DataFrame, col: str, n: int) -> list:
    """The ``n`` smallest values of ``col`` (a top-n, at most ``n`` values reach the driver)."""
    return [r[0] for r in df.select(col).orderBy(col).limit(int(n)).collect()]


def _smallest_others(queries: DataFrame, query_col: str, out_col: str, ids: list, k: int) -> DataFrame:
    """For each query row: the first k of ``ids`` other than itself, ranked 1..k.

    ``ids`` is a short literal list (at most k + 1 or 2k + 1 values), so
    every query row expands to at most k rows without a join.
    """
    lit_ids = F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast(f"array<{dict(queries.dtypes)[query_col]}>")
    others = F.slice(F.filter(lit_ids, lambda x: x != F.col(query_col)), 1, k)
    return queries.select(query_col, F.posexplode(others).alias("_pos", out_col)).select(
        query_col, out_col, (F.col("_pos") + 1).cast("int").alias("rank")
    )


def category_similar_users(behavior: DataFrame, query_users: list[str], k: int = 10) -> DataFrame:
    """Top-k users by cosine similarity of per-category event-count vectors.

    Dot products come from joining each query user's (category, count) rows
    (broadcast: at most the query users' distinct categories) to every
    user's counts on category, then summing per pair.  Users sharing no
    category have similarity 0.0; they are needed only when fewer than k
    users share one, and then the smallest ids among the first 2k + 1 users
    fill in, which is always enough.
    """
    b = behavior.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    counts = b.groupBy("user_id", "category").agg(F.count("*").cast("double").alias("n"))
    norms = counts.groupBy("user_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("unorm"))
    q = counts.filter(F.col("user_id").isin(*query_users)).select(
        F.col("user_id").alias("query_user"), "category", F.col("n").alias("qn")
    )
    dots = (
        counts.join(F.broadcast(q), "category")
        .filter(F.col("user_id") != F.col("query_user"))
        .groupBy("query_user", F.col("user_id").alias("neighbor_user"))
        .agg(F.sum(F.col("n") * F.col("qn")).alias("dot"))
    )
    qn = norms.filter(F.col("user_id").isin(*query_users)).select(
        F.col("user_id").alias("query_user"), F.col("unorm").alias("qnorm")
    )
    nn = norms.select(F.col("user_id").alias("neighbor_user"), "unorm")
    positive = dots.join(F.broadcast(qn), "query_user").join(nn, "neighbor_user").select(
        "query_user", "neighbor_user", (F.col("dot") / (F.col("qnorm") * F.col("unorm"))).alias("similarity")
    )
    present = qn.select("query_user")
    fill = _smallest_ids(norms, "user_id", 2 * k + 1)
    zeros = _smallest_others(present, "query_user", "neighbor_user", fill, 2 * k).drop("rank").withColumn(
        "similarity", F.lit(0.0)
    )
    allc = positive.unionByName(zeros).groupBy("query_user", "neighbor_user").agg(F.max("similarity").alias("similarity"))
    w = Window.partitionBy("query_user").orderBy(F.desc("similarity"), F.asc("neighbor_user"))
    return allc.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
