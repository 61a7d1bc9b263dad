"""Running (prefix) totals per key that stay parallel when one key is hot.

A plain ``sum().over(Window.partitionBy(key).orderBy(order))`` puts every
row of a key into one task.  When one user holds a large share of all
events, that task holds a large share of the data.  Here the rows of busy keys
are cut into chunks by ranges of the order column, and all others stay whole:

1. per (busy key, chunk) totals, a partial aggregation that shrinks before it
   shuffles;
2. exclusive prefix sums of those totals per key, over one row per chunk;
3. a running sum inside each (key, chunk) that begins with the chunk's offset.

Step 3 is the only one that shuffles all rows.  It partitions by (key, chunk), so
a hot key spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 16
KEY_GROUPS = 1 << 16


def _width(lo: int | None, hi: int | None, minimum: int) -> int:
    return minimum if lo is None else max(int(minimum), math.isqrt(int(hi) - int(lo)) + 1)


def chunk_width_for(df: DataFrame, order: str, minimum: int = DEFAULT_CHUNK_WIDTH) -> int:
    """A chunk width for ``order``: the square root of its range, at least ``minimum``.

    The offset step holds one row per chunk of a key and the running step
    at most one chunk of rows, so with the square root neither holds more
    than about sqrt(range) rows of one key.  One global min / max
    aggregation.
    """
    return _width(*df.agg(F.min(order), F.max(order)).first(), minimum)


def _busy_groups(df: DataFrame, group: Column, order: str, chunk_width: int | None) -> tuple[list[int], int]:
    """The groups of keys that together have more rows than a chunk is wide, and that width."""
    least = chunk_width or DEFAULT_CHUNK_WIDTH
    sizes = df.groupBy(group.alias("g")).agg(F.count("*").alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi"))
    large = F.collect_list(F.when(F.col("n") > least, F.struct("g", "n")))
    lo, hi, found = sizes.agg(F.min("lo"), F.max("hi"), large).first()
    width = chunk_width or _width(lo, hi, least)
    return [g for g, n in found if n > width], width


def _key_group(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")


def with_chunks(df: DataFrame, keys: list[str], order: str, chunk_width: int | None = None) -> DataFrame:
    """Add ``_chunk``: the range of ``order`` that a row of a busy key lies in, null for all other keys.

    Steps that follow each other over the same ``keys`` and ``order`` can share it.
    Busy keys are then looked for once, and rows stay in the partition where the
    first step put them.
    """
    group = _key_group(*keys)
    groups, width = _busy_groups(df, group, order, chunk_width)
    chunk = F.when(group.isin(groups), F.floor(F.col(order) / F.lit(width))) if groups else F.lit(None)
    return df.withColumn("_chunk", chunk.cast("bigint"))


def running_totals(
    df: DataFrame,
    key: str,
    order: str,
    value_cols: list[str],
    out_cols: list[str] | None = None,
    chunk_width: int | None = None,
    ties: tuple[str, ...] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` per ``key`` in ``order``.

    ``order`` must be an integer column, unique within a key together with
    the columns ``ties`` that order equal values; ``value_cols``
    should be integral so that the sums are exact in any evaluation order.
    Rows without a key or an ``order`` are left out.
    Output columns are named ``out_cols`` (default ``run_<col>``).  Without
    ``chunk_width`` it follows from the order range (``chunk_width_for``).
    ``earlier`` has sums to begin with: ``key`` and ``value_cols``, any number of rows per key.
    A ``df`` from :func:`with_chunks` keeps its chunks, and takes no ``earlier``.
    """
    out_cols = out_cols or [f"run_{c}" for c in value_cols]
    rows = df.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
    if "_chunk" in df.columns:
        groups, busy, staged = True, F.col("_chunk").isNotNull(), rows
    else:
        group = _key_group(key)
        groups, width = _busy_groups(rows, group, order, chunk_width)
        busy = group.isin(groups) if groups else F.lit(False)
        staged = rows.withColumn("_chunk", F.when(busy, F.floor(F.col(order) / F.lit(width)).cast("bigint")).otherwise(0))

    # sums that a chunk begins with are rows without an order, which sort first
    begins = []
    if earlier is not None:
        begins.append(earlier.filter(~busy).select(key, F.lit(0).cast("bigint").alias("_chunk"), *value_cols))
    if groups:
        summed = staged.filter(busy).select(key, "_chunk", *value_cols)
        if earlier is not None:
            summed = summed.unionByName(earlier.filter(busy).select(key, F.lit(None).cast("bigint").alias("_chunk"), *value_cols))
        totals = summed.groupBy(key, "_chunk").agg(*[F.sum(c).alias(c) for c in value_cols])
        before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(key, "_chunk", *[F.sum(c).over(before).alias(c) for c in value_cols])
        begins.append(offsets.filter(F.col("_chunk").isNotNull()))
    for b in begins:
        staged = staged.unionByName(b, allowMissingColumns=True)

    within = Window.partitionBy(key, "_chunk").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).over(within).alias(o) for c, o in zip(value_cols, out_cols, strict=True)]
    kept = [F.col(c).cast(t).alias(c) if c in value_cols else F.col(c) for c, t in df.dtypes]
    return staged.select(*kept, *sums).filter(F.col(order).isNotNull())


def value_before(df: DataFrame, keys: list[str], order: str, value: str, out: str, chunk_width: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row before, among rows with equal ``keys`` in ``order``; null for the first.

    ``order`` is an integer column, unique within the keys; keys and values have no
    nulls.  A busy key is cut into chunks like in :func:`running_totals`: each chunk
    hands its last value on to the next one.
    """
    return _value_beside(df, keys, order, value, out, chunk_width, F.lag, F.max_by)


def value_after(df: DataFrame, keys: list[str], order: str, value: str, out: str, chunk_width: int | None = None) -> DataFrame:
    """Like :func:`value_before`, with the row after; null for the last."""
    return _value_beside(df, keys, order, value, out, chunk_width, F.lead, F.min_by)


def _value_beside(df, keys, order, value, out, chunk_width, beside, nearest) -> DataFrame:
    rows = df.dropna(subset=[*keys, order])
    staged = rows if "_chunk" in df.columns else with_chunks(rows, keys, order, chunk_width)
    edges = staged.filter(F.col("_chunk").isNotNull()).groupBy(*keys, "_chunk").agg(nearest(value, order).alias("_edge"))
    handed_on = edges.select(*keys, "_chunk", beside("_edge").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_handed_on"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order)
    found = staged.withColumn(out, beside(value).over(within)).join(handed_on, [*keys, "_chunk"], "left")
    return found.select(*df.columns, F.coalesce(out, "_handed_on").alias(out))
