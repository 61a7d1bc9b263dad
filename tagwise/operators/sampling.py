"""Seeded sampling without replacement.

Rows are ranked by a seeded 64-bit hash of their key and the first ``n``
are kept.  The plan is a top-n (``TakeOrderedAndProject``): every partition
keeps its own best ``n`` and only those reach the final merge, so nothing
is sorted in full.  The draw depends only on the seed and the key values,
never on partitioning or row order.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank_key(seed: int, key_cols: list[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key_cols])


def random_limit_sample(df: DataFrame, n: int, key, seed: int, where: Column | None = None) -> DataFrame:
    """min(n, rows) distinct rows, uniformly at random for a given seed."""
    keys = [key] if isinstance(key, str) else list(key)
    d = df.filter(where) if where is not None else df
    return d.orderBy(_rank_key(seed, keys), *keys).limit(int(n))


def bounded_sample(df: DataFrame, key, seed: int, min_count: int = 100, max_count: int = 229) -> DataFrame:
    """A seeded sample whose size is drawn from [min, min(max, rows)].

    Reversed bounds are swapped; with fewer than ``min_count`` rows every row
    is returned.  Counting stops at ``max_count`` rows (a bounded ``limit``).
    """
    lo, hi = sorted((int(min_count), int(max_count)))
    available = df.limit(hi).count()
    if available < lo:
        return df
    size = random.Random(seed).randint(lo, min(hi, available))
    return random_limit_sample(df, size, key, seed)
