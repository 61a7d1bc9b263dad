"""Chunked running totals equal a plain in-order prefix sum, also for a hot
key spread over many chunks.

The rows are made up for the test."""

import math
import random

import pytest

from tagwise.operators.running import chunk_width_for, running_totals


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_match_prefix_sums(spark, width):
    rng = random.Random(4)
    rows = []
    for seq in range(1, 801):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(1, 20)}"
        value = None if rng.random() < 0.05 else rng.randint(-3, 9)
        rows.append((key, seq * 3, value))
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = {(r.k, r.o): r.run_v for r in running_totals(df, "k", "o", ["v"], chunk_width=width).collect()}
    want, acc = {}, {}
    for key, order, value in sorted(rows, key=lambda r: r[1]):
        acc[key] = acc.get(key, 0) + (value or 0)
        want[(key, order)] = acc[key]
    assert got == want


def test_chunk_width_is_the_square_root_of_the_range(spark):
    df = spark.createDataFrame([(0,), (10**12,)], "o bigint")
    assert chunk_width_for(df, "o", minimum=1) == math.isqrt(10**12) + 1
    assert chunk_width_for(df.limit(0), "o") == 1 << 16
    assert chunk_width_for(spark.createDataFrame([(5,), (9,)], "o bigint"), "o") == 1 << 16


@pytest.mark.parametrize("width", [5, 1000])
def test_running_totals_begin_with_earlier_sums(spark, width):
    rows = [("hot", n, 1) for n in range(40)] + [("calm", 7, 2), ("new", 3, 4), (None, 1, 1), ("calm", None, 9)]
    earlier = spark.createDataFrame([("hot", 100), ("hot", 20), ("calm", 5), ("gone", 1)], "k string, v bigint")
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = running_totals(df, "k", "o", ["v"], chunk_width=width, earlier=earlier)
    assert dict(got.dtypes)["v"] == "int"
    want = {("hot", n, 1, 121 + n) for n in range(40)} | {("calm", 7, 2, 7), ("new", 3, 4, 4)}
    assert got.count() == len(want) and {tuple(r) for r in got.collect()} == want


def test_rows_of_calm_keys_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id % 100 AS k", "id AS o", "1L AS v")
    plan = running_totals(df, "k", "o", ["v"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
