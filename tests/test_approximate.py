"""Approximate jobs stay within their stated error of a brute-force answer,
and seeded samples draw whole rows from the right pool."""

import math

import numpy as np
import pytest

from comparing import ODD, SF, duck
from tagwise.operators.activity import approx_top_search_keywords
from tagwise.operators.similarity import approx_cosine_neighbors
from tagwise.plans import commerce as C

DIRS = pytest.mark.parametrize("d", [SF, ODD], ids=["sf0.01", "odd"])

@DIRS
def test_approx_distinct_users_within_five_percent(spark, d):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(d)
        .execute(
            "SELECT CAST(make_timestamp(CAST(event_ts AS BIGINT) * 1000) AS DATE) AS day, category, "
            "count(DISTINCT user_id) FROM user_behavior "
            "WHERE regexp_full_match(event_ts, '-?[0-9]{1,18}') GROUP BY ALL"
        )
        .fetchall()
    }
    got = {(r.day, r.category): r.approx_users for r in C.approx_distinct_users_by_category(spark, d).collect()}
    want_groups = {(r.day, r.category) for r in C.daily_category_activity(spark, d).collect()}
    assert set(got) == want_groups
    for key, est in got.items():
        true = exact.get(key, 0)
        if true == 0:
            assert est == 0, key
        else:
            assert abs(est - true) <= 0.05 * true, (key, est, true)


@DIRS
def test_approx_price_quantiles_rank_error(spark, d):
    prices = {}
    for cat, price in duck(d).execute(
        "SELECT category, price FROM user_behavior WHERE event_type = 'purchase' AND category IS NOT NULL AND price IS NOT NULL"
    ).fetchall():
        prices.setdefault(cat, []).append(price)
    got = {r.category: r for r in C.approx_price_quantiles(spark, d).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        r = got[cat]
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (cat, v)
            assert min(abs(p - target) for p in positions) <= tol, (cat, q, v)


@DIRS
def test_approx_top_search_keywords(spark, d):
    counts = dict(
        duck(d)
        .execute(
            "SELECT search_keywords, count(*) FROM user_behavior WHERE event_type = 'search' "
            "AND search_keywords IS NOT NULL AND search_keywords <> '' GROUP BY 1"
        )
        .fetchall()
    )
    got = C.approx_top_search_keywords(spark, d).collect()
    assert len(got) == min(20, len(counts))
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(20, len(ranked)) - 1]
    for r in got:
        assert abs(r.approx_count - counts[r.phrase]) <= 0.02 * counts[r.phrase]
        assert counts[r.phrase] >= 0.98 * kth
    returned = {r.phrase for r in got}
    for phrase, c in counts.items():
        if c > 1.02 * kth:
            assert phrase in returned, phrase
    order = sorted(got, key=lambda r: (-r.approx_count, r.phrase))
    assert [r.rank for r in order] == list(range(1, len(got) + 1))


def test_top_search_keywords_among_very_many_phrases(spark):
    # made-up searches: 300,000 phrases searched once, and 20 searched 31 to 50 times
    rare = spark.range(300_000).selectExpr("concat('rare ', id) AS search_keywords")
    often = spark.range(20).selectExpr("explode(array_repeat(concat('often ', id), int(31 + id))) AS search_keywords")
    searches = rare.union(often).selectExpr("'search' AS event_type", "search_keywords")
    found = [(r.phrase, r.approx_count, r.rank) for r in approx_top_search_keywords(searches).orderBy("rank").collect()]
    assert found == [(f"often {k}", 31 + k, 20 - k) for k in range(19, -1, -1)]


def _exact_cosine_top(d, k=10):
    rows = duck(d).execute("SELECT vec_id, embedding FROM user_vectors WHERE len(embedding) = 32").fetchall()
    rows = [(i, e) for i, e in rows if e is not None and all(x is not None for x in e)]
    ids = np.array([i for i, _ in rows])
    x = np.array([e for _, e in rows], dtype=np.float64)
    n = np.linalg.norm(x, axis=1)
    safe = np.where(n == 0, 1.0, n)
    sim = (x @ x.T) / safe[:, None] / safe[None, :]
    sim[n == 0, :] = 0.0
    sim[:, n == 0] = 0.0
    out = {}
    for a in range(len(ids)):
        order = sorted((j for j in range(len(ids)) if j != a), key=lambda j: (-sim[a, j], ids[j]))[:k]
        out[int(ids[a])] = [(int(ids[j]), float(sim[a, j])) for j in order]
    return out


@DIRS
def test_approx_user_neighbors_recall(spark, d):
    exact = _exact_cosine_top(d)
    got = {}
    for r in C.approx_user_neighbors(spark, d).collect():
        got.setdefault(r.query_vec_id, []).append(r)
    assert set(got) <= set(exact)
    recalls = []
    for q, want in exact.items():
        rows = sorted(got.get(q, []), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        for r in rows:
            assert r.neighbor_vec_id != q
        want_ids = {i for i, _ in want}
        recalls.append(len(want_ids & {r.neighbor_vec_id for r in rows}) / max(1, len(want_ids)))
    assert sum(recalls) / len(recalls) >= 0.9


@DIRS
def test_product_random_sample(spark, d):
    pool = {r.id for r in C.product_catalog_scan(spark, d).select("id").collect()}
    a = C.product_random_sample(spark, d, n=50, seed=7).collect()
    b = C.product_random_sample(spark, d, n=50, seed=7).collect()
    c = C.product_random_sample(spark, d, n=50, seed=8).collect()
    ids = [r.id for r in a]
    assert len(ids) == min(50, len(pool)) == len(set(ids))
    assert set(ids) <= pool
    assert sorted(ids) == sorted(r.id for r in b)
    if len(pool) > 60:
        assert sorted(ids) != sorted(r.id for r in c)


@DIRS
def test_device_bounded_sample(spark, d):
    accepted = C.device_jsonl_ingest(spark, d).select("object_path", "line_no", "userkey", "uname", "device", "ip", "net")
    pool = {tuple(r) for r in accepted.collect()}
    got = [tuple(r) for r in C.device_bounded_sample(spark, d, seed=3, min_count=5, max_count=40).collect()]
    assert len(got) == len(set(got))
    assert set(got) <= pool
    if len(pool) < 5:
        assert len(got) == len(pool)
    else:
        assert 5 <= len(got) <= min(40, len(pool))


def test_approx_neighbors_of_unclustered_vectors(spark):
    # made-up vectors without any groups
    x = np.random.default_rng(5).normal(size=(6000, 32))
    df = spark.createDataFrame([(k, e) for k, e in enumerate(x.tolist())], "vec_id bigint, embedding array<double>")
    found = approx_cosine_neighbors(df, k=10).toPandas()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    want = {(q, n) for q, row in enumerate(np.argsort(-cosine, axis=1)[:, :10].tolist()) for n in row}
    assert len(want & set(zip(found["query_vec_id"], found["neighbor_vec_id"], strict=True))) >= 0.9 * len(want)


def test_approx_neighbors_with_a_large_group_of_copies(spark):
    # made-up vectors: 300 copies of one vector, 50 close to it, 150 random, plus odd rows
    rng = np.random.default_rng(11)
    base = rng.normal(0, 1, 32)
    rows = [(i, [float(x) for x in base]) for i in range(300)]
    rows += [(300 + i, [float(x) for x in base + rng.normal(0, 0.3, 32)]) for i in range(50)]
    rows += [(350 + i, [float(x) for x in rng.normal(0, 1, 32)]) for i in range(150)]
    rows += [(900, [0.0] * 32), (901, None), (902, [1.0] * 31)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")

    got = {}
    for r in approx_cosine_neighbors(df, k=10).collect():
        got.setdefault(r.query_vec_id, []).append(r)
    valid = [(i, e) for i, e in rows if e is not None and len(e) == 32]
    ids = np.array([i for i, _ in valid])
    x = np.array([e for _, e in valid])
    n = np.linalg.norm(x, axis=1)
    safe = np.where(n == 0, 1.0, n)
    sim = (x @ x.T) / safe[:, None] / safe[None, :]
    sim[n == 0, :] = 0.0
    sim[:, n == 0] = 0.0
    recalls = []
    for a, q in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != a), key=lambda j: (-round(sim[a, j], 9), ids[j]))[:10]
        want = {int(ids[j]) for j in order}
        mine = sorted(got.get(int(q), []), key=lambda r: r.rank)
        assert len(mine) <= 10
        recalls.append(len(want & {r.neighbor_vec_id for r in mine}) / 10)
    assert sum(recalls) / len(recalls) >= 0.9
    # a copy's nearest are the smallest other copies
    for q in (0, 5, 299):
        assert [r.neighbor_vec_id for r in sorted(got[q], key=lambda r: r.rank)] == [i for i in range(11) if i != q][:10]
    assert 901 not in got and 902 not in got
    assert [r.neighbor_vec_id for r in sorted(got[900], key=lambda r: r.rank)] == list(range(10))
