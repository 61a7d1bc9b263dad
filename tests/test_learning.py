"""Learned models recover a planted signal on held-out users, clusters
recover planted groups, and odd rows are scored or set aside, never lost.

All rows here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import SF
from tagwise.functions import rules
from tagwise.operators import learning
from tagwise.plans import commerce as C

BEHAVIOR_SCHEMA = (
    "seq bigint, user_id string, event_type string, category string, brand string, price double, "
    "search_keywords string, event_ts string, device string, extra_info map<string,string>"
)


def _events(users, pick_category, rng, per_user=(6, 14)):
    rows, seq = [], 0
    types = ["browse", "cart", "favorite", "purchase", "search", "PURCHASE", "browse "]
    for u in users:
        for _ in range(rng.randint(*per_user)):
            seq += 1
            rows.append((seq, u, rng.choice(types), pick_category(u), "b", float(rng.randint(-5, 500)), None,
                         str(1790000000000 + seq), "ios", None))
    # odd rows: null user, null category, unknown type
    rows.append((seq + 1, None, "browse", "女装", "b", 10.0, None, "1", None, None))
    rows.append((seq + 2, users[0], None, None, None, None, None, None, None, None))
    rows.append((seq + 3, users[1], "unknown", " 男装", "b", 0.0, None, "", None, None))
    return rows


def _accuracy(df, label, predicted):
    t = df.filter(F.col("split") == "test")
    return t.agg(F.avg((F.col(label) == F.col(predicted)).cast("double"))).first()[0], t.count()


def test_gender_model_learns_planted_signal(spark):
    rng = random.Random(1)
    users = [f"U{i:010d}" for i in range(600)]
    code = {u: i % 2 for i, u in enumerate(users)}

    def pick(u):
        lists = (rules.MALE_CATEGORIES, rules.FEMALE_CATEGORIES)
        main = lists[code[u]] if rng.random() < 0.8 else lists[1 - code[u]]
        return rng.choice(main)

    behavior = spark.createDataFrame(_events(users, pick, rng), BEHAVIOR_SCHEMA)
    dump = [(i, u, "n", "1", "1990-01-01", code[u], "a", None) for i, u in enumerate(users[:-20])]
    dump.append((10_000, users[-1], "n", "1", "1990-01-01", None, "a", None))  # null code: not a label
    users_df = spark.createDataFrame(dump, "id bigint, user_id string, uname string, phone_num string, birthday string, gender int, address string, ts timestamp")
    out = learning.learned_gender_model(behavior, users_df)
    assert out.count() == len(users)
    assert out.filter(F.col("user_id").isNull()).count() == 0
    assert out.filter(F.col("split") == "unlabeled").count() == 20
    acc, n_test = _accuracy(out, "gender_code", "predicted_code")
    assert n_test > 60
    assert acc >= 0.9
    assert out.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_age_band_model_learns_planted_signal(spark):
    rng = random.Random(2)
    users = [f"U{i:010d}" for i in range(600)]
    young = {u: i % 2 == 0 for i, u in enumerate(users)}

    def pick(u):
        main = rules.MALE_CATEGORIES if young[u] else rules.FAMILY_CATEGORIES
        return rng.choice(main) if rng.random() < 0.85 else rng.choice(rules.FEMALE_CATEGORIES)

    behavior = spark.createDataFrame(_events(users, pick, rng), BEHAVIOR_SCHEMA)
    prof = []
    for i, u in enumerate(users):
        age = rng.randint(18, 24) if young[u] else rng.randint(50, 70)
        prof.append((2 * i, u, None, None, None, None, None, None, None, None, 1000, "device"))
        prof.append((2 * i + 1, u, age, None, None, None, None, None, None, None, 2000, "device"))
    prof.append((10_000, users[0], 150, None, None, None, None, None, None, None, 1, "device"))  # implausible, older
    prof.append((10_001, None, 30, None, None, None, None, None, None, None, 3000, "device"))
    profiles = spark.createDataFrame(
        prof,
        "seq bigint, user_id string, age int, age_group string, gender string, height double, weight double, "
        "constellation string, birth_year string, birthday string, update_time bigint, data_source string",
    )
    out = learning.learned_age_band_model(behavior, profiles)
    assert out.count() == len(users)
    acc, n_test = _accuracy(out, "age_group", "predicted_age_group")
    assert n_test > 60
    assert acc >= 0.9
    assert set(r[0] for r in out.select("predicted_age_group").distinct().collect()) <= set(rules.AGE_BANDS)


@pytest.mark.parametrize("age,band", [(17, None), (18, "18-24"), (24, "18-24"), (25, "25-29"), (39, "35-39"),
                                      (40, "40-49"), (49, "40-49"), (50, "50以上"), (100, "50以上"), (101, None)])
def test_age_band_edges(spark, age, band):
    got = spark.createDataFrame([(age,)], "age int").select(learning.age_band_of(F.col("age")).alias("b")).first().b
    assert got == band


def test_vector_clusters_recover_planted_groups(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(0, 10, size=(4, 8))
    rows, truth = [], {}
    for i in range(400):
        g = i % 4
        rows.append((i, f"U{i:010d}", "v1", [float(x) for x in centers[g] + rng.normal(0, 0.5, 8)]))
        truth[i] = g
    rows.append((1000, "U1", "v1", None))
    rows.append((1001, "U1", "v1", [1.0] * 7))
    rows.append((1002, "U1", "v1", [1.0] * 7 + [None]))
    for i in range(60):
        rows.append((2000 + i, f"U{i:010d}", "v2", [float(x) for x in rng.normal(0, 1, 5)]))
    vectors = spark.createDataFrame(rows, "vec_id bigint, user_id string, model_version string, embedding array<double>")
    out = learning.vector_clusters(vectors, k=4, seed=1)
    assert out.count() == len(rows)
    got = {r.vec_id: r for r in out.collect()}
    assert got[1000].reason == "null vector" and got[1000].cluster is None
    assert got[1001].reason == "unexpected length"
    assert got[1002].reason == "null element"
    pairs = {}
    for i, g in truth.items():
        pairs.setdefault(g, set()).add(got[i].cluster)
    assert all(len(c) == 1 for c in pairs.values())
    assert len({next(iter(c)) for c in pairs.values()}) == 4
    assert all(got[2000 + i].cluster is not None for i in range(60))
    assert all(got[i].distance < 5 for i in truth)


def test_clusters_cover_every_vector(spark):
    out = C.user_vector_clusters(spark, SF)
    n = spark.read.parquet(f"{SF}/user_vectors.parquet").count()
    assert out.count() == n
    assert out.select("vec_id").distinct().count() == n


def test_segment_profile_accounts_for_every_clustered_vector(spark):
    clusters = C.user_vector_clusters(spark, SF)
    seg = C.segment_profile(spark, SF).collect()
    clustered = clusters.filter(F.col("cluster").isNotNull())
    assert sum(r.vectors for r in seg) == clustered.count()
    per = {(r.model_version, r.cluster): r for r in seg}
    want_users = {
        (r.model_version, r.cluster): r.n
        for r in clustered.groupBy("model_version", "cluster").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert {k: r.users for k, r in per.items()} == want_users
    for r in seg:
        assert r.female_users + r.male_users + r.family_users + r.unknown_users + r.untagged_users == r.users
        assert r.users <= r.vectors
