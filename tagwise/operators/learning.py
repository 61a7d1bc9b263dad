"""Learned segments and tags with Spark ML.

* ``vector_clusters`` groups user vectors into behavior segments with
  k-means (k-means|| initialisation, distributed Lloyd iterations), one
  model per embedding model version, since vectors of different versions
  live in different spaces.
* ``learned_gender_model`` and ``learned_age_band_model`` replace the fixed
  gender rule and the hash placeholder for age with multinomial logistic
  regression over each user's behavior mix, trained on the dump's gender
  codes and the profile ages.

Features are one row per user, built with a single partially aggregated
``groupBy`` over the behavior events, so a hot user costs one partial row
per input partition.  They are written once to the shared folder and read
back, so fitting and scoring do not scan the events twice.  Users are put
in the train or test split by a hash of their id, which is stable across
runs and partitionings; every user is scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.operators.orders import user_dump_latest
from tagwise.operators.similarity import sq_distance
from tagwise.session import write_shared

FEATURE_CATEGORIES = rules.FEMALE_CATEGORIES + rules.MALE_CATEGORIES + rules.FAMILY_CATEGORIES
FEATURE_EVENT_TYPES = ("browse", "cart", "favorite", "purchase", "search")


def split_of(user_id: Column, test_percent: int, seed: int) -> Column:
    """'test' for about ``test_percent`` % of users, else 'train'."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), user_id), F.lit(100))
    return F.when(bucket < test_percent, "test").otherwise("train")


def behavior_features(behavior: DataFrame) -> DataFrame:
    """user_id, events and a feature vector per user with events.

    Features: share of events in each gender-rule category, share of each
    event type (trimmed, lower-cased), log of the event count and mean log
    of positive prices.  Unknown categories and types count only in the
    total.
    """
    b = behavior.filter(F.col("user_id").isNotNull())
    cat = F.trim(F.col("category"))
    etype = F.lower(F.trim(F.col("event_type")))
    sums = [F.count_if(cat == c).alias(f"_c{i}") for i, c in enumerate(FEATURE_CATEGORIES)]
    sums += [F.count_if(etype == t).alias(f"_t{i}") for i, t in enumerate(FEATURE_EVENT_TYPES)]
    agg = b.groupBy("user_id").agg(
        F.count("*").alias("events"),
        *sums,
        F.avg(F.when(F.col("price") > 0, F.log1p(F.col("price")))).alias("_log_price"),
    )
    n = F.col("events").cast("double")
    parts = [F.col(f"_c{i}") / n for i in range(len(FEATURE_CATEGORIES))]
    parts += [F.col(f"_t{i}") / n for i in range(len(FEATURE_EVENT_TYPES))]
    parts += [F.log1p(n), F.coalesce(F.col("_log_price"), F.lit(0.0))]
    return agg.select("user_id", "events", array_to_vector(F.array(*parts)).alias("features"))


def _fit_and_score(data: DataFrame, max_iter: int, reg_param: float) -> DataFrame:
    """Fit on labeled train rows, score every row: prediction, confidence."""
    train = data.filter((F.col("split") == "train") & F.col("label").isNotNull())
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param, standardization=True)
    model = lr.fit(train)
    scored = model.transform(data)
    probs = vector_to_array(F.col("probability"))
    return scored.withColumn("confidence", F.round(F.array_max(probs), 6)).drop("rawPrediction", "probability")


def learned_gender_model(behavior: DataFrame, users: DataFrame, test_percent: int = 20, seed: int = 42,
                         max_iter: int = 100, reg_param: float = 0.01) -> DataFrame:
    """Per user with behavior: dump gender code (label), split, predicted code and confidence.

    Labels are the gender code of each user's current dump row; users not
    in the dump, or with a null code, are scored but not trained on
    (split 'unlabeled').
    """
    feats = write_shared(behavior_features(behavior), "gender-features")
    labels = user_dump_latest(users).select("user_id", F.col("gender").cast("double").alias("label"))
    data = feats.join(labels.filter(F.col("label").isNotNull()), "user_id", "left").withColumn(
        "split", F.when(F.col("label").isNull(), "unlabeled").otherwise(split_of(F.col("user_id"), test_percent, seed))
    )
    scored = _fit_and_score(data, max_iter, reg_param)
    return scored.select(
        "user_id",
        "events",
        F.col("label").cast("int").alias("gender_code"),
        "split",
        F.col("prediction").cast("int").alias("predicted_code"),
        "confidence",
    )


def age_band_of(age: Column, bands=rules.AGE_BANDS) -> Column:
    """Band of a plausible adult age (18 to 100), else null."""
    edges = (25, 30, 35, 40, 50)
    expr = F.when((age < 18) | (age > 100), F.lit(None).cast("string"))
    for edge, band in zip(edges, bands):
        expr = expr.when(age < edge, band)
    return expr.otherwise(bands[-1])


def latest_profile_age(profiles: DataFrame) -> DataFrame:
    """user_id, age: the age of each user's latest reading that has one."""
    p = profiles.filter(F.col("user_id").isNotNull() & F.col("age").isNotNull())
    return p.groupBy("user_id").agg(F.max_by("age", F.struct("update_time", "seq")).alias("age"))


def learned_age_band_model(behavior: DataFrame, profiles: DataFrame, bands=rules.AGE_BANDS, test_percent: int = 20,
                           seed: int = 42, max_iter: int = 100, reg_param: float = 0.01) -> DataFrame:
    """Per user with behavior: profile age and band (label), split, predicted band and confidence.

    Labels are the band of the latest profile age; implausible ages (under
    18 or over 100) give no label.  Users without one are scored only.
    """
    feats = write_shared(behavior_features(behavior), "age-features")
    ages = latest_profile_age(profiles).withColumn("age_group", age_band_of(F.col("age"), bands))
    index = F.array_position(F.array(*[F.lit(b) for b in bands]), F.col("age_group")) - 1
    ages = ages.withColumn("label", F.when(F.col("age_group").isNotNull(), index.cast("double")))
    data = feats.join(ages, "user_id", "left").withColumn(
        "split", F.when(F.col("label").isNull(), "unlabeled").otherwise(split_of(F.col("user_id"), test_percent, seed))
    )
    scored = _fit_and_score(data, max_iter, reg_param)
    band_list = F.array(*[F.lit(b) for b in bands])
    return scored.select(
        "user_id",
        "events",
        "age",
        "age_group",
        "split",
        F.element_at(band_list, F.col("prediction").cast("int") + 1).alias("predicted_age_group"),
        "confidence",
    )


def vector_clusters(vectors: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """vec_id, user_id, model_version, cluster and distance to its centroid.

    Vectors are clustered per model version; within a version only those of
    its most common length with no null element take part.  The others keep
    their row with a null cluster and a ``reason``.  Centroids are k small
    arrays per version, joined back by cluster id.
    """
    v = vectors.select("vec_id", "user_id", "model_version", "embedding")
    clean = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
    dims = (
        v.filter(clean)
        .groupBy("model_version", F.size("embedding").alias("dim"))
        .count()
        .groupBy("model_version")
        .agg(F.max_by("dim", F.struct("count", "dim")).alias("dim"))
    )
    # one row per embedding model version: a handful of rows by construction
    versions = [(r.model_version, r.dim) for r in dims.collect()]
    tagged = v.join(F.broadcast(dims), "model_version", "left").withColumn(
        "reason",
        F.when(F.col("embedding").isNull(), "null vector")
        .when(~clean, "null element")
        .when(F.size("embedding") != F.col("dim"), "unexpected length"),
    )
    tagged = write_shared(tagged, "cluster-input")
    outputs = []
    for version, dim in versions:
        part = tagged.filter((F.col("model_version") == version) & F.col("reason").isNull())
        part = part.withColumn("features", array_to_vector("embedding"))
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(part)
        centers = [(version, i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        centroids = part.sparkSession.createDataFrame(
            centers, "model_version string, cluster int, centroid array<double>"
        )
        assigned = model.transform(part).withColumn("cluster", F.col("cluster").cast("int"))
        outputs.append(
            assigned.join(F.broadcast(centroids), ["model_version", "cluster"]).select(
                "vec_id", "user_id", "model_version", "cluster",
                F.sqrt(sq_distance(F.col("embedding"), F.col("centroid"))).alias("distance"),
                F.lit(None).cast("string").alias("reason"),
            )
        )
    rejected = tagged.filter(F.col("reason").isNotNull() | F.col("model_version").isNull()).select(
        "vec_id", "user_id", "model_version", F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("double").alias("distance"), F.coalesce("reason", F.lit("no model version")).alias("reason"),
    )
    out = rejected
    for o in outputs:
        out = out.unionByName(o)
    return out


def segment_profile(clusters: DataFrame, gender_tags: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per (model_version, cluster): vectors, distinct users, the users'
    gender label counts and mean engagement, to name the segments.

    ``clusters`` are ``vector_clusters`` rows, ``gender_tags`` per-user
    gender labels and ``engagement`` per-user scores.  Users are joined on
    their id; the final grouping has one group per segment and aggregates
    partially, so a large segment costs one partial row per partition.
    """
    c = clusters.filter(F.col("cluster").isNotNull()).select("model_version", "cluster", "user_id")
    tagged = c.join(gender_tags.select("user_id", "gender"), "user_id", "left").join(
        engagement.select("user_id", "score"), "user_id", "left"
    )
    users = tagged.select("model_version", "cluster", "user_id", "gender", "score").dropDuplicates(
        ["model_version", "cluster", "user_id"]
    )
    vectors = c.groupBy("model_version", "cluster").agg(F.count("*").alias("vectors"))
    labels = users.groupBy("model_version", "cluster").agg(
        F.count("*").alias("users"),
        *[F.count_if(F.col("gender") == g).alias(f"{g}_users") for g in ("female", "male", "family", "unknown")],
        F.count_if(F.col("gender").isNull()).alias("untagged_users"),
        F.avg("score").alias("mean_engagement"),
    )
    return vectors.join(labels, ["model_version", "cluster"])
