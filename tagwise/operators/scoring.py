"""User scores: engagement, composite dimension score, normalization,
weighted means and source-weighted profile merging.

All are per-key aggregations with map-side partial aggregation; weights
come from literal maps so lookups stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import age_band, literal_map
from tagwise.operators import gender as g


def engagement_weight_hundredths(event_type: Column, weights=None, default=None) -> Column:
    """Event weight in hundredths by lower-cased event type (not trimmed)."""
    weights = weights or rules.ENGAGEMENT_WEIGHT_HUNDREDTHS
    default = rules.ENGAGEMENT_DEFAULT_WEIGHT_HUNDREDTHS if default is None else default
    return F.coalesce(F.try_element_at(literal_map(weights, "int"), F.lower(event_type)), F.lit(default))


def engagement_score(behavior: DataFrame, weights=None, default=None) -> DataFrame:
    """user_id, score (exact sum of weights), n_events per user."""
    b = behavior.filter(F.col("user_id").isNotNull())
    w = engagement_weight_hundredths(F.col("event_type"), weights, default).cast("bigint")
    return b.groupBy("user_id").agg(
        (F.sum(w) / 100.0).alias("score"),
        F.count("*").alias("n_events"),
    )


def composite_score(df: DataFrame, weights=None, key: str = "user_id", dim: str = "dimension", score: str = "score") -> DataFrame:
    """Per key, sum of score x preset weight of its dimension (unknown weighs 0)."""
    weights = weights or rules.AGE_SCORE_WEIGHTS
    w = F.coalesce(F.try_element_at(literal_map(weights), F.col(dim)), F.lit(0.0))
    part = F.when(F.col(score).isNotNull(), F.col(score) * w).otherwise(F.lit(0.0))
    # exact decimals, so that the same parts give the same sum in any order
    total = F.sum(part.cast("decimal(30,15)")).cast("double")
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(total.alias("score"))


def normalize_score(df: DataFrame, col: str = "score", out: str = "normalized") -> DataFrame:
    """Min-max normalize ``col`` over all rows; 0.5 everywhere when min == max.

    The bounds come from scalar subqueries, each a single global
    aggregation, so no row is gathered in one place and nothing is joined.
    """
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    span = hi - lo
    norm = F.when(span == 0, F.lit(0.5)).otherwise((F.col(col) - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span))
    return df.withColumn(out, norm)


def weighted_average(df: DataFrame, keys=("user_id", "dimension"), value: str = "score", weight: str = "weight") -> DataFrame:
    """Per key, sum(v*w)/sum(w) over rows with both set; 0.0 unless sum(w) > 0."""
    keys = list(keys)
    d = df
    for k in keys:
        d = d.filter(F.col(k).isNotNull())
    counted = F.col(value).isNotNull() & F.col(weight).isNotNull()
    agg = d.groupBy(*keys).agg(
        F.sum(F.when(counted, F.col(value) * F.col(weight))).alias("_vw"),
        F.sum(F.when(counted, F.col(weight))).alias("_w"),
    )
    avg = F.when(F.col("_w") > 0, F.col("_vw") / F.when(F.col("_w") > 0, F.col("_w"))).otherwise(F.lit(0.0))
    return agg.select(*keys, avg.alias("average"))


def source_weighted_profile(profile: DataFrame, cols=("height", "weight"), trust=None) -> DataFrame:
    """Per user, trust-weighted mean of each reading column by data source.

    Readings from unlisted sources and null values are skipped; a user with
    no usable reading gets null.
    """
    trust = trust or rules.SOURCE_TRUST
    t = F.try_element_at(literal_map(trust), F.col("data_source"))
    p = profile.filter(F.col("user_id").isNotNull())
    aggs = []
    for c in cols:
        use = t.isNotNull() & F.col(c).isNotNull()
        aggs += [F.sum(F.when(use, t * F.col(c))).alias(f"_n_{c}"), F.sum(F.when(use, t)).alias(f"_d_{c}")]
    agg = p.groupBy("user_id").agg(*aggs)
    return agg.select(
        "user_id",
        *[F.when(F.col(f"_d_{c}") > 0, F.col(f"_n_{c}") / F.col(f"_d_{c}")).alias(c) for c in cols],
    )


def segment_engagement(behavior: DataFrame) -> DataFrame:
    """Users and mean engagement per (gender, age band).

    Gender sums and engagement weights come from one aggregation by user,
    then a second, tiny aggregation by segment.
    """
    b = behavior.filter(F.col("user_id").isNotNull())
    aff = g.affinity_expr(F.col("category"), F.col("event_type"))
    w = g.weight_tenths_expr(F.col("event_type"))
    eng = engagement_weight_hundredths(F.col("event_type")).cast("bigint")
    per_user = b.groupBy("user_id").agg(
        F.sum(F.when(aff == "female", w).otherwise(0)).cast("bigint").alias("f10"),
        F.sum(F.when(aff == "male", w).otherwise(0)).cast("bigint").alias("m10"),
        F.sum(F.when(aff == "family", w).otherwise(0)).cast("bigint").alias("y10"),
        F.count(aff).alias("n_total"),
        F.sum(eng).alias("eng"),
    )
    users = per_user.select(
        g.gender_label(F.col("f10"), F.col("m10"), F.col("y10"), F.col("n_total")).alias("gender"),
        age_band(F.col("user_id")).alias("age_group"),
        (F.col("eng") / 100.0).alias("score"),
    )
    return users.groupBy("gender", "age_group").agg(F.count("*").alias("users"), F.avg("score").alias("avg_score"))
