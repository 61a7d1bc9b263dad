"""Gender inference from shopping behavior.

Each event is classed by its category (female, male, family or other) and
weighted by its event type.  Scores are kept in integer tenths, so every
threshold comparison and every rounded share is exact and independent of
the order in which Spark adds rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.operators.running import running_totals


@dataclass(frozen=True)
class GenderRules:
    """Category lists and event weights (in tenths) of the gender tagger."""

    female: tuple = rules.FEMALE_CATEGORIES
    male: tuple = rules.MALE_CATEGORIES
    family: tuple = rules.FAMILY_CATEGORIES
    weight_tenths: dict = field(default_factory=lambda: dict(rules.GENDER_EVENT_WEIGHT_TENTHS))
    default_tenths: int = rules.GENDER_DEFAULT_WEIGHT_TENTHS


DEFAULT_RULES = GenderRules()


def affinity_expr(category: Column, event_type: Column, r: GenderRules = DEFAULT_RULES) -> Column:
    """female / male / family / other; null when category or event type is null."""
    return (
        F.when(category.isNull() | event_type.isNull(), F.lit(None).cast("string"))
        .when(category.isin(*r.female), "female")
        .when(category.isin(*r.male), "male")
        .when(category.isin(*r.family), "family")
        .otherwise("other")
    )


def weight_tenths_expr(event_type: Column, r: GenderRules = DEFAULT_RULES) -> Column:
    """Case-sensitive event weight in tenths; null for a null event type."""
    expr = None
    for name, w in r.weight_tenths.items():
        expr = F.when(event_type == name, w) if expr is None else expr.when(event_type == name, w)
    return F.when(event_type.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(r.default_tenths))


def behavior_affinity(behavior: DataFrame, r: GenderRules = DEFAULT_RULES) -> DataFrame:
    """Per event: seq, user_id, affinity and weight (null when not counted)."""
    aff = affinity_expr(F.col("category"), F.col("event_type"), r)
    w = weight_tenths_expr(F.col("event_type"), r)
    return behavior.select(
        "seq",
        "user_id",
        aff.alias("affinity"),
        F.when(aff.isNotNull(), w / 10.0).alias("weight"),
    )


def score_parts(r: GenderRules = DEFAULT_RULES) -> list[Column]:
    """An event's share in its user's statistics: tenths per class and counted flags, as whole numbers."""
    aff = affinity_expr(F.col("category"), F.col("event_type"), r)
    w = weight_tenths_expr(F.col("event_type"), r)

    def tenths(cls):
        return F.when(aff == cls, w).otherwise(0).cast("bigint")

    def flag(cls):
        return F.when(aff == cls, 1).otherwise(0).cast("bigint")

    return [
        tenths("female").alias("f10"),
        tenths("male").alias("m10"),
        tenths("family").alias("y10"),
        flag("female").alias("n_female"),
        flag("male").alias("n_male"),
        flag("family").alias("n_family"),
        flag("other").alias("n_other"),
        F.when(aff.isNotNull(), 1).otherwise(0).cast("bigint").alias("n_total"),
    ]


def gender_stats_tenths(behavior: DataFrame, r: GenderRules = DEFAULT_RULES, extra_aggs=()) -> DataFrame:
    """Per user integer sums: f10, m10, y10 and the five counts.

    One ``groupBy`` with map-side partial aggregation, so a hot user costs
    one partial row per input partition before the shuffle.  ``extra_aggs``
    are further aggregate columns over the same events (users not null),
    computed in the same pass.
    """
    b = behavior.filter(F.col("user_id").isNotNull())
    aff = affinity_expr(F.col("category"), F.col("event_type"), r)
    w = weight_tenths_expr(F.col("event_type"), r)

    def tenths(cls):
        return F.sum(F.when(aff == cls, w).otherwise(0).cast("bigint"))

    return b.groupBy("user_id").agg(
        tenths("female").alias("f10"),
        tenths("male").alias("m10"),
        tenths("family").alias("y10"),
        F.count_if(aff == "female").alias("n_female"),
        F.count_if(aff == "male").alias("n_male"),
        F.count_if(aff == "family").alias("n_family"),
        F.count_if(aff == "other").alias("n_other"),
        F.count_if(aff.isNotNull()).alias("n_total"),
        *extra_aggs,
    )


def gender_stats(behavior: DataFrame, r: GenderRules = DEFAULT_RULES) -> DataFrame:
    """Per user weighted scores (exact multiples of 0.1) and event counts."""
    t = gender_stats_tenths(behavior, r)
    return t.select(
        "user_id",
        (F.col("f10") / 10.0).alias("female_score"),
        (F.col("m10") / 10.0).alias("male_score"),
        (F.col("y10") / 10.0).alias("family_score"),
        F.col("n_female").alias("female_count"),
        F.col("n_male").alias("male_count"),
        F.col("n_family").alias("family_count"),
        F.col("n_other").alias("other_count"),
        F.col("n_total").alias("total_count"),
    )


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers a by positive b."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def is_cold_start(f10: Column, m10: Column, y10: Column, n_total: Column) -> Column:
    return (n_total < 3) | ((f10 + m10 + y10) <= 0)


def gender_label(f10: Column, m10: Column, y10: Column, n_total: Column) -> Column:
    """First matching rule, in integer tenths (T = F + M + Y)."""
    t = f10 + m10 + y10
    return (
        F.when(is_cold_start(f10, m10, y10, n_total), "unknown")
        .when((y10 * 10 >= t * 3) & (F.abs(f10 - m10) * 10 <= t), "family")
        .when((f10 - m10) * 10 > t, "female")
        .when((m10 - f10) * 10 > t, "male")
        .otherwise("unknown")
    )


def share(part: Column, f10: Column, m10: Column, y10: Column, n_total: Column) -> Column:
    """part/T rounded half up to 3 places, exactly; null in cold start."""
    t = f10 + m10 + y10
    safe_t = F.when(t > 0, t).otherwise(F.lit(1))
    exact = int_div(part * 2000 + safe_t, safe_t * 2) / 1000.0
    return F.when(~is_cold_start(f10, m10, y10, n_total), exact)


def label_columns(f10="f10", m10="m10", y10="y10", n_total="n_total") -> list[Column]:
    """gender, female, male, family from integer running or final sums."""
    f, m, y, n = F.col(f10), F.col(m10), F.col(y10), F.col(n_total)
    return [
        gender_label(f, m, y, n).alias("gender"),
        share(f, f, m, y, n).alias("female"),
        share(m, f, m, y, n).alias("male"),
        share(y, f, m, y, n).alias("family"),
    ]


def gender_tag(behavior: DataFrame, r: GenderRules = DEFAULT_RULES, extra_aggs=()) -> DataFrame:
    """Per user label and rounded shares over all their behavior (plus any
    ``extra_aggs`` computed in the same aggregation)."""
    t = gender_stats_tenths(behavior, r, extra_aggs)
    keep = [c for c in t.columns if c not in ("user_id", "f10", "m10", "y10", "n_female", "n_male", "n_family", "n_other", "n_total")]
    return t.select("user_id", *label_columns(), *keep)


def gender_confidence(behavior: DataFrame, r: GenderRules = DEFAULT_RULES) -> DataFrame:
    """Largest minus second-largest unrounded share, rounded half up to 3 places."""
    t = gender_stats_tenths(behavior, r)
    f, m, y, n = F.col("f10"), F.col("m10"), F.col("y10"), F.col("n_total")
    top = F.greatest(f, m, y)
    second = f + m + y - top - F.least(f, m, y)
    total = f + m + y
    safe_t = F.when(total > 0, total).otherwise(F.lit(1))
    margin = int_div((top - second) * 2000 + safe_t, safe_t * 2) / 1000.0
    return t.select("user_id", F.when(~is_cold_start(f, m, y, n), margin).alias("confidence"))


def gender_tag_history(
    behavior: DataFrame,
    r: GenderRules = DEFAULT_RULES,
    chunk_width: int | None = None,
) -> DataFrame:
    """Label and shares each user has after every event, in ``seq`` order.

    Rows that do not count still get a row repeating the state before them.
    The running sums are computed per (user, chunk of ``order``), so a hot
    user is spread over many tasks.
    """
    parts = behavior.filter(F.col("user_id").isNotNull()).select("seq", "user_id", *score_parts(r))
    run = running_totals(
        parts.select("seq", "user_id", "f10", "m10", "y10", "n_total"),
        key="user_id",
        order="seq",
        value_cols=["f10", "m10", "y10", "n_total"],
        out_cols=["rf10", "rm10", "ry10", "rn_total"],
        chunk_width=chunk_width,
    )
    return run.select("seq", "user_id", *label_columns("rf10", "rm10", "ry10", "rn_total"))


def gender_label_counts(tags: DataFrame) -> DataFrame:
    """Users per (gender, cold_start) over gender_tag rows."""
    return tags.groupBy("gender", F.col("female").isNull().alias("cold_start")).agg(F.count("*").alias("users"))
