"""Stateless per-record taggers: age band, body metrics, zodiac sign.

Each is a projection with no shuffle, so the same function serves batch
tables and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import age_band, bmi_class, raw_bmi, round_half_up, zodiac_sign


def age_group_tag(behavior: DataFrame, bands=rules.AGE_BANDS, confidence: float = rules.AGE_CONFIDENCE) -> DataFrame:
    """seq, user_id, age_group, age_confidence for events with a user.

    The band is a placeholder from a hash of the id, not a prediction.
    """
    return behavior.filter(F.col("user_id").isNotNull()).select(
        "seq",
        "user_id",
        age_band(F.col("user_id"), bands).alias("age_group"),
        F.lit(confidence).cast("double").alias("age_confidence"),
    )


def body_metrics_tag(profile: DataFrame) -> DataFrame:
    """seq, user_id, height, weight, bmi (1 place) and bmi_category.

    The class uses the unrounded BMI, so a shown 24.0 can still be normal.
    """
    raw = raw_bmi(F.col("height"), F.col("weight"))
    return profile.filter(F.col("user_id").isNotNull()).select(
        "seq",
        "user_id",
        F.col("height").cast("double").alias("height"),
        F.col("weight").cast("double").alias("weight"),
        round_half_up(raw, 1).alias("bmi"),
        bmi_class(raw).alias("bmi_category"),
    )


def constellation_tag(profile: DataFrame) -> DataFrame:
    """seq, user_id, birthday (unchanged) and constellation from the birthday."""
    return profile.filter(F.col("user_id").isNotNull()).select(
        "seq",
        "user_id",
        "birthday",
        zodiac_sign(F.col("birthday")).alias("constellation"),
    )
