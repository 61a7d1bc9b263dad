"""Tag envelopes, their union, the latest-tag snapshot and key-value rows.

An envelope is one tagger's output for one input record: the tag values as
a string map plus a version.  The snapshot is the state a key-value store
is left in after upserting every envelope, field by field, last write
winning; it is computed directly with per-user aggregations instead of
replaying every envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import age_band, double_text, raw_bmi, round_half_up, bmi_class, zodiac_sign
from tagwise.operators import gender as g

ENVELOPE_COLUMNS = ["tagger", "seq", "user_id", "tags", "version"]


def tag_map(tags: dict[str, Column]) -> Column:
    """A MAP<STRING,STRING> of the non-null tag values."""
    parts = []
    for name, value in tags.items():
        parts += [F.lit(name), value.cast("string")]
    return F.map_filter(F.create_map(*parts), lambda k, v: v.isNotNull())


def tag_envelope(df: DataFrame, tagger: str, tags: dict[str, Column], version: int = rules.TAG_VERSION,
                 position: str = "seq") -> DataFrame:
    """Pack tag columns of ``df`` into envelopes (tagger, seq, user_id, tags, version)."""
    return df.select(
        F.lit(tagger).alias("tagger"),
        F.col(position).alias("seq"),
        "user_id",
        tag_map(tags).alias("tags"),
        F.lit(version).alias("version"),
    )


def gender_scores_json(female: Column, male: Column, family: Column) -> Column:
    """{"female":f,"male":m,"family":y} text, or null when there are no shares."""
    return F.when(female.isNotNull(), F.to_json(F.struct(female.alias("female"), male.alias("male"), family.alias("family"))))


def age_tags(user_id: Column) -> dict[str, Column]:
    """Age tagger values of one event's user."""
    return {
        "age_group": age_band(user_id),
        "age_confidence": double_text(F.lit(rules.AGE_CONFIDENCE).cast("double")),
    }


def gender_tags(gender: Column, female: Column, male: Column, family: Column) -> dict[str, Column]:
    """Gender tagger values from a running gender tag."""
    return {"gender": gender, "gender_scores": gender_scores_json(female, male, family)}


def body_tags(height: Column, weight: Column) -> dict[str, Column]:
    """Body tagger values of one profile reading."""
    raw = raw_bmi(height, weight)
    return {
        "height": double_text(height.cast("double")),
        "weight": double_text(weight.cast("double")),
        "bmi": double_text(round_half_up(raw, 1)),
        "bmi_category": bmi_class(raw),
    }


def zodiac_tags(birthday: Column) -> dict[str, Column]:
    """Zodiac tagger values of one profile reading."""
    return {"constellation": zodiac_sign(birthday), "birthday": birthday}


def age_envelopes(behavior: DataFrame) -> DataFrame:
    t = behavior.filter(F.col("user_id").isNotNull())
    return tag_envelope(t, "age", age_tags(F.col("user_id")))


def gender_envelopes(history: DataFrame) -> DataFrame:
    """Envelopes from gender_tag_history rows."""
    return tag_envelope(history, "gender", gender_tags(F.col("gender"), F.col("female"), F.col("male"), F.col("family")))


def body_envelopes(profile: DataFrame) -> DataFrame:
    t = profile.filter(F.col("user_id").isNotNull())
    return tag_envelope(t, "body", body_tags(F.col("height"), F.col("weight")))


def zodiac_envelopes(profile: DataFrame) -> DataFrame:
    t = profile.filter(F.col("user_id").isNotNull())
    return tag_envelope(t, "zodiac", zodiac_tags(F.col("birthday")))


def fan_out_envelopes(df: DataFrame, taggers: dict[str, dict[str, Column]], version: int = rules.TAG_VERSION,
                      position: str = "seq") -> DataFrame:
    """Several taggers' envelopes for each row of ``df`` from one pass:
    one row per (input row, tagger), by exploding an array of (tagger, tags)."""
    pairs = F.array(*[F.struct(F.lit(name).alias("tagger"), tag_map(tags).alias("tags")) for name, tags in taggers.items()])
    return df.select(F.col(position).alias("seq"), "user_id", F.explode(pairs).alias("_e")).select(
        F.col("_e.tagger").alias("tagger"), "seq", "user_id", F.col("_e.tags").alias("tags"), F.lit(version).alias("version")
    )


def tag_union(*envelopes: DataFrame) -> DataFrame:
    """Bag union of envelope frames; nothing is deduplicated."""
    out = envelopes[0]
    for e in envelopes[1:]:
        out = out.unionByName(e)
    return out


def tag_union_batch(behavior: DataFrame, profile: DataFrame) -> DataFrame:
    """Age and gender envelopes per event, body and zodiac per profile reading.

    Age and gender come from the running gender rows (the same events with a
    user), and body and zodiac from one pass over the readings, so neither
    table is read once per tagger.
    """
    history = g.gender_tag_history(behavior)
    events = fan_out_envelopes(
        history,
        {
            "age": age_tags(F.col("user_id")),
            "gender": gender_tags(F.col("gender"), F.col("female"), F.col("male"), F.col("family")),
        },
    )
    readings = fan_out_envelopes(
        profile.filter(F.col("user_id").isNotNull()),
        {"body": body_tags(F.col("height"), F.col("weight")), "zodiac": zodiac_tags(F.col("birthday"))},
    )
    return events.unionByName(readings).select(*ENVELOPE_COLUMNS)


def _latest(value: Column, when_present: Column | None = None) -> Column:
    """Value of the largest-seq row (optionally among rows where ``when_present``)."""
    order = F.col("seq") if when_present is None else F.when(when_present, F.col("seq"))
    return F.max_by(value, order)


def profile_snapshot(profile: DataFrame) -> DataFrame:
    """Per user latest body and zodiac tags, one partial-aggregated groupBy."""
    p = profile.filter(F.col("user_id").isNotNull())
    raw = raw_bmi(F.col("height"), F.col("weight"))
    agg = p.groupBy("user_id").agg(
        _latest(F.col("height"), F.col("height").isNotNull()).alias("height"),
        _latest(F.col("weight"), F.col("weight").isNotNull()).alias("weight"),
        _latest(raw, raw.isNotNull()).alias("_raw_bmi"),
        _latest(F.col("birthday")).alias("_last_birthday"),
        _latest(F.col("birthday"), F.col("birthday").isNotNull()).alias("birthday"),
    )
    return agg.select(
        "user_id",
        F.col("height").cast("double").alias("height"),
        F.col("weight").cast("double").alias("weight"),
        round_half_up(F.col("_raw_bmi"), 1).alias("bmi"),
        bmi_class(F.col("_raw_bmi")).alias("bmi_category"),
        zodiac_sign(F.col("_last_birthday")).alias("constellation"),
        "birthday",
    )


def behavior_snapshot(behavior: DataFrame, extra_aggs=()) -> DataFrame:
    """Per user age band and final gender tag (the last running gender tag),
    plus any ``extra_aggs`` over the user's events from the same pass."""
    tags = g.gender_tag(behavior, extra_aggs=extra_aggs)
    extra = tags.columns[5:]
    return tags.select(
        "user_id",
        age_band(F.col("user_id")).alias("age_group"),
        F.lit(rules.AGE_CONFIDENCE).cast("double").alias("age_confidence"),
        "gender",
        "female",
        "male",
        "family",
        *extra,
    )


SNAPSHOT_COLUMNS = [
    "user_id", "age_group", "age_confidence", "gender", "female", "male", "family",
    "height", "weight", "bmi", "bmi_category", "constellation", "birthday",
]


def user_tag_snapshot(behavior: DataFrame, profile: DataFrame, extra_aggs=()) -> DataFrame:
    """One wide row per user with the latest value of each tag.

    Both sides are aggregated by user_id, so the full outer join between
    them reuses that partitioning.  ``extra_aggs`` (aggregates over each
    user's events) are computed in the behavior pass and kept as columns.
    """
    b = behavior_snapshot(behavior, extra_aggs)
    p = profile_snapshot(profile)
    extra = b.columns[7:]
    return b.join(p, on="user_id", how="full_outer").select(*SNAPSHOT_COLUMNS, *extra)


def snapshot_kv_rows(snapshot: DataFrame, prefix: str = rules.KV_KEY_PREFIX, version: int = rules.TAG_VERSION) -> DataFrame:
    """(key, field, value) rows of the serving hash per user, from a snapshot."""
    fields = {
        "age_group": F.col("age_group"),
        "age_confidence": double_text(F.col("age_confidence")),
        "gender": F.col("gender"),
        "gender_scores": gender_scores_json(F.col("female"), F.col("male"), F.col("family")),
        "height": double_text(F.col("height")),
        "weight": double_text(F.col("weight")),
        "bmi": double_text(F.col("bmi")),
        "bmi_category": F.col("bmi_category"),
        "constellation": F.col("constellation"),
        "birthday": F.col("birthday"),
        "version": F.lit(str(version)),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("string").alias("value")) for k, v in fields.items()])
    return (
        snapshot.select(F.concat(F.lit(prefix), F.col("user_id")).alias("key"), F.explode(pairs).alias("p"))
        .select("key", "p.field", "p.value")
        .filter(F.col("value").isNotNull())
    )


def envelope_kv_rows(envelopes: DataFrame, prefix: str = rules.KV_KEY_PREFIX) -> DataFrame:
    """(key, field, value, seq) of the last write per field, from raw envelopes.

    Each envelope writes its tags and its version; per (key, field) the
    largest-seq write wins; ``seq`` is a number or a struct that orders them.  The aggregation is partial, so replayed or hot
    keys shrink before the shuffle, and the store receives one write per
    field instead of one per envelope.
    """
    exploded = envelopes.select(
        F.concat(F.lit(prefix), F.col("user_id")).alias("key"),
        "seq",
        F.explode(F.map_concat("tags", F.create_map(F.lit("version"), F.col("version").cast("string")))).alias("field", "value"),
    )
    return exploded.groupBy("key", "field").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def profile_class_counts(snapshot: DataFrame) -> DataFrame:
    """Users per BMI class and per zodiac sign among users with a profile tag."""
    s = snapshot.filter(F.col("constellation").isNotNull())
    kinds = F.array(
        F.struct(F.lit("bmi_category").alias("kind"), F.col("bmi_category").alias("value")),
        F.struct(F.lit("constellation").alias("kind"), F.col("constellation").alias("value")),
    )
    return s.select(F.explode(kinds).alias("k")).groupBy("k.kind", "k.value").agg(F.count("*").alias("users"))
