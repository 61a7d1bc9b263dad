"""Who the shoppers are: ages from birthdays, and what sets the buyers of a category apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import literal_map

AUDIENCE_TAGS = ["age_group", "gender", "bmi_category", "constellation"]


def real_date(text: Column) -> Column:
    """The date that ``yyyy-MM-dd`` text names; null for other text and for days that never were."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000"), text.try_cast("date"))


def birthday_age_groups(profiles: DataFrame, today: str = "2026-12-31", trust: dict[str, float] | None = None) -> DataFrame:
    """Each shopper's most trusted birthday, the age on ``today`` and its band.

    Readings count by the trust in their source; those of unlisted sources, and birthdays
    that are no date or lie after ``today``, do not count.  On equal trust the date read
    last wins.  ``confidence`` is its part of all counted trust.  Trust is summed in
    whole hundredths, and readings shrink to one row per date before users are compared.
    """
    hundredths = {source: round(100 * t) for source, t in (trust or rules.SOURCE_TRUST).items()}
    now = F.lit(today).cast("date")
    read = profiles.select(
        "user_id", "seq", real_date(F.col("birthday")).alias("birthday"), F.try_element_at(literal_map(hundredths, "bigint"), F.col("data_source")).alias("trust")
    ).filter(F.col("user_id").isNotNull() & F.col("trust").isNotNull() & (F.col("birthday") <= now))
    dates = read.groupBy("user_id", "birthday").agg(F.sum("trust").alias("trust"), F.max("seq").alias("seq"))
    best = dates.groupBy("user_id").agg(F.max(F.struct("trust", "seq", "birthday")).alias("best"), F.sum("trust").alias("total"))

    born = F.col("best.birthday")
    due = F.month(born) * 100 + F.dayofmonth(born) > F.month(now) * 100 + F.dayofmonth(now)  # this year's birthday is still to come
    age = F.year(now) - F.year(born) - due.cast("int")
    band = F.lit(None).cast("string")
    for start, name in zip(rules.AGE_BAND_STARTS, rules.AGE_BANDS, strict=True):
        band = F.when(F.col("age") >= start, name).otherwise(band)
    found = best.select("user_id", born.alias("birthday"), age.alias("age"), (F.col("best.trust") / F.col("total")).alias("confidence"))
    return found.select("user_id", "birthday", "age", band.alias("age_group"), "confidence")


def audience_tag_index(behavior: DataFrame, snapshot: DataFrame, tags: list[str] = AUDIENCE_TAGS) -> DataFrame:
    """Per category and tag value, how much more common the value is among buyers than among all users.

    ``snapshot`` holds one row per user and is read twice, so pass a stored table.  Shares
    leave out users without the tag; an ``affinity_index`` of 100 is average.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("value")) for t in tags])).alias("t")
    buyers = behavior.filter((F.col("event_type") == "purchase") & F.col("category").isNotNull() & F.col("user_id").isNotNull())

    def shares(users: DataFrame, keys: list[str], share: str) -> DataFrame:
        counts = users.select(*keys, pairs).filter("t.value IS NOT NULL").groupBy(*keys, "t.tag", "t.value").agg(F.count("*").alias("users"))
        return counts.withColumn(share, F.col("users") / F.sum("users").over(Window.partitionBy(*keys, "tag")))

    audience = shares(buyers.select("category", "user_id").distinct().join(snapshot, "user_id"), ["category"], "audience_share")
    everyone = shares(snapshot, [], "base_share").drop("users")
    index = (100 * F.col("audience_share") / F.col("base_share")).alias("affinity_index")
    return audience.join(everyone, ["tag", "value"]).select("category", "tag", "value", "users", "audience_share", "base_share", index)
