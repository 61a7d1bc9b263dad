"""More shoppers like those of a seed list, by what they do elsewhere in the shop."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.numbering import numbered
from tagwise.session import write_shared


def category_buyers(behavior: DataFrame, category: str) -> DataFrame:
    """The distinct users who bought from a category."""
    bought = (F.col("event_type") == "purchase") & (F.col("category") == category)
    return behavior.filter(bought & F.col("user_id").isNotNull()).select("user_id").distinct()


def every_other_buyer(behavior: DataFrame, category: str) -> DataFrame:
    """A seed list of half of a category's buyers: the 1st, 3rd, 5th and so on by user id."""
    return numbered(category_buyers(behavior, category), [F.col("user_id")], "place").filter("place % 2 = 1").select("user_id")


def activity_features(behavior: DataFrame, category: str, most_categories: int = 100) -> DataFrame:
    """Per user, the logarithms of their numbers of events, in all and in each category, without ``category``.

    The ``most_categories`` busiest categories count by themselves, the others only in all.
    """
    name = F.trim("category")
    events = behavior.filter(F.col("user_id").isNotNull()).select("user_id", F.when(name != category, name).alias("name"), (name == category).alias("own"))
    busiest = events.filter("name IS NOT NULL").groupBy("name").count().orderBy(F.desc("count"), "name").limit(most_categories)
    names = [r["name"] for r in busiest.collect()]
    counts = [F.count_if(~F.coalesce("own", F.lit(False))), *[F.count_if(F.col("name") == n) for n in names]]
    return events.groupBy("user_id").agg(array_to_vector(F.array(*[F.log1p(c) for c in counts])).alias("features"))


def lookalike_audience(behavior: DataFrame, seed: DataFrame, category: str) -> DataFrame:
    """Everyone who is not on the seed list, ranked by how likely their activity makes them a member.

    ``category`` is what the seed has in common; events in it are not looked at.  With an
    empty seed list all scores are zero.
    """
    marked = seed.select("user_id", F.lit(1.0).alias("label"))
    users = write_shared(activity_features(behavior, category).join(marked, "user_id", "left").fillna(0.0, ["label"]), "lookalike-features")
    if users.filter("label = 1").isEmpty():
        scored = users.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(users)
        scored = model.transform(users).withColumn("score", vector_to_array("probability")[1])
    others = scored.filter("label = 0").select("user_id", "score")
    return numbered(others, [F.desc("score"), F.col("user_id")], "rank")


def lookalike_hits(ranked: DataFrame, behavior: DataFrame, category: str) -> DataFrame:
    """How many buyers outside the seed list stand in the top tenth, by the model and by mere activity.

    One row: ``users`` ranked, ``hidden_buyers`` among them, ``found_by_model`` and
    ``found_by_activity`` (most events of other categories, then smaller user id).
    """
    active = behavior.filter(F.col("category") != category).groupBy("user_id").agg(F.count("*").alias("events"))
    users = ranked.select("user_id", "rank").join(active, "user_id", "left").fillna(0, ["events"])
    users = users.join(category_buyers(behavior, category).withColumn("buyer", F.lit(True)), "user_id", "left")
    placed = numbered(users, [F.desc("events"), F.col("user_id")], "activity_rank")
    tenth, buyer = F.ceil(F.lit(ranked.count()) / 10), F.col("buyer").isNotNull()
    return placed.agg(
        F.count("*").alias("users"),
        F.count_if(buyer).alias("hidden_buyers"),
        F.count_if(buyer & (F.col("rank") <= tenth)).alias("found_by_model"),
        F.count_if(buyer & (F.col("activity_rank") <= tenth)).alias("found_by_activity"),
    )
