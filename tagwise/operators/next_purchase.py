"""Which categories a shopper is likeliest to buy from next.

Shoppers are taken to be of a few types, each with its own taste.  The types are
learned from counts of events per category; a shopper's taste is then a mix of
their own events and of the types that these events fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.columns import epoch_millis_text_to_timestamp

SAMPLE_USERS = 20_000


@dataclass(frozen=True)
class ShopperTypes:
    """``tastes[type]`` are the chances of ``categories``; ``shares`` says how common each type is."""

    categories: list[str]
    tastes: np.ndarray
    shares: np.ndarray

    def expected(self, counts: np.ndarray) -> np.ndarray:
        """Chances of each category for shoppers with these counts of events."""
        return _fit(counts, self.tastes, self.shares)[0] @ self.tastes


def _fit(counts: np.ndarray, tastes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """How well each type fits each row of counts, and the log-likelihood of all rows."""
    logs = counts @ np.log(tastes).T + np.log(shares)
    top = logs.max(axis=1, keepdims=True)
    fits = np.exp(logs - top)
    sums = fits.sum(axis=1, keepdims=True)
    return fits / sums, float((top + np.log(sums)).sum())


def learn_types(counts: np.ndarray, categories: list[str], types: int = 4, starts: int = 4, rounds: int = 60, seed: int = 7) -> ShopperTypes:
    """Expectation maximization from several random starts; the likeliest outcome is kept."""
    rng, best = np.random.default_rng(seed), None
    for _ in range(starts):
        tastes, shares = rng.dirichlet(np.full(len(categories), 5.0), types), np.full(types, 1 / types)
        for _ in range(rounds):
            tastes = np.maximum(tastes, 1e-12)
            fits, likelihood = _fit(counts, tastes, shares)
            tastes = fits.T @ counts + 0.5
            tastes /= tastes.sum(axis=1, keepdims=True)
            shares = np.maximum(fits.mean(axis=0), 1e-12)
        if best is None or likelihood > best[0]:
            best = likelihood, ShopperTypes(categories, tastes, shares)
    return best[1]


def _matrix(rows: list[list[dict]], categories: list[str]) -> np.ndarray:
    place = {c: k for k, c in enumerate(categories)}
    counts = np.zeros((len(rows), len(categories)))
    for k, row in enumerate(rows):
        for c in row:
            counts[k, place[c["category"]]] = c["n"]
    return counts


def timed_events(behavior: DataFrame) -> DataFrame:
    """user_id, category, event_type and event_time of the events that have user, category and time."""
    timed = behavior.select("user_id", "category", "event_type", epoch_millis_text_to_timestamp("event_ts").alias("event_time"))
    return timed.dropna(subset=["user_id", "category", "event_time"])


def next_purchase_categories(behavior: DataFrame, cutoff: str, k: int = 3, own_weight: float = 1 / 30, sample_users: int = SAMPLE_USERS) -> DataFrame:
    """The ``k`` likeliest categories of every shopper with an event before ``cutoff``.

    Types are learned from about ``sample_users`` shoppers, drawn by a hash of their id;
    all shoppers are ranked.  ``own_weight`` is what one event of the shopper's own
    counts against the taste of the types.
    """
    past = timed_events(behavior).filter(F.col("event_time") < F.lit(cutoff).cast("timestamp"))
    counts = past.groupBy("user_id", "category").agg(F.count("*").alias("n"))
    users = counts.groupBy("user_id").agg(F.collect_list(F.struct("category", "n")).alias("counts"))
    share = min(1.0, sample_users / max(users.count(), 1))
    drawn = [r["counts"] for r in users.filter(F.pmod(F.xxhash64("user_id"), F.lit(1_000_000)) < share * 1_000_000).select("counts").toArrow().to_pylist()]
    categories = sorted({c["category"] for row in drawn for c in row})
    types = learn_types(_matrix(drawn, categories), categories) if categories else ShopperTypes([], np.ones((1, 0)), np.ones(1))
    shared = behavior.sparkSession.sparkContext.broadcast(types)

    @F.arrow_udf("array<struct<category string, score double>>")
    def likeliest(rows: pa.Array) -> pa.Array:
        known, found = shared.value, []
        for at in range(0, len(rows), 2000):
            part = rows.slice(at, 2000).to_pylist()
            unseen = sorted({c["category"] for row in part for c in row} - set(known.categories))
            names = known.categories + unseen
            counts = _matrix(part, names)
            scores = counts * own_weight
            scores[:, : len(known.categories)] += known.expected(counts[:, : len(known.categories)])
            scores /= 1 + counts.sum(axis=1, keepdims=True) * own_weight
            # a category that only others of this part have is no candidate
            scores[:, len(known.categories) :][counts[:, len(known.categories) :] == 0] = -1
            for row, best in zip(scores, np.argsort(-scores, axis=1, kind="stable")[:, :k], strict=True):
                found.append([{"category": names[b], "score": float(row[b])} for b in best if row[b] >= 0])
        return pa.array(found, pa.list_(pa.struct([("category", pa.string()), ("score", pa.float64())])))

    ranked = users.select("user_id", F.posexplode(likeliest("counts")).alias("at", "c"))
    return ranked.select("user_id", (F.col("at") + 1).alias("rank"), "c.category", "c.score")


def hit_shares(ranked: DataFrame, behavior: DataFrame, cutoff: str, k: int = 3) -> DataFrame:
    """How many of the categories that shoppers buy from after ``cutoff`` were named, on average.

    One row: ``users`` (with rows in ``ranked`` and a later purchase), ``model_share``, and
    ``popular_share``, what naming everyone the ``k`` most purchased categories gives.
    """
    bought, moment = timed_events(behavior).filter(F.col("event_type") == "purchase"), F.lit(cutoff).cast("timestamp")
    popular = bought.filter(F.col("event_time") < moment).groupBy("category").count().orderBy(F.desc("count"), "category").limit(k)
    later = bought.filter(F.col("event_time") >= moment).select("user_id", "category").distinct()
    later = later.join(ranked.select("user_id").distinct(), "user_id", "left_semi")
    named = ranked.select("user_id", "category", F.lit(1).alias("named"))
    judged = later.join(named, ["user_id", "category"], "left").join(popular.select("category", F.lit(1).alias("popular")), "category", "left")
    shares = judged.fillna(0, ["named", "popular"]).groupBy("user_id").agg(F.avg("named").alias("m"), F.avg("popular").alias("p"))
    return shares.agg(F.count("*").alias("users"), F.avg("m").alias("model_share"), F.avg("p").alias("popular_share"))
