"""One trusted table of behavior events: retries removed, spellings and times unified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules

_YEAR_10000_MS = 253402300800000
CLEAN_COLUMNS = ["seq", "user_id", "event_type", "category", "brand", "price", "search_keywords", "event_time", "device", "extra_info"]


def without_retries(events: DataFrame) -> DataFrame:
    """One row per distinct event, with the smallest ``seq`` and the number of ``copies``.

    Rows are equal if all columns but ``seq`` are; null equals null, and maps are equal
    with the same entries in any order.  Copies shrink before the shuffle.
    """
    plain = events.withColumn("extra_info", F.array_sort(F.map_entries("extra_info")))
    others = [c for c in events.columns if c != "seq"]
    found = plain.groupBy(*others).agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
    return found.withColumn("extra_info", F.map_from_entries("extra_info")).select(*events.columns, "copies")


def judged_events(events: DataFrame) -> DataFrame:
    """Distinct events with ``event_time`` and the ``reason`` why one cannot be used, null for clean ones.

    An event needs a user and a time: digits only, epoch seconds or milliseconds, before
    the year 10000.  Types and categories lose spaces around them, types are lower-cased
    (A-Z), and what is empty then is null.  Unknown types and odd prices stay.
    """
    # leading zeros do not make a number larger
    digits = F.when(F.col("event_ts").rlike(r"^[0-9]+\z"), F.regexp_replace("event_ts", "^0+(?=[0-9])", ""))
    number = F.when(F.length(digits) <= 15, digits).cast("bigint")
    millis = F.when(number < int(rules.EPOCH_SECONDS_BELOW), number * 1000).otherwise(number)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    timed = without_retries(events).withColumn("event_time", F.timestamp_millis(F.when(millis < _YEAR_10000_MS, millis)))
    reason = F.when(F.coalesce(F.col("user_id"), F.lit("")) == "", "no user").when(F.col("event_time").isNull(), "unusable time")
    return timed.withColumns(
        {
            "event_type": F.nullif(F.translate(F.trim("event_type"), upper, lower), F.lit("")),
            "category": F.nullif(F.trim("category"), F.lit("")),
            "reason": reason,
        }
    )


def clean_behavior_events(events: DataFrame) -> DataFrame:
    """The usable events of :func:`judged_events`."""
    return judged_events(events).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def unusable_behavior_events(events: DataFrame) -> DataFrame:
    """The events set aside, as they arrived in ``event_ts``, with the reason."""
    return judged_events(events).filter(F.col("reason").isNotNull()).select("seq", "user_id", "event_type", "category", "event_ts", "reason")


def event_cleaning_counts(events: DataFrame) -> DataFrame:
    """One row: ``clean`` events, removed ``retries`` and ``unusable`` events, which add up to all ``rows``."""
    return judged_events(events).agg(
        F.count_if(F.col("reason").isNull()).alias("clean"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("retries"),
        F.count_if(F.col("reason").isNotNull()).alias("unusable"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
    )
