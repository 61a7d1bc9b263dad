"""What campaigns earn: purchases credited to the last campaign contact before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.running import running_totals
from tagwise.session import write_shared

CREDITED_DAYS = 7


def campaign_attribution(events: DataFrame, days: int = CREDITED_DAYS) -> DataFrame:
    """Every purchase with the shopper's latest campaign contact of the ``days`` before it, if any.

    ``events`` are clean events.  A contact is an event whose ``extra_info`` names a
    campaign; of several at one moment, that with the greatest ``seq`` counts, and the
    purchase itself can be one.  Each shopper's contacts are numbered in time, so a
    purchase finds its contact by the count of contacts so far.  The count is taken in
    chunks of time, and a busy shopper spreads over many tasks.
    """
    campaign, channel = (F.try_element_at("extra_info", F.lit(k)) for k in ("campaign", "channel"))
    named = F.when(~campaign.isin("", "none"), campaign)
    used = events.select("seq", "user_id", "event_time", "price", (F.col("event_type") == "purchase").alias("bought"), named.alias("campaign"), channel.alias("channel"))
    used = write_shared(used.filter(F.col("bought") | F.col("campaign").isNotNull()), "campaign-events").withColumn("at", F.unix_millis("event_time"))

    contact = F.when(F.col("campaign").isNotNull(), F.struct("seq", "campaign", "channel"))
    moments = used.groupBy("user_id", "at").agg(F.max_by(contact, F.when(F.col("campaign").isNotNull(), F.col("seq"))).alias("contact"))
    moments = moments.withColumn("one", F.col("contact").isNotNull().cast("long"))
    counted = write_shared(running_totals(moments, "user_id", "at", ["one"], ["nth"]), "campaign-contacts")

    contacts = counted.filter("one = 1").select("user_id", "nth", "contact", F.col("at").alias("contact_at"))
    purchases = used.filter("bought").select("seq", "user_id", "event_time", "price", "at")
    credited = purchases.join(counted.select("user_id", "at", "nth"), ["user_id", "at"]).join(contacts, ["user_id", "nth"], "left")
    recent = F.when(F.col("at") - F.col("contact_at") <= days * 86_400_000, F.col("contact"))
    return credited.withColumn("contact", recent).select(
        "seq", "user_id", "event_time", "price", F.col("contact.seq").alias("contact_seq"), "contact.campaign", "contact.channel"
    )


def campaign_earnings(attributed: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per campaign; the row without a campaign holds uncredited purchases.

    Revenue leaves out missing prices and those that are not positive.
    """
    return attributed.groupBy("campaign").agg(
        F.count("*").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("price") > 0, F.col("price")).try_cast("decimal(18,2)")), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
