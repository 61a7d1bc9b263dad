"""Payments that deserve a look: made from a device that the shopper never used before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.orders import order_event_time
from tagwise.operators.running import value_before


def new_device_payments(events: DataFrame) -> DataFrame:
    """Payments of known shoppers whose device appears for the first time, with the device used before.

    Events count at their own time, so late rows change nothing; events at the same
    instant are not earlier than each other.  A shopper's first events are no
    finding.  A busy shopper's history is cut into chunks of time.
    """
    known = order_event_time(events.filter(F.col("user_id").isNotNull() & F.col("userkey").isNotNull()))
    known = known.withColumn("at", F.unix_millis("event_time"))
    moments = known.groupBy("user_id", "at").agg(F.max_by("userkey", "log_id").alias("last_key"))
    earlier = value_before(moments, ["user_id"], "at", "last_key", "previous_userkey").filter(F.col("previous_userkey").isNotNull())
    first_use = known.groupBy("user_id", "userkey").agg(F.min("at").alias("at"))
    payments = known.filter(F.col("log_type") == "payment").select("log_id", "user_id", "order_id", "userkey", "event_time", "at")
    found = payments.join(first_use, ["user_id", "userkey", "at"], "left_semi").join(earlier, ["user_id", "at"])
    return found.select("log_id", "user_id", "order_id", "userkey", "previous_userkey", "event_time")
