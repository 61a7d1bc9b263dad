"""App log records: app events joined to the latest device of their userkey,
nested into device / gis / network structs, and serialized as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import epoch_millis_from_mixed

LOG_JSON_OPTIONS = {"ignoreNullFields": "false"}


def order_log_records(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Nested log record per app event.

    ``devices`` holds one row per userkey (latest_device_per_userkey).  An
    event whose userkey has no device, or is null, gets 'Unknown' in every
    device field and ip 0.0.0.0.  Only ``search`` logs carry keywords.
    """
    d = devices.select(*[F.col(k).alias(f"_d_{k}") for k in rules.DEVICE_KEYS])
    j = events.join(d, events["userkey"] == d["_d_userkey"], "left")
    known = F.col("_d_userkey").isNotNull()

    def dev(k, default=rules.UNKNOWN_DEVICE_VALUE):
        return F.when(known, F.col(f"_d_{k}")).otherwise(F.lit(default))

    return j.select(
        "log_id",
        F.struct(*[dev(k).alias(k) for k in rules.LOG_DEVICE_FIELDS]).alias("device"),
        F.struct(dev("ip", rules.UNKNOWN_DEVICE_IP).alias("ip")).alias("gis"),
        F.struct(dev("net").alias("net")).alias("network"),
        dev("opa").alias("opa"),
        "log_type",
        epoch_millis_from_mixed(F.col("ts")).alias("ts"),
        "product_id",
        "order_id",
        "user_id",
        F.when(F.col("log_type") == "search", F.col("keywords")).alias("keywords"),
    )


LOG_FIELDS = ["log_id", "device", "gis", "network", "opa", "log_type", "ts", "product_id", "order_id", "user_id", "keywords"]


def log_json_envelope(records: DataFrame) -> DataFrame:
    """(log_id, log): the whole record as JSON text, null fields written as null."""
    return records.select("log_id", F.to_json(F.struct(*LOG_FIELDS), LOG_JSON_OPTIONS).alias("log"))
