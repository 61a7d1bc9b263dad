"""Behavior messages: decoding JSON payloads and subscribing to the feed.

Payloads are read by name with a declared all-string schema, so nothing is
inferred and numbers arrive as their JSON text; the price is then parsed
with ``try_cast``.  Any payload that is not a decodable JSON object, or
whose price is not numeric, becomes a ``parse_error`` row rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import epoch_millis_text_to_timestamp, is_one_json_value, json_number_texts

_CORRUPT = "_corrupt_payload"
PAYLOAD_SCHEMA = ", ".join(f"{k} string" for k in rules.BEHAVIOR_PAYLOAD_KEYS) + f", {_CORRUPT} string"

DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

DECODED_COLUMNS = ["user_id", "event_type", "category", "brand", "price", "event_ts"]


def decode_payload(value: Column) -> list[Column]:
    """user_id, event_type, category, brand, price, event_ts from a payload column."""
    j = F.from_json(value, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    price_text = j.getField("price")
    price = F.when(price_text.rlike(DECIMAL), price_text.try_cast("double"))
    bad = (
        value.isNull()
        | ~value.rlike(r"^\s*\{")
        | ~is_one_json_value(value)
        | j.isNull()
        | j.getField(_CORRUPT).isNotNull()
        | (price_text.isNotNull() & (price_text != "") & price.isNull())
    )
    numbers = json_number_texts(value, ["userId", "timestamp"])

    def whole(name):
        return F.coalesce(F.floor(numbers[name].try_cast("decimal(38,10)")).cast("string"), j.getField(name))

    def field(name):
        return F.when(~bad, j.getField(name))

    return [
        F.when(bad, F.lit(rules.PARSE_ERROR_USER)).otherwise(whole("userId")).alias("user_id"),
        field("eventType").alias("event_type"),
        field("category").alias("category"),
        field("brand").alias("brand"),
        F.when(~bad & (price_text != ""), price).alias("price"),
        F.when(~bad, whole("timestamp")).alias("event_ts"),
    ]


def behavior_json_decode(messages: DataFrame, value_col: str = "msg_value",
                         keep: tuple = ("kafka_partition", "kafka_offset"), dedupe: bool = True) -> DataFrame:
    """Decode each message once per (partition, offset) into behavior columns.

    Redelivered records repeat a partition and offset; ``dedupe`` keeps one.
    """
    m = messages.dropDuplicates(["kafka_partition", "kafka_offset"]) if dedupe else messages
    return m.select(*keep, *decode_payload(F.col(value_col)))


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add event_time from the epoch-millisecond ``event_ts`` text."""
    return decoded.withColumn("event_time", epoch_millis_text_to_timestamp(F.col("event_ts")))


def parse_error_counts(decoded: DataFrame) -> DataFrame:
    """Per partition: records, parse errors and rows without a user."""
    return decoded.groupBy("kafka_partition").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("user_id") == rules.PARSE_ERROR_USER).alias("parse_errors"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user"),
    )


def behavior_stream_source(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                           schema: str | None = None, path: str | None = None) -> DataFrame:
    """A streaming frame of raw behavior records.

    With Kafka, subscribe to the topic from the latest offsets and expose the
    value as ``msg_value`` with ``kafka_partition``, ``kafka_offset`` and
    ``kafka_ts``.  Any other source whose rows carry those columns (for
    example Parquet files of captured records) can stand in.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **(options or {})}
        raw = reader.options(**opts).load()
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("kafka_ts"),
        )
    if schema:
        reader = reader.schema(schema)
    return reader.options(**(options or {})).load(path)
