"""Streaming tag jobs.

The taggers are the batch column expressions.  Only the gender tag needs
state: eight integers per user, kept as totals of all earlier batches with no
expiry, so late rows (even days late) are counted and never dropped.  Within a
batch the running sums are cut into chunks, so a busy user is spread over many
tasks.  Sinks run in ``foreachBatch`` with per-batch folders, so a retried
batch replaces its own output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagwise.functions import rules
from tagwise.functions.columns import epoch_millis_text_to_timestamp
from tagwise.operators import envelopes as env
from tagwise.operators import gender as g
from tagwise.operators.running import running_totals
from tagwise.sinks.kv import place_text, write_hash_rows
from tagwise.sources.behavior import decode_payload
from tagwise.streaming.common import running_max, write_batch_folder
from tagwise.streaming.offsets import first_deliveries
from tagwise.streaming.totals import BatchTotals

WATERMARK_DELAY = "5 seconds"
STATE_COLUMNS = ["f10", "m10", "y10", "n_female", "n_male", "n_family", "n_other", "n_total"]
LABEL_SUMS = ["f10", "m10", "y10", "n_total"]


# --- event time ---------------------------------------------------------------

def stream_event_time(stream: DataFrame, ts_text: str = "event_ts", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Add ``event_time`` from epoch-millisecond text and a watermark.

    No operator downstream drops rows behind the watermark, so late events
    still reach every tagger.
    """
    return stream.withColumn("event_time", epoch_millis_text_to_timestamp(F.col(ts_text))).withWatermark("event_time", delay)


def _previous_max(spark: SparkSession, progress_root: str, batch_id: int):
    try:
        row = spark.read.parquet(f"{progress_root}/batch_id={batch_id - 1}").first()
    except AnalysisException:  # the first batch
        return None
    return row["max_event_time"]


def start_event_time_job(stream: DataFrame, out_root: str, checkpoint: str, delay_seconds: int = 5,
                         trigger: dict | None = None):
    """Write seq, user_id, event_time, is_late for every streamed event.

    ``is_late`` compares an event with the greatest event time of all events
    before it in ``seq`` order (earlier batches and earlier rows of the same
    batch).  Each batch leaves the running maximum for the next one as a row
    under ``out_root/_progress``.
    """
    timed = stream_event_time(stream, delay=f"{delay_seconds} seconds").select("seq", "user_id", "event_time")
    progress_root = f"{out_root}/_progress"

    def each(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        carry = _previous_max(spark, progress_root, batch_id)
        prior = running_max(batch, "seq", "event_time", "_prior", exclusive=True)
        if carry is not None:
            prior = prior.withColumn("_prior", F.greatest(F.col("_prior"), F.lit(carry)))
        late = F.coalesce(F.col("event_time") < F.col("_prior") - F.expr(f"INTERVAL {delay_seconds} SECONDS"), F.lit(False))
        out = prior.select("seq", "user_id", "event_time", late.alias("is_late"))
        write_batch_folder(out, out_root, batch_id)
        batch_max = batch.agg(F.max("event_time").alias("m")).first()["m"]
        best = max([v for v in (carry, batch_max) if v is not None], default=None)
        spark.createDataFrame([(best,)], "max_event_time timestamp").write.mode("overwrite").parquet(
            f"{progress_root}/batch_id={int(batch_id)}"
        )

    return timed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


# --- stateless and stateful tags ------------------------------------------------

def stateless_tag_stream(behavior: DataFrame, profile: DataFrame) -> DataFrame:
    """Age envelopes per event and body and zodiac envelopes per reading."""
    return env.tag_union(env.age_envelopes(behavior), env.body_envelopes(profile), env.zodiac_envelopes(profile))


def gender_totals(root: str) -> BatchTotals:
    """The gender statistics of every user over all earlier batches."""
    return BatchTotals(root, "user_id string", ", ".join(f"{c} long" for c in STATE_COLUMNS))


def running_gender(batch: DataFrame, batch_id: int, totals: BatchTotals, order: str = "seq", ties: tuple[str, ...] = ()) -> DataFrame:
    """The batch's events of known users with the gender tag that each user has after them.

    Adds gender, female, male and family to the columns of ``batch``.  Events of a
    user follow those of earlier batches, and each other by ``order`` (an integer)
    and ``ties``.  The batch is read more than once, so persist it first.
    """
    events = batch.filter(F.col("user_id").isNotNull())
    parts = events.select("*", *g.score_parts())
    totals.add(parts, batch_id)
    earlier = totals.parts_before(batch.sparkSession, batch_id)
    run = running_totals(parts.select(*events.columns, *LABEL_SUMS), "user_id", order, LABEL_SUMS, ties=ties, earlier=earlier)
    return run.select(*events.columns, *g.label_columns(*[f"run_{c}" for c in LABEL_SUMS]))


def start_gender_tag_job(behavior: DataFrame, out_root: str, totals_root: str, checkpoint: str, trigger: dict | None = None):
    """Write each event's running gender tag to ``out_root/batch_id=<id>``."""
    totals = gender_totals(totals_root)

    def each(batch: DataFrame, batch_id: int):
        events = batch.select("seq", "user_id", "category", "event_type").persist()
        try:
            write_batch_folder(running_gender(events, batch_id, totals).drop("category", "event_type"), out_root, batch_id)
        finally:
            events.unpersist()

    return _start(behavior, each, checkpoint, trigger)


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def gender_latest_stream(behavior: DataFrame) -> DataFrame:
    """Current gender tag per user, as a streaming aggregation (update mode)."""
    b = behavior.filter(F.col("user_id").isNotNull())
    staged = b.select("user_id", *g.score_parts())
    sums = staged.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("f10", "m10", "y10", "n_total")])
    return sums.select("user_id", *g.label_columns())


def start_gender_latest_job(behavior: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Write each batch's changed users to ``out_root/batch_id=<id>``."""
    return (
        gender_latest_stream(behavior)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch_folder(df, out_root, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# --- monitoring ---------------------------------------------------------------

def monitor_counts(batch: DataFrame, kind: str) -> DataFrame:
    """Per-batch counts: event types of behavior rows, or tag names of envelopes."""
    names = batch.select(F.col("event_type").alias("name")) if kind == "event_type" else batch.select(F.explode(F.map_keys("tags")).alias("name"))
    return names.groupBy(F.lit(kind).alias("kind"), "name").agg(F.count("*").alias("events"))


def monitor_totals(root: str) -> BatchTotals:
    """Running counts of everything that a monitored stream has passed on."""
    return BatchTotals(root, "kind string, name string", "events long")


def monitored(kind: str, totals: BatchTotals, sink: Callable[[DataFrame, int], None], print_rows: int = 50) -> Callable[[DataFrame, int], None]:
    """A sink that counts the rows of each batch, prints the running counts and hands the same rows on to ``sink``."""

    def each(batch: DataFrame, batch_id: int):
        rows = batch.persist()
        try:
            sink(rows, batch_id)
            totals.add(monitor_counts(rows, kind), batch_id)
            totals.upto(batch.sparkSession, batch_id).orderBy("kind", "name").show(print_rows, truncate=False)
        finally:
            rows.unpersist()

    return each


def start_monitor_job(stream: DataFrame, kind: str, counts_root: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
                      trigger: dict | None = None):
    """Pass a stream of behavior rows or envelopes on to ``sink`` unchanged, counting it on the way."""
    return _start(stream, monitored(kind, monitor_totals(counts_root), sink), checkpoint, trigger)


# --- the whole tag job ----------------------------------------------------------

JOB_COLUMNS = ["tagger", "kafka_partition", "position", "user_id", "tags", "version"]


def decoded_behavior_stream(messages: DataFrame) -> DataFrame:
    """Decode a behavior message stream once per (partition, offset), however late a record comes."""
    m = first_deliveries(messages.select("kafka_partition", "kafka_offset", "msg_value", "kafka_ts"))
    return m.select("kafka_partition", "kafka_offset", "kafka_ts", *decode_payload(F.col("msg_value")))


def tag_inputs(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decoded messages and profile readings of known users as one stream.

    ``kafka_partition`` is null for readings.  ``order`` is the broker time in
    microseconds, or the reading's seq.  Both sides carry an event-time watermark;
    nothing behind it looks at event time, so late rows pass.
    """
    events = decoded_behavior_stream(messages).withColumn("event_time", epoch_millis_text_to_timestamp(F.col("event_ts")))
    events = events.withWatermark("event_time", WATERMARK_DELAY).filter(F.col("user_id").isNotNull())
    readings = profiles.withColumn("event_time", F.timestamp_millis(F.col("update_time")))
    readings = readings.withWatermark("event_time", WATERMARK_DELAY).filter(F.col("user_id").isNotNull())
    return events.select(
        "kafka_partition", F.col("kafka_offset").alias("position"), F.unix_micros("kafka_ts").alias("order"), "user_id", "category", "event_type", "event_time"
    ).unionByName(
        readings.select(F.col("seq").alias("position"), F.col("seq").alias("order"), "user_id", "height", "weight", "birthday", "event_time"),
        allowMissingColumns=True,
    )


def tag_batch(inputs: DataFrame, batch_id: int, totals: BatchTotals) -> DataFrame:
    """Envelopes of all four taggers for a persisted batch of :func:`tag_inputs`, with ``order``."""
    place = F.struct("kafka_partition", "position", "order").alias("place")
    events = running_gender(inputs.filter(F.col("kafka_partition").isNotNull()), batch_id, totals, "order", ("kafka_partition", "position"))
    gender = env.gender_tags(F.col("gender"), F.col("female"), F.col("male"), F.col("family"))
    readings = inputs.filter(F.col("kafka_partition").isNull())
    body = env.body_tags(F.col("height"), F.col("weight"))
    envelopes = env.tag_union(
        env.fan_out_envelopes(events.withColumn("place", place), {"age": env.age_tags(F.col("user_id")), "gender": gender}, position="place"),
        env.fan_out_envelopes(readings.withColumn("place", place), {"body": body, "zodiac": env.zodiac_tags(F.col("birthday"))}, position="place"),
    )
    return envelopes.select("tagger", "seq.kafka_partition", "seq.position", "user_id", "tags", "version", "seq.order")


def fanout_batch(batch: DataFrame, batch_id: int, files_root: str, client_factory=None, console_rows: int = 20) -> None:
    """Deliver one persisted batch of envelopes to every sink.

    It is written to the envelope folder (replacing this batch's folder on
    retry), printed, and upserted into the key-value view.
    """
    emitted = int(time.time() * 1000)
    write_batch_folder(batch.select(*JOB_COLUMNS, F.lit(emitted).alias("emitted_ms")), files_root, batch_id)
    batch.select(*JOB_COLUMNS).show(console_rows, truncate=False)
    if client_factory is not None:
        # positions of different partitions do not compare, so broker time comes first
        ordered = batch.withColumn("seq", place_text(F.col("order"), F.col("kafka_partition"), F.col("position")))
        write_hash_rows(env.envelope_kv_rows(ordered).withColumnRenamed("seq", "place"), client_factory)


def start_tag_job(messages: DataFrame, profiles: DataFrame, files_root: str, state_root: str, checkpoint: str, client_factory=None,
                  trigger: dict | None = None):
    """Run the tag job: both streams, four taggers, fan-out sinks, monitoring, resumable.

    ``state_root`` keeps the users' gender statistics and the monitor's counts; it
    belongs to ``checkpoint``.
    """
    totals = gender_totals(f"{state_root}/gender")
    deliver = monitored("tag", monitor_totals(f"{state_root}/monitor"), lambda rows, batch_id: fanout_batch(rows, batch_id, files_root, client_factory))

    def each(batch: DataFrame, batch_id: int):
        inputs = batch.persist()
        try:
            deliver(tag_batch(inputs, batch_id, totals), batch_id)
        finally:
            inputs.unpersist()

    return _start(tag_inputs(messages, profiles), each, checkpoint, trigger)
