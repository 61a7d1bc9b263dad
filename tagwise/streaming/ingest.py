"""Streaming ingest and enrichment jobs.

Each reads a stream, applies the batch operators, and writes with a
checkpoint so a restart resumes without loss or repeats: file sinks are
exactly-once through the checkpoint's commit log, and ``foreachBatch``
sinks replace their own per-batch folder on retry.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.operators import logs, orders
from tagwise.sources.devices import parse_device_lines
from tagwise.sources.behavior import with_event_time
from tagwise.streaming.common import write_batch_folder
from tagwise.streaming.tagging import decoded_behavior_stream
from tagwise.functions import rules


def _trigger(t):
    return t or {"availableNow": True}


def start_behavior_ingest(messages: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None):
    """Decoded behavior rows (parse errors kept) appended to a Parquet table."""
    decoded = with_event_time(decoded_behavior_stream(messages))
    cols = ["kafka_partition", "kafka_offset", "user_id", "event_type", "category", "brand", "price", "event_ts",
            "event_time", "kafka_ts"]
    return decoded.select(*cols).writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(
        **_trigger(trigger)
    ).start(out_path)


ORDER_DETAIL_COLUMNS = ["order_id", "line_no", "user_id", "user_name", "phone_number", "product_id", "color", "size",
                        "sale_num", "sale_amount", "total_amount", "event_time"]


def committed_keys(spark: SparkSession, root: str, batch_id: int, keys: list[str], days: list | None = None) -> DataFrame | None:
    """Keys already written by batches before ``batch_id`` under ``root``, or
    None when nothing has been written yet.  With ``days``, only those
    ``event_day`` partitions are read."""
    try:
        table = spark.read.parquet(root)
    except AnalysisException:
        return None
    done = table.filter(F.col("batch_id") < F.lit(int(batch_id)))
    if days is not None:
        done = done.filter(F.col("event_day").isin(*days))
    return done.select(*keys)


def start_order_enrich(lines: DataFrame, users: DataFrame, products: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Stream order lines, enrich against static users and products, append each line once.

    A line may arrive again in a later batch or long after its creation
    time, so repeats are not dropped in bounded streaming state (that would
    discard late lines with the watermark).  Instead each micro-batch keeps
    one row per (order_id, line_no) and anti-joins the keys already in the
    detail table.  The table is partitioned by the line's event day, and a
    repeat has the same day, so only the partitions of the days present in
    the batch (a handful, listed on the driver) are read, and only their two
    key columns.  The batch is then written to its own folder, replaced on
    retry, so a restart neither loses nor repeats a line.
    """
    keys = ["order_id", "line_no"]

    def each(batch: DataFrame, batch_id: int):
        fresh = batch.dropDuplicates(keys)
        detail = orders.order_detail_enrich(fresh, users, products, dedupe=False).select(*ORDER_DETAIL_COLUMNS)
        cached = detail.withColumn("event_day", F.to_date("event_time")).persist()
        try:
            # distinct event days of one micro-batch: a few values
            days = [r[0] for r in cached.select("event_day").distinct().collect()]
            seen = committed_keys(batch.sparkSession, out_path, batch_id, keys + ["event_day"], days)
            new = cached if seen is None else cached.join(seen, keys + ["event_day"], "left_anti")
            new.write.mode("overwrite").partitionBy("event_day").parquet(f"{out_path}/batch_id={int(batch_id)}")
        finally:
            cached.unpersist()

    return lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        **_trigger(trigger)
    ).start()


def device_line_numbers(batch: DataFrame) -> DataFrame:
    """Line numbers within each object for a batch of whole files read as text."""
    raw = batch.select(
        "line", "object_path", "_block", F.monotonically_increasing_id().alias("_pos")
    )
    blocks = raw.groupBy("object_path", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("object_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("object_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return raw.join(blocks, ["object_path", "_block"]).select(
        "object_path", (F.col("_pos") - F.col("_first") + F.col("_off") + 1).cast("int").alias("line_no"), "line"
    )


def start_device_ingest(spark: SparkSession, prefix: str, table_root: str, quarantine_root: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Watch ``prefix`` (nested folders included) for new JSON-line objects.

    Each object is processed once, also across restarts.  Accepted lines
    are appended to the device table, rejected lines go to the quarantine
    with object path, line number and reason.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(prefix).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("object_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def each(batch: DataFrame, batch_id: int):
        parsed = parse_device_lines(device_line_numbers(batch)).persist()
        try:
            ok = F.col("reject_reason").isNull()
            write_batch_folder(parsed.filter(ok).select("object_path", "line_no", *rules.DEVICE_KEYS), table_root, batch_id)
            write_batch_folder(parsed.filter(~ok).select("object_path", "line_no", "line", "reject_reason"), quarantine_root, batch_id)
        finally:
            parsed.unpersist()

    return raw.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start()


def log_json_stream(events: DataFrame, devices: DataFrame) -> DataFrame:
    """(log_id, log) for streamed app events, devices joined as a static table."""
    return logs.log_json_envelope(logs.order_log_records(events, devices))
