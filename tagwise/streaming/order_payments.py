"""Which streamed orders have been paid, whichever of order and payment comes first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.orders import order_event_time
from tagwise.streaming.common import latest_per_key, read_batch_folders, write_batch_folder

COLUMNS = ["order_id", "lines", "order_time", "payments", "paid_time"]


def order_payment_stream(lines: DataFrame, events: DataFrame) -> DataFrame:
    """The state of every order that a batch changes (update mode).

    Both streams feed one aggregation per order, so either may be days ahead and
    nothing expires.  Orders that have not arrived yet are held back, with their
    payments counted.  A repeated order line counts once.
    """
    ordered = order_event_time(lines, "created_ts").select("order_id", "line_no", F.col("event_time").alias("ordered"))
    paid = order_event_time(events.filter((F.col("log_type") == "payment") & F.col("order_id").isNotNull())).select("order_id", F.col("event_time").alias("paid"))
    orders = ordered.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.size(F.collect_set("line_no")).cast("bigint").alias("lines"),
        F.min("ordered").alias("order_time"),
        F.count("paid").alias("payments"),
        F.min("paid").alias("paid_time"),
    )
    return orders.filter(F.col("order_time").isNotNull())


def start_order_payment_job(lines: DataFrame, events: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Write each batch's changed orders to ``out_root/batch_id=<id>``; resumes from ``checkpoint``."""
    writer = order_payment_stream(lines, events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda rows, batch_id: write_batch_folder(rows, out_root, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest state of every order."""
    return latest_per_key(read_batch_folders(spark, out_root), "order_id").select(*COLUMNS)
