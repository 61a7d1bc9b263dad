"""Streamed order enrichment writes each order line once, across batches and
restarts, and keeps lines that arrive days after their creation time.

The orders, products and buyers below are made up for the test."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tagwise.session import new_work_dir
from tagwise.streaming import ingest

LINES = "order_id string, line_no int, user_id string, product_id string, color string, size string, sale_num int, created_ts double"
DAY = 86_400_000.0
T0 = 1_790_000_000_000.0  # epoch milliseconds


def _run(spark, src, users, products, out, ck):
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", "1").parquet(f"{src}/f*")
    q = ingest.start_order_enrich(stream, users, products, out, ck)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_order_enrich_once_across_batches_and_restarts(spark):
    products = spark.createDataFrame(
        [(1, "link", Decimal("9.90"), "d", "P1", "i", "m", True, ["red"], ["M"], None, [], None)],
        "id bigint, product_link string, sale_amount decimal(18,2), product_desc string, product_id string, "
        "item_id string, material string, is_online_sales boolean, color_list array<string>, size_list array<string>, "
        "comments string, recommendations_product_id array<string>, ts timestamp",
    )
    users = spark.createDataFrame(
        [(1, "U1", "Ann", "1", "1990-01-01", 0, "addr", datetime(2025, 1, 1))],
        "id bigint, user_id string, uname string, phone_num string, birthday string, gender int, address string, ts timestamp",
    )
    src, out, ck = new_work_dir(spark, "lines"), new_work_dir(spark, "detail"), new_work_dir(spark, "ck")
    batches = [
        # a line and its copy in the same file, plus a second line
        [("o1", 1, "U1", "P1", None, None, 2, T0), ("o1", 1, "U1", "P1", None, None, 2, T0), ("o1", 2, "U9", "P1", "blue", "L", 1, T0)],
        # the first line again in a later batch, and a line created three days earlier
        [("o1", 1, "U1", "P1", None, None, 2, T0), ("o0", 1, "U1", "P1", None, None, 1, T0 - 3 * DAY)],
        # after a restart: the late line again, a line whose product is unknown, and a new line
        [("o0", 1, "U1", "P1", None, None, 1, T0 - 3 * DAY), ("o2", 1, "U1", "P0", None, None, 1, T0), ("o3", 1, "U1", "P1", None, None, 3, T0 + 5.5)],
    ]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{src}/f{i}")
    _run(spark, src, users, products, out, ck)
    spark.createDataFrame(batches[2], LINES).coalesce(1).write.parquet(f"{src}/f2")
    _run(spark, src, users, products, out, ck)

    got = spark.read.parquet(out).select(*ingest.ORDER_DETAIL_COLUMNS)
    rows = {(r.order_id, r.line_no): r for r in got.collect()}
    assert got.count() == len(rows) == 4
    assert set(rows) == {("o1", 1), ("o1", 2), ("o0", 1), ("o3", 1)}
    assert rows[("o1", 1)].user_name == "Ann" and rows[("o1", 1)].color == "red" and rows[("o1", 1)].size == "M"
    assert rows[("o1", 1)].total_amount == Decimal("19.80")
    assert rows[("o1", 2)].color == "blue"
    assert rows[("o1", 2)].user_id != "U9"  # unknown buyers get the default buyer
    assert rows[("o0", 1)].event_time == datetime.fromtimestamp((T0 - 3 * DAY) / 1000, timezone.utc).replace(tzinfo=None)
    assert got.filter(F.col("event_time").isNull()).count() == 0
