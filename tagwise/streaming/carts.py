"""What becomes of streamed carts: bought, abandoned or still open.

Carts and purchases are kept as a table of moments by day.  Each batch adds its own
and looks again only at the days whose carts it can change, so late rows count at
their own time and nothing has to expire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import epoch_millis_text_to_timestamp
from tagwise.streaming.common import read_batch_folders, write_batch_folder

HOUR = 3_600_000_000  # in microseconds, as are all moments here
DAY = 24 * HOUR
CART = ["user_id", "category", "at"]
MOMENTS = "user_id string, category string, at bigint, cart boolean, batch_id bigint, day bigint"


def cart_moments(events: DataFrame) -> DataFrame:
    """The distinct moments at which a user put something of a category in the cart or bought it."""
    known = events.filter(F.col("event_type").isin("cart", "purchase")).dropna(subset=["user_id", "category", "event_time"])
    at = F.unix_micros("event_time")
    return known.select("user_id", "category", at.alias("at"), (F.col("event_type") == "cart").alias("cart"), F.floor(at / DAY).alias("day")).distinct()


def _status(purchase: Column, clock: int | None) -> Column:
    expired = F.col("at") + DAY < F.lit(clock).cast("bigint")
    return F.when(purchase.isNotNull(), "bought").when(expired, "abandoned").otherwise("open")


def cart_changes(moments: DataFrame, batch_id: int, clock_before: int | None, clock: int | None) -> DataFrame:
    """The carts that are new in a batch or end differently because of it.

    ``moments`` are those of this batch and of earlier ones; the clocks are the latest event
    time before and after the batch.  The first purchase from a cart on is looked for in the
    cart's hour and then among the first purchases of the next 24 hours, so a busy user is
    spread over hours.
    """
    hour = F.floor(F.col("at") / HOUR)
    seen = moments.groupBy(*CART, "cart").agg(F.min("batch_id").alias("since")).withColumn("hour", hour)
    bought = F.when(~F.col("cart"), F.col("at"))
    purchases = {"purchase": bought, "purchase_before": F.when(F.col("since") < batch_id, bought)}

    rest_of_hour = Window.partitionBy("user_id", "category", "hour").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    carts = seen.select("*", *[F.min(p).over(rest_of_hour).alias(name) for name, p in purchases.items()]).filter("cart")
    hours = seen.groupBy("user_id", "category", "hour").agg(*[F.min(p).alias(name) for name, p in purchases.items()])
    next_day = Window.partitionBy("user_id", "category").orderBy("hour").rangeBetween(1, 24)
    later = hours.select("user_id", "category", "hour", *[F.min(name).over(next_day).alias(f"later_{name}") for name in purchases])

    found = carts.join(later, ["user_id", "category", "hour"])
    for name in purchases:
        in_time = F.when(F.col(f"later_{name}") <= F.col("at") + DAY, F.col(f"later_{name}"))
        found = found.withColumn(name, F.coalesce(name, in_time))
    status, status_before = _status(F.col("purchase"), clock), _status(F.col("purchase_before"), clock_before)
    same = (F.col("since") < batch_id) & F.col("purchase").eqNullSafe(F.col("purchase_before")) & (status == status_before)
    times = F.timestamp_micros("at").alias("cart_time"), F.timestamp_micros("purchase").alias("purchase_time")
    return found.filter(~same).select("user_id", "category", *times, status.alias("status"))


def _settle(events: DataFrame, batch_id: int, out_root: str, state_root: str) -> None:
    spark = events.sparkSession
    timed = events.select("user_id", "category", "event_type", epoch_millis_text_to_timestamp("event_ts").alias("event_time"))
    # a day stands in few files, however many tasks the batch has
    cart_moments(timed).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{state_root}/moments/batch_id={batch_id}")

    # a batch has few distinct days, and one clock
    clock_before = spark.read.schema("clock bigint").parquet(f"{state_root}/clock/batch_id={batch_id - 1}").first()["clock"] if batch_id else None
    latest = timed.agg(F.max(F.unix_micros("event_time"))).first()[0]
    clock = max((c for c in (clock_before, latest) if c is not None), default=None)
    write_batch_folder(spark.range(1).select(F.lit(clock).cast("bigint").alias("clock")), f"{state_root}/clock", batch_id)

    moments = read_batch_folders(spark, f"{state_root}/moments", MOMENTS).filter(F.col("batch_id") <= batch_id)
    new_days = {r["day"] for r in moments.filter(F.col("batch_id") == batch_id).select("day").distinct().collect()}
    days = new_days | {d - 1 for d in new_days}
    changed, needed = F.col("day").isin(days), F.col("day").isin(days | {d + 1 for d in days})
    if clock_before is not None:
        first, last = (clock_before - DAY) // DAY, (clock - DAY) // DAY  # carts of these days may expire now
        changed, needed = changed | F.col("day").between(first, last), needed | F.col("day").between(first, last + 1)
    changes = cart_changes(moments.filter(needed), batch_id, clock_before, clock)
    day = F.floor(F.unix_micros("cart_time") / DAY)
    write_batch_folder(changes.withColumn("day", day).filter(changed).drop("day"), out_root, batch_id)


def start_cart_job(events: DataFrame, out_root: str, state_root: str, checkpoint: str, trigger: dict | None = None):
    """Write the carts that each batch adds or changes to ``out_root/batch_id=<id>``; resumes from ``checkpoint``.

    ``state_root`` is a folder that belongs to this job and its checkpoint.
    """
    writer = events.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda rows, batch_id: _settle(rows, batch_id, out_root, state_root))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_carts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest state of every cart."""
    latest = F.max_by(F.struct("purchase_time", "status"), "batch_id").alias("r")
    carts = read_batch_folders(spark, out_root).groupBy("user_id", "category", "cart_time").agg(latest)
    return carts.select("user_id", "category", "cart_time", "r.purchase_time", "r.status")


CART_OUTCOMES_SQL = """
WITH e AS (
  SELECT user_id, category, event_type,
         CASE WHEN regexp_full_match(event_ts, '-?[0-9]{1,15}') THEN make_timestamp(event_ts::BIGINT * 1000) END AS moment
  FROM user_behavior
), c AS (
  SELECT DISTINCT user_id, category, moment FROM e
  WHERE event_type = 'cart' AND user_id IS NOT NULL AND category IS NOT NULL AND moment IS NOT NULL
), b AS (
  SELECT c.user_id, c.category, c.moment AS cart_time, min(p.moment) AS purchase_time
  FROM c LEFT JOIN e p ON p.event_type = 'purchase' AND p.user_id = c.user_id AND p.category = c.category
    AND p.moment BETWEEN c.moment AND c.moment + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT *, CASE WHEN purchase_time IS NOT NULL THEN 'bought'
               WHEN cart_time + INTERVAL 24 HOUR < (SELECT max(moment) FROM e) THEN 'abandoned' ELSE 'open' END AS status
FROM b
"""
