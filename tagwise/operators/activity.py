"""Daily category activity and its approximate variants.

The approximate ones use mergeable sketches (HyperLogLog++, GK quantile
summaries) that aggregate partially on the map side, so a day or category that
holds a large share of the rows costs one small sketch per partition before the
shuffle.  Search phrases are counted exactly, partially on the map side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import epoch_millis_text_to_timestamp


def _by_day(behavior: DataFrame) -> DataFrame:
    t = epoch_millis_text_to_timestamp(F.col("event_ts"))
    return behavior.withColumn("event_time", t).filter(F.col("event_time").isNotNull()).withColumn(
        "day", F.to_date("event_time")
    )


def daily_category_activity(behavior: DataFrame) -> DataFrame:
    """Per (day, category): events, purchases, distinct buyers and purchase value."""
    b = _by_day(behavior)
    purchase = F.col("event_type") == "purchase"
    return b.groupBy("day", "category").agg(
        F.count("*").alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("purchase_value"),
    )


def approx_distinct_users_by_category(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (day, category) HyperLogLog++ estimate of distinct users."""
    b = _by_day(behavior)
    return b.groupBy("day", "category").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_price_quantiles(behavior: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: purchase count and approximate median and 90th percentile price.

    ``percentile_approx`` returns a value present in the group whose rank is
    within n / accuracy of the exact one.
    """
    b = behavior.filter((F.col("event_type") == "purchase") & F.col("category").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return b.groupBy("category").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_search_keywords(behavior: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent search phrases with their exact counts; of equal counts, the first in order of text."""
    s = behavior.filter(
        (F.col("event_type") == "search") & F.col("search_keywords").isNotNull() & (F.col("search_keywords") != "")
    )
    counts = s.groupBy(F.col("search_keywords").alias("phrase")).agg(F.count("*").alias("approx_count"))
    items = counts.orderBy(F.desc("approx_count"), F.asc("phrase")).limit(int(k))
    # at most k rows reach this ordering, so one partition is fine
    w = Window.orderBy(F.desc("approx_count"), F.asc("phrase"))
    return items.withColumn("rank", F.row_number().over(w).cast("int"))


def search_keyword_revenue(events: DataFrame, details: DataFrame) -> DataFrame:
    """Per search keyword, its searches and shoppers, and the orders and revenue that followed.

    ``details`` are enriched order lines.  A keyword counts once per search, and an order
    once per keyword however many searches led to it.  An order reached through several
    keywords counts in full for each, so revenue does not add up across keywords.
    """
    words = F.explode(F.array_distinct("keywords")).alias("keyword")
    searches = events.filter(F.col("log_type") == "search").select(words, "user_id", "order_id").filter(F.col("keyword") != "")
    reach = searches.groupBy("keyword").agg(F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    totals = details.groupBy("order_id").agg(F.sum("total_amount").alias("total"))
    led_to = searches.select("keyword", "order_id").distinct().join(totals, "order_id")
    sales = led_to.groupBy("keyword").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    zero = F.lit(0)
    return reach.join(sales, "keyword", "left").select(
        "keyword", "searches", "users", F.coalesce("orders", zero).alias("orders"), F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue")
    )
