"""Jobs that look into orders, payments, comments and tags of the past.

Each function takes a session and the tables folder and returns a
DataFrame.  ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.functions import rules
from tagwise.operators import baskets, next_purchase, payments, periods, screening
from tagwise.operators.orders import comment_extract
from tagwise.plans.profiling import tag_union_batch
from tagwise.session import write_shared
from tagwise.sources.tables import read_table

PURCHASE_CUTOFF = "2026-12-01 00:00:00"


def tag_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each user carried each value of each tag."""
    writes = write_shared(periods.tag_writes(tag_union_batch(spark, tables_dir)), "tag-writes")
    return periods.validity_periods(writes)


def new_device_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments from a device that the shopper never used before."""
    return payments.new_device_payments(read_table(spark, tables_dir, "app_events"))


def bought_together_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products most often ordered with each product, from the stored recommendation lists."""
    lists = baskets.recommendation_lists(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "products"))
    return baskets.recommendation_rows(write_shared(lists, "recommendations"))


def comment_word_screen(spark: SparkSession, tables_dir: str, word_file: str | None = None) -> DataFrame:
    """Comments with listed words, masked; the list is a text file or the default one."""
    words = screening.read_words(spark, word_file) if word_file else rules.SCREENED_WORDS
    return screening.screen_comments(comment_extract(read_table(spark, tables_dir, "order_comments")), words)


def next_purchase_categories(spark: SparkSession, tables_dir: str, cutoff: str = PURCHASE_CUTOFF) -> DataFrame:
    """The three categories that each shopper is likeliest to buy from after the cutoff."""
    return next_purchase.next_purchase_categories(read_table(spark, tables_dir, "user_behavior"), cutoff)


def next_purchase_hit_shares(spark: SparkSession, tables_dir: str, cutoff: str = PURCHASE_CUTOFF) -> DataFrame:
    """How well these categories, and the three most purchased ones, meet what was bought after the cutoff."""
    named = write_shared(next_purchase_categories(spark, tables_dir, cutoff), "next-purchase")
    return next_purchase.hit_shares(named, read_table(spark, tables_dir, "user_behavior"), cutoff)


NEW_DEVICE_PAYMENTS_SQL = """
WITH e AS (
  SELECT *, trunc(CASE WHEN ts < 1e11 THEN ts * 1000.0 ELSE ts END)::BIGINT AS at
  FROM app_events WHERE user_id IS NOT NULL AND userkey IS NOT NULL
)
SELECT p.log_id, p.user_id, p.order_id, p.userkey,
       (SELECT arg_max(x.userkey, (x.at, x.log_id)) FROM e x WHERE x.user_id = p.user_id AND x.at < p.at) AS previous_userkey,
       make_timestamp(p.at * 1000) AS event_time
FROM e p
WHERE p.log_type = 'payment'
  AND EXISTS (SELECT 1 FROM e x WHERE x.user_id = p.user_id AND x.at < p.at)
  AND NOT EXISTS (SELECT 1 FROM e x WHERE x.user_id = p.user_id AND x.userkey = p.userkey AND x.at < p.at)
"""

BOUGHT_TOGETHER_PRODUCTS_SQL = """
WITH basket AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
), shared AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, recommended_product_id)::INT AS rank
FROM shared QUALIFY rank <= 10
"""

ORDER_PAYMENTS_SQL = """
WITH l AS (
  SELECT order_id, count(DISTINCT line_no) AS lines, min(trunc(CASE WHEN created_ts < 1e11 THEN created_ts * 1000.0 ELSE created_ts END)::BIGINT) AS at
  FROM order_lines GROUP BY 1
), p AS (
  SELECT order_id, count(*) AS payments, min(trunc(CASE WHEN ts < 1e11 THEN ts * 1000.0 ELSE ts END)::BIGINT) AS at
  FROM app_events WHERE log_type = 'payment' GROUP BY 1
)
SELECT l.order_id, l.lines, make_timestamp(l.at * 1000) AS order_time, coalesce(p.payments, 0) AS payments, make_timestamp(p.at * 1000) AS paid_time
FROM l LEFT JOIN p USING (order_id)
"""
