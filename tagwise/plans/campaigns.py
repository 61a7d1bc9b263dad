"""Jobs for campaigns: trusted events, attribution, audiences, real ages and search revenue.

Each function takes a session and the tables folder and returns a
DataFrame.  ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import activity, audiences, campaigns, comments, events
from tagwise.plans.commerce import ORDER_DETAIL_ENRICH_SQL, UNCOMMENTED_ORDERS_SQL, order_detail_enrich
from tagwise.plans.profiling import USER_TAG_SNAPSHOT_SQL, user_tag_snapshot
from tagwise.session import write_shared
from tagwise.sources.tables import read_table


def clean_behavior_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable behavior events, each once, with unified spellings and times."""
    return events.clean_behavior_events(read_table(spark, tables_dir, "user_behavior"))


def unusable_behavior_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behavior events that cleaning sets aside, with the reason."""
    return events.unusable_behavior_events(read_table(spark, tables_dir, "user_behavior"))


def event_cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many behavior events are clean, retries or unusable."""
    return events.event_cleaning_counts(read_table(spark, tables_dir, "user_behavior"))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with the last campaign contact of the week before it."""
    return campaigns.campaign_attribution(clean_behavior_events(spark, tables_dir))


def campaign_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue credited to each campaign."""
    return campaigns.campaign_earnings(campaign_attribution(spark, tables_dir))


def birthday_age_groups(spark: SparkSession, tables_dir: str, today: str = "2026-12-31") -> DataFrame:
    """Each shopper's age band by the birthday that the most trusted readings agree on."""
    return audiences.birthday_age_groups(read_table(spark, tables_dir, "user_profiles"), today)


def audience_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tags are more common among a category's buyers than among all shoppers."""
    snapshot = user_tag_snapshot(spark, tables_dir).select("user_id", *audiences.AUDIENCE_TAGS)
    return audiences.audience_tag_index(read_table(spark, tables_dir, "user_behavior"), write_shared(snapshot, "audience-tags"))


def search_keyword_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, shoppers, orders and revenue per search keyword."""
    return activity.search_keyword_revenue(read_table(spark, tables_dir, "app_events"), order_detail_enrich(spark, tables_dir))


def comment_requests(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Review requests for all order lines without a comment, each naming its product."""
    lines, replies, products = (read_table(spark, tables_dir, t) for t in ("order_lines", "order_comments", "products"))
    return comments.comment_requests(lines, replies, products, seed)


_JUDGED_EVENTS = """
SELECT * EXCLUDE (event_type, category), nullif(translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS event_type,
       nullif(trim(category, ' '), '') AS category,
       CASE WHEN n < 100000000000 THEN make_timestamp(n::BIGINT * 1000000) WHEN n < 253402300800000 THEN make_timestamp(n::BIGINT * 1000) END AS event_time
FROM (
  SELECT *, CASE WHEN regexp_full_match(event_ts, '[0-9]+') THEN TRY_CAST(event_ts AS HUGEINT) END AS n,
         row_number() OVER (PARTITION BY user_id, event_type, category, brand, price, search_keywords, event_ts, device,
                                         list_sort(map_entries(extra_info)) ORDER BY seq) AS copy
  FROM user_behavior
) WHERE copy = 1"""

CLEAN_BEHAVIOR_EVENTS_SQL = f"""
SELECT seq, user_id, event_type, category, brand, price, search_keywords, event_time, device, extra_info
FROM ({_JUDGED_EVENTS}) WHERE user_id <> '' AND event_time IS NOT NULL"""

EVENT_CLEANING_COUNTS_SQL = f"""
SELECT count(*) FILTER (user_id <> '' AND event_time IS NOT NULL) AS clean, (SELECT count(*) FROM user_behavior) - count(*) AS retries,
       count(*) FILTER (coalesce(user_id, '') = '' OR event_time IS NULL) AS unusable, (SELECT count(*) FROM user_behavior) AS rows
FROM ({_JUDGED_EVENTS})"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH e AS MATERIALIZED ({CLEAN_BEHAVIOR_EVENTS_SQL}),
c AS (SELECT seq, user_id, event_time, extra_info['campaign'] AS campaign, extra_info['channel'] AS channel FROM e WHERE extra_info['campaign'] NOT IN ('', 'none'))
SELECT p.seq, p.user_id, p.event_time, p.price, c.seq AS contact_seq, c.campaign, c.channel
FROM e p LEFT JOIN c ON c.user_id = p.user_id AND c.event_time <= p.event_time AND c.event_time >= p.event_time - INTERVAL 168 HOURS
WHERE p.event_type = 'purchase' QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.event_time DESC NULLS LAST, c.seq DESC) = 1"""

BIRTHDAY_AGE_GROUPS_SQL = """
WITH r AS (
  SELECT user_id, seq, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday >= '0001' THEN TRY_CAST(birthday AS DATE) END AS birthday,
         CASE data_source WHEN 'device' THEN 100 WHEN 'verified' THEN 90 WHEN 'recent_shopping' THEN 85 WHEN 'historical_shopping' THEN 70 WHEN 'customer_service' THEN 60 END AS t
  FROM user_profiles WHERE user_id IS NOT NULL
), d AS (
  SELECT user_id, birthday, sum(t) AS t, max(seq) AS seq FROM r WHERE t IS NOT NULL AND birthday <= DATE '2026-12-31' GROUP BY ALL
), b AS (
  SELECT user_id, birthday, 2026 - year(birthday) AS age, t / sum(t) OVER (PARTITION BY user_id) AS confidence
  FROM d QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, seq DESC) = 1
)
SELECT user_id, birthday, age::INT AS age,
       CASE WHEN age < 18 THEN NULL WHEN age < 25 THEN '18-24' WHEN age < 30 THEN '25-29' WHEN age < 35 THEN '30-34'
            WHEN age < 40 THEN '35-39' WHEN age < 50 THEN '40-49' ELSE '50以上' END AS age_group, confidence
FROM b"""

AUDIENCE_TAG_INDEX_SQL = f"""
WITH s AS (UNPIVOT (SELECT user_id, age_group, gender, bmi_category, constellation FROM ({USER_TAG_SNAPSHOT_SQL}))
           ON age_group, gender, bmi_category, constellation INTO NAME tag VALUE value),
base AS (SELECT tag, value, count(*) / sum(count(*)) OVER (PARTITION BY tag) AS base_share FROM s GROUP BY tag, value),
buyers AS (SELECT DISTINCT category, user_id FROM user_behavior WHERE event_type = 'purchase' AND category IS NOT NULL AND user_id IS NOT NULL),
found AS (SELECT category, tag, value, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY category, tag) AS audience_share
          FROM buyers JOIN s USING (user_id) GROUP BY category, tag, value)
SELECT category, tag, value, users, audience_share, base_share, 100 * audience_share / base_share AS affinity_index FROM found JOIN base USING (tag, value)"""

SEARCH_KEYWORD_REVENUE_SQL = f"""
WITH s AS (SELECT unnest(list_distinct(keywords)) AS keyword, user_id, order_id FROM app_events WHERE log_type = 'search'),
o AS (SELECT order_id, sum(total_amount) AS total FROM ({ORDER_DETAIL_ENRICH_SQL}) GROUP BY 1),
sales AS (SELECT keyword, count(*) AS orders, sum(total) AS revenue FROM (SELECT DISTINCT keyword, order_id FROM s) JOIN o USING (order_id) GROUP BY 1)
SELECT keyword, count(*) AS searches, count(DISTINCT user_id) AS users, coalesce(any_value(orders), 0) AS orders,
       coalesce(any_value(revenue), 0)::DECIMAL(28,2) AS revenue
FROM s LEFT JOIN sales USING (keyword) WHERE keyword <> '' GROUP BY 1"""

COMMENT_REQUEST_LINES_SQL = f"""
SELECT d.order_id, d.line_no, l.user_id, d.product_id, left(d.product_name, 255) AS product_name
FROM ({ORDER_DETAIL_ENRICH_SQL}) d JOIN (SELECT DISTINCT order_id, line_no, user_id FROM order_lines) l USING (order_id, line_no)
JOIN ({UNCOMMENTED_ORDERS_SQL}) u ON u.order_id = d.order_id AND u.user_id IS NOT DISTINCT FROM l.user_id"""
