"""Order, device, log, message, activity and look-alike jobs.

Each function takes a session and the tables folder and returns a
DataFrame.  ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import activity, learning, logs, orders, sampling, similarity
from tagwise.operators.envelopes import user_tag_snapshot
from tagwise.operators.gender import gender_tag as gender_tag_of
from tagwise.operators.scoring import engagement_score as engagement_score_of
from tagwise.operators.scoring import engagement_weight_hundredths
from tagwise.plans.profiling import ENGAGEMENT_SCORE_SQL, USER_TAG_SNAPSHOT_SQL
from tagwise.sources import behavior as bsrc
from tagwise.sources import devices as dsrc
from tagwise.sources.tables import read_table

HOT_USER = "U0000999999"


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


# --- users, products, orders ------------------------------------------------

def user_dump_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user dump row per user id."""
    return orders.user_dump_latest(_t(spark, tables_dir, "shop_users"))


def product_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows that have a product id (the filter reaches the scan)."""
    return _t(spark, tables_dir, "products").filter(F.col("product_id").isNotNull())


def product_random_sample(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of n products that have a product id."""
    p = _t(spark, tables_dir, "products")
    return sampling.random_limit_sample(p, n, "id", seed, where=F.col("product_id").isNotNull())


def order_detail_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched detail row per distinct order line with a known product."""
    return orders.order_detail_enrich(
        _t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "shop_users"), _t(spark, tables_dir, "products")
    )


def order_export_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched order lines as export-table text columns."""
    return orders.order_export_format(order_detail_enrich(spark, tables_dir))


def order_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized event time, UTC text and epoch millis of every app event."""
    e = orders.order_event_time(_t(spark, tables_dir, "app_events"))
    return e.select("log_id", "event_time", "ds", "ts_ms")


def user_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer orders, items and revenue."""
    return orders.user_revenue(order_detail_enrich(spark, tables_dir))


def uncommented_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no comment on them and no comment by their buyer."""
    return orders.uncommented_orders(_t(spark, tables_dir, "order_lines"), _t(spark, tables_dir, "order_comments"))


def comment_text_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment text taken out of each raw model reply."""
    return orders.comment_extract(_t(spark, tables_dir, "order_comments"))


def user_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump attributes joined with latest tags, engagement and revenue per known user.

    The engagement score is one more aggregate in the snapshot's pass over
    the behavior events, so the events are read and shuffled once.
    """
    users = orders.user_dump_latest(_t(spark, tables_dir, "shop_users")).select(
        "user_id", "uname", "phone_num", F.col("gender").alias("gender_code")
    )
    score = (F.sum(engagement_weight_hundredths(F.col("event_type")).cast("bigint")) / 100.0).alias("score")
    snap = user_tag_snapshot(_t(spark, tables_dir, "user_behavior"), _t(spark, tables_dir, "user_profiles"), [score]).select(
        "user_id", "age_group", "gender", "bmi_category", "constellation", "score"
    )
    rev = user_revenue(spark, tables_dir).select("user_id", "revenue")
    return users.join(snap, "user_id", "left").join(rev, "user_id", "left").select(
        "user_id", "uname", "phone_num", "gender_code", "age_group", "gender", "bmi_category", "constellation",
        "score", "revenue",
    )


# --- devices and app logs -------------------------------------------------------

def _accepted_devices(spark, tables_dir):
    accepted, _ = dsrc.device_jsonl_ingest(_t(spark, tables_dir, "device_lines"))
    return accepted


def device_jsonl_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted device lines with their eleven values."""
    return _accepted_devices(spark, tables_dir)


def device_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device lines set aside by the ingest, with object, line number, text and reason."""
    _, rejects = dsrc.device_jsonl_ingest(_t(spark, tables_dir, "device_lines"))
    return rejects


def device_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, accepted and rejected line counts of one device load."""
    return dsrc.device_ingest_summary(_t(spark, tables_dir, "device_lines"))


def latest_device_per_userkey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current device per userkey from the latest accepted report."""
    return dsrc.latest_device_per_userkey(_accepted_devices(spark, tables_dir))


def device_bounded_sample(spark: SparkSession, tables_dir: str, seed: int = 42, min_count: int = 100,
                          max_count: int = 229) -> DataFrame:
    """Seeded sample of accepted device rows of a bounded random size."""
    s = sampling.bounded_sample(_accepted_devices(spark, tables_dir), ["object_path", "line_no"], seed, min_count, max_count)
    return s.select("object_path", "line_no", "userkey", "uname", "device", "ip", "net")


def order_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested log record of every app event with its device details."""
    devices = latest_device_per_userkey(spark, tables_dir)
    return logs.order_log_records(_t(spark, tables_dir, "app_events"), devices)


def log_json_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(log_id, log JSON) of every app event."""
    return logs.log_json_envelope(order_log_records(spark, tables_dir))


def order_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order log counts, kinds, time span and devices."""
    return orders.order_log_summary(_t(spark, tables_dir, "app_events"))


# --- behavior messages --------------------------------------------------------

def behavior_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavior messages decoded once per (partition, offset)."""
    return bsrc.behavior_json_decode(_t(spark, tables_dir, "behavior_messages"))


def parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message partition: records, parse errors and missing users."""
    return bsrc.parse_error_counts(behavior_json_decode(spark, tables_dir))


# --- activity -----------------------------------------------------------------

def daily_category_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and category: events, purchases, buyers, purchase value."""
    return activity.daily_category_activity(_t(spark, tables_dir, "user_behavior"))


def approx_distinct_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and category: approximate distinct users."""
    return activity.approx_distinct_users_by_category(_t(spark, tables_dir, "user_behavior"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category approximate median and 90th percentile purchase price."""
    return activity.approx_price_quantiles(_t(spark, tables_dir, "user_behavior"))


def approx_top_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent search phrases and how often each was searched."""
    return activity.approx_top_search_keywords(_t(spark, tables_dir, "user_behavior"))


# --- look-alikes --------------------------------------------------------------

def _vector_search(spark, tables_dir, metric, query_user, k):
    v = _t(spark, tables_dir, "user_vectors").select("vec_id", "user_id", "embedding")
    q = v.filter(F.col("user_id") == query_user)
    return similarity.exact_neighbors(q, v, k=k, metric=metric)


def euclidean_neighbors(spark: SparkSession, tables_dir: str, query_user: str = HOT_USER, k: int = 10) -> DataFrame:
    """k nearest vectors by L2 distance for each vector of the query user."""
    return _vector_search(spark, tables_dir, "euclidean", query_user, k)[0]


def cosine_neighbors(spark: SparkSession, tables_dir: str, query_user: str = HOT_USER, k: int = 10) -> DataFrame:
    """k most similar vectors by cosine for each vector of the query user."""
    return _vector_search(spark, tables_dir, "cosine", query_user, k)[0]


def rejected_vectors(spark: SparkSession, tables_dir: str, query_user: str = HOT_USER) -> DataFrame:
    """Vectors not compared with the query user's because their length differs."""
    return _vector_search(spark, tables_dir, "cosine", query_user, 10)[1]


def vector_rejects(spark: SparkSession, tables_dir: str, dim: int = 32) -> DataFrame:
    """User vectors that neighbor search leaves out, with the reason."""
    v = _t(spark, tables_dir, "user_vectors")
    reason = (
        F.when(F.col("embedding").isNull(), "null vector")
        .when(F.exists("embedding", lambda x: x.isNull()), "null element")
        .when(F.size("embedding") != dim, "unexpected length")
    )
    return v.select("vec_id", "user_id", "model_version", reason.alias("reason")).filter(F.col("reason").isNotNull())


def approx_user_neighbors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate k most similar vectors for every vector."""
    return similarity.approx_cosine_neighbors(_t(spark, tables_dir, "user_vectors"), k=k)


def similar_users_by_category(spark: SparkSession, tables_dir: str, query_users=(HOT_USER,), k: int = 10) -> DataFrame:
    """Shoppers whose category mix is most similar to the query users'."""
    return similarity.category_similar_users(_t(spark, tables_dir, "user_behavior"), list(query_users), k)


# --- learned segments and tags -------------------------------------------------

def user_vector_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Behavior segment (k-means cluster) of every user vector, per model version."""
    return learning.vector_clusters(_t(spark, tables_dir, "user_vectors"), k=k, seed=seed)


def segment_profile(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Gender mix and engagement of the users in each behavior segment."""
    behavior = _t(spark, tables_dir, "user_behavior")
    return learning.segment_profile(
        user_vector_clusters(spark, tables_dir, k=k, seed=seed),
        gender_tag_of(behavior),
        engagement_score_of(behavior),
    )


def learned_gender_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Gender code predicted from behavior mix, trained on the dump's codes."""
    return learning.learned_gender_model(_t(spark, tables_dir, "user_behavior"), _t(spark, tables_dir, "shop_users"),
                                         seed=seed)


def learned_age_band_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Age band predicted from behavior mix, trained on profile ages."""
    return learning.learned_age_band_model(_t(spark, tables_dir, "user_behavior"),
                                           _t(spark, tables_dir, "user_profiles"), seed=seed)


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect), for the tests.

USER_DUMP_LATEST_SQL = """
SELECT user_id, id, uname, phone_num, birthday, gender, address, ts FROM shop_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) = 1"""

PRODUCT_CATALOG_SCAN_SQL = "SELECT * FROM products WHERE product_id IS NOT NULL"

def _ms(c: str) -> str:
    """SQL epoch milliseconds, truncated, from mixed seconds / milliseconds ``c``."""
    return f"CAST(trunc(CASE WHEN {c} < 1e11 THEN {c} * 1000.0 ELSE {c} END) AS BIGINT)"


ORDER_EVENT_TIME_SQL = f"""
SELECT log_id, make_timestamp({_ms('ts')} * 1000) AS event_time,
       strftime(make_timestamp({_ms('ts')} * 1000), '%Y-%m-%d %H:%M:%S') AS ds, {_ms('ts')} AS ts_ms
FROM app_events"""

ORDER_DETAIL_ENRICH_SQL = f"""
WITH l AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines),
p AS (SELECT * FROM products WHERE product_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY id DESC) = 1),
u AS ({USER_DUMP_LATEST_SQL})
SELECT l.order_id, l.line_no,
       CASE WHEN u.user_id IS NULL THEN 'default_user' ELSE l.user_id END AS user_id,
       CASE WHEN u.user_id IS NULL THEN '匿名用户' ELSE u.uname END AS user_name,
       CASE WHEN u.user_id IS NULL THEN '00000000000' ELSE u.phone_num END AS phone_number,
       p.product_link, l.product_id,
       COALESCE(l.color, p.color_list[1], '/') AS color,
       COALESCE(l.size, p.size_list[1], '均码') AS size,
       p.item_id, p.material, l.sale_num, p.sale_amount,
       CAST(l.sale_num * p.sale_amount AS DECIMAL(18,2)) AS total_amount,
       p.product_desc AS product_name, p.is_online_sales,
       CASE WHEN u.user_id IS NULL THEN '未知地址' ELSE u.address END AS shipping_address,
       p.recommendations_product_id AS recommendations_product_ids,
       make_timestamp({_ms('l.created_ts')} * 1000) AS event_time
FROM l JOIN p ON l.product_id = p.product_id LEFT JOIN u ON l.user_id = u.user_id"""

ORDER_EXPORT_FORMAT_SQL = f"""
SELECT line_no, order_id, user_id, user_name, phone_number, left(product_link, 255) AS product_link, product_id,
       color, size, item_id, material, sale_num::VARCHAR AS sale_num, sale_amount::VARCHAR AS sale_amount,
       total_amount::VARCHAR AS total_amount, left(product_name, 255) AS product_name,
       CASE WHEN is_online_sales THEN '1' ELSE '0' END AS is_online_sales,
       left(shipping_address, 255) AS shipping_address,
       left(array_to_string(recommendations_product_ids, ','), 1000) AS recommendations_product_ids,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS ds, epoch_ms(event_time)::VARCHAR AS ts
FROM ({ORDER_DETAIL_ENRICH_SQL})"""

USER_REVENUE_SQL = f"""
SELECT user_id, COUNT(DISTINCT order_id) AS orders, SUM(sale_num)::BIGINT AS items,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue
FROM ({ORDER_DETAIL_ENRICH_SQL}) GROUP BY user_id"""

UNCOMMENTED_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM order_comments c WHERE c.order_id IS NOT DISTINCT FROM o.order_id)
  AND NOT EXISTS (SELECT 1 FROM order_comments c WHERE c.user_id IS NOT DISTINCT FROM o.user_id)"""

COMMENT_TEXT_EXTRACT_SQL = """
SELECT id, order_id, user_id,
       CASE WHEN reply IS NULL THEN NULL
            WHEN json_valid(trim(reply)) AND json_type(trim(reply)) = 'OBJECT'
                 AND list_contains(json_keys(trim(reply)), 'user_comment')
            THEN CASE json_type(trim(reply), '$.user_comment')
                      WHEN 'NULL' THEN NULL
                      WHEN 'VARCHAR' THEN json_extract_string(trim(reply), '$.user_comment')
                      ELSE json_extract(trim(reply), '$.user_comment')::VARCHAR END
            ELSE reply END AS user_comment,
       ds, ts
FROM order_comments"""

ORDER_LOG_SUMMARY_SQL = f"""
SELECT order_id, COUNT(*) AS logs, COUNT(*) FILTER (WHERE log_type = 'payment') AS payments,
       COUNT(*) FILTER (WHERE log_type = 'search') AS searches,
       min(make_timestamp({_ms('ts')} * 1000)) AS first_time, max(make_timestamp({_ms('ts')} * 1000)) AS last_time,
       COUNT(DISTINCT userkey) AS devices
FROM app_events WHERE order_id IS NOT NULL GROUP BY order_id"""

_DEVICE_KEYS = ["brand", "plat", "platv", "softv", "uname", "userkey", "datatype", "device", "ip", "net", "opa"]

DEVICE_JSONL_INGEST_SQL = f"""
SELECT object_path, line_no, {", ".join(f"json_extract_string(line, '$.{k}') AS {k}" for k in _DEVICE_KEYS)}
FROM device_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND len(list_filter([{", ".join(repr(k) for k in _DEVICE_KEYS)}], lambda k: NOT list_contains(json_keys(line), k))) = 0"""

VECTOR_REJECTS_SQL = """
SELECT vec_id, user_id, model_version,
       CASE WHEN embedding IS NULL THEN 'null vector'
            WHEN len(list_filter(embedding, lambda x: x IS NULL)) > 0 THEN 'null element'
            ELSE 'unexpected length' END AS reason
FROM user_vectors
WHERE embedding IS NULL OR len(list_filter(embedding, lambda x: x IS NULL)) > 0 OR len(embedding) <> 32"""

DEVICE_REJECTS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                     THEN list_filter([{", ".join(repr(k) for k in _DEVICE_KEYS)}], lambda k: NOT list_contains(json_keys(line), k)) END AS missing
           FROM device_lines)
SELECT object_path, line_no, line,
       CASE WHEN line IS NULL OR trim(line) = '' THEN 'blank'
            WHEN missing IS NULL THEN 'not_a_json_object'
            ELSE 'missing_keys:' || array_to_string(missing, ',') END AS reject_reason
FROM m WHERE missing IS NULL OR len(missing) > 0"""

DEVICE_INGEST_SUMMARY_SQL = f"""
SELECT COUNT(DISTINCT object_path) AS files, (SELECT COUNT(*) FROM ({DEVICE_JSONL_INGEST_SQL})) AS success_count,
       COUNT(*) - (SELECT COUNT(*) FROM ({DEVICE_JSONL_INGEST_SQL})) AS fail_count
FROM device_lines"""

LATEST_DEVICE_PER_USERKEY_SQL = f"""
SELECT {", ".join(_DEVICE_KEYS)} FROM ({DEVICE_JSONL_INGEST_SQL}) WHERE userkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userkey ORDER BY object_path DESC, line_no DESC) = 1"""

ORDER_LOG_RECORDS_SQL = f"""
WITH d AS ({LATEST_DEVICE_PER_USERKEY_SQL})
SELECT e.log_id,
       {{'brand': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.brand END,
         'plat': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.plat END,
         'platv': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.platv END,
         'softv': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.softv END,
         'uname': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.uname END,
         'userkey': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.userkey END,
         'device': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.device END}} AS device,
       {{'ip': CASE WHEN d.userkey IS NULL THEN '0.0.0.0' ELSE d.ip END}} AS gis,
       {{'net': CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.net END}} AS network,
       CASE WHEN d.userkey IS NULL THEN 'Unknown' ELSE d.opa END AS opa,
       e.log_type, {_ms('e.ts')} AS ts, e.product_id, e.order_id, e.user_id,
       CASE WHEN e.log_type = 'search' THEN e.keywords END AS keywords
FROM app_events e LEFT JOIN d ON e.userkey = d.userkey"""

_PAYLOAD = "trim(msg_value)"

BEHAVIOR_JSON_DECODE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, msg_value FROM behavior_messages),
g AS (SELECT kafka_partition, kafka_offset, CASE WHEN json_valid({_PAYLOAD}) THEN {_PAYLOAD} END AS p FROM m),
j AS (
  SELECT kafka_partition, kafka_offset, p IS NULL OR json_type(p) <> 'OBJECT' AS not_object,
         CASE WHEN json_type(p) = 'OBJECT' THEN p END AS p
  FROM g),
v AS (
  SELECT kafka_partition, kafka_offset, not_object,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.userId') END AS uid,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.eventType') END AS et,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.category') END AS cat,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.brand') END AS br,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.price') END AS pr,
         CASE WHEN NOT not_object THEN json_extract_string(p, '$.timestamp') END AS tsv
  FROM j),
c AS (SELECT *, not_object OR (pr IS NOT NULL AND pr <> '' AND TRY_CAST(pr AS DOUBLE) IS NULL) AS bad FROM v)
SELECT kafka_partition, kafka_offset,
       CASE WHEN bad THEN 'parse_error' ELSE uid END AS user_id,
       CASE WHEN bad THEN NULL ELSE et END AS event_type,
       CASE WHEN bad THEN NULL ELSE cat END AS category,
       CASE WHEN bad THEN NULL ELSE br END AS brand,
       CASE WHEN bad OR pr = '' THEN NULL ELSE TRY_CAST(pr AS DOUBLE) END AS price,
       CASE WHEN bad THEN NULL ELSE tsv END AS event_ts
FROM c"""

PARSE_ERROR_COUNTS_SQL = f"""
SELECT kafka_partition, COUNT(*) AS records, COUNT(*) FILTER (WHERE user_id = 'parse_error') AS parse_errors,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS missing_user
FROM ({BEHAVIOR_JSON_DECODE_SQL}) GROUP BY kafka_partition"""

DAILY_CATEGORY_ACTIVITY_SQL = """
WITH b AS (SELECT *, make_timestamp(CAST(event_ts AS BIGINT) * 1000) AS event_time
           FROM user_behavior WHERE regexp_full_match(event_ts, '-?[0-9]{1,18}'))
SELECT CAST(event_time AS DATE) AS day, category, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchase_value
FROM b GROUP BY ALL"""


def _neighbors_sql(score: str, order: str) -> str:
    return f"""
WITH q AS (SELECT vec_id, embedding FROM user_vectors WHERE user_id = 'U0000999999' AND embedding IS NOT NULL),
c AS (SELECT vec_id, embedding FROM user_vectors WHERE embedding IS NOT NULL),
p AS (SELECT q.vec_id AS query_vec_id, c.vec_id AS neighbor_vec_id, {score} AS s
      FROM q JOIN c ON len(q.embedding) = len(c.embedding) AND q.vec_id <> c.vec_id)
SELECT query_vec_id, neighbor_vec_id, s AS {{name}}, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY query_vec_id ORDER BY s {order}, neighbor_vec_id) AS rank FROM p)
WHERE rank <= 10"""


EUCLIDEAN_NEIGHBORS_SQL = _neighbors_sql(
    "sqrt(list_sum(list_transform(list_zip(q.embedding, c.embedding), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))", "ASC"
).replace("{name}", "distance")

COSINE_NEIGHBORS_SQL = _neighbors_sql(
    """CASE WHEN sqrt(list_sum(list_transform(q.embedding, lambda x: x * x))) * sqrt(list_sum(list_transform(c.embedding, lambda x: x * x))) = 0
            THEN 0.0
            ELSE list_sum(list_transform(list_zip(q.embedding, c.embedding), lambda t: t[1] * t[2]))
                 / (sqrt(list_sum(list_transform(q.embedding, lambda x: x * x))) * sqrt(list_sum(list_transform(c.embedding, lambda x: x * x)))) END""",
    "DESC",
).replace("{name}", "similarity")

SIMILAR_USERS_BY_CATEGORY_SQL = """
WITH cnt AS (SELECT user_id, category, COUNT(*)::DOUBLE AS n FROM user_behavior
             WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
nrm AS (SELECT user_id, sqrt(SUM(n * n)) AS nn FROM cnt GROUP BY user_id),
q AS (SELECT * FROM cnt WHERE user_id = 'U0000999999'),
d AS (SELECT q.user_id AS query_user, c.user_id AS neighbor_user, SUM(q.n * c.n) AS dot
      FROM q JOIN cnt c ON q.category = c.category GROUP BY ALL),
a AS (SELECT qn.user_id AS query_user, un.user_id AS neighbor_user,
             COALESCE(d.dot, 0.0) / (qn.nn * un.nn) AS similarity
      FROM nrm qn JOIN nrm un ON qn.user_id = 'U0000999999' AND un.user_id <> qn.user_id
      LEFT JOIN d ON d.query_user = qn.user_id AND d.neighbor_user = un.user_id)
SELECT query_user, neighbor_user, similarity, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY query_user ORDER BY similarity DESC, neighbor_user) AS rank FROM a)
WHERE rank <= 10"""

USER_PROFILE_WIDE_SQL = f"""
WITH u AS ({USER_DUMP_LATEST_SQL}), s AS ({USER_TAG_SNAPSHOT_SQL}), e AS ({ENGAGEMENT_SCORE_SQL}), r AS ({USER_REVENUE_SQL})
SELECT u.user_id, u.uname, u.phone_num, u.gender AS gender_code, s.age_group, s.gender, s.bmi_category, s.constellation,
       e.score, r.revenue
FROM u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN e ON e.user_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id"""

