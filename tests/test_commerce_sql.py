"""Order, device, log, message and look-alike jobs equal the plain-SQL statements of their results."""

import pytest

from comparing import ODD, SF, assert_same
from tagwise.plans import commerce as C

CASES = [
    ("user_dump_latest", C.USER_DUMP_LATEST_SQL),
    ("product_catalog_scan", C.PRODUCT_CATALOG_SCAN_SQL),
    ("order_event_time", C.ORDER_EVENT_TIME_SQL),
    ("order_detail_enrich", C.ORDER_DETAIL_ENRICH_SQL),
    ("order_export_format", C.ORDER_EXPORT_FORMAT_SQL),
    ("user_revenue", C.USER_REVENUE_SQL),
    ("uncommented_orders", C.UNCOMMENTED_ORDERS_SQL),
    ("comment_text_extract", C.COMMENT_TEXT_EXTRACT_SQL),
    ("order_log_summary", C.ORDER_LOG_SUMMARY_SQL),
    ("device_jsonl_ingest", C.DEVICE_JSONL_INGEST_SQL),
    ("device_ingest_summary", C.DEVICE_INGEST_SUMMARY_SQL),
    ("device_rejects", C.DEVICE_REJECTS_SQL),
    ("vector_rejects", C.VECTOR_REJECTS_SQL),
    ("latest_device_per_userkey", C.LATEST_DEVICE_PER_USERKEY_SQL),
    ("order_log_records", C.ORDER_LOG_RECORDS_SQL),
    ("behavior_json_decode", C.BEHAVIOR_JSON_DECODE_SQL),
    ("parse_error_counts", C.PARSE_ERROR_COUNTS_SQL),
    ("daily_category_activity", C.DAILY_CATEGORY_ACTIVITY_SQL),
    ("euclidean_neighbors", C.EUCLIDEAN_NEIGHBORS_SQL),
    ("cosine_neighbors", C.COSINE_NEIGHBORS_SQL),
    ("similar_users_by_category", C.SIMILAR_USERS_BY_CATEGORY_SQL),
    ("user_profile_wide", C.USER_PROFILE_WIDE_SQL),
]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    assert_same(getattr(C, name)(spark, tables_dir), sql, tables_dir)
