"""Each profiling job equals the plain-SQL statement of its result on the sample tables."""

import pytest

from comparing import ODD, SF, assert_same
from tagwise.plans import profiling as P

CASES = [
    ("behavior_affinity", P.BEHAVIOR_AFFINITY_SQL),
    ("gender_stats", P.GENDER_STATS_SQL),
    ("gender_tag", P.GENDER_TAG_SQL),
    ("gender_confidence", P.GENDER_CONFIDENCE_SQL),
    ("gender_label_counts", P.GENDER_LABEL_COUNTS_SQL),
    ("gender_tag_history", P.GENDER_TAG_HISTORY_SQL),
    ("age_group_tag", P.AGE_GROUP_TAG_SQL),
    ("body_metrics_tag", P.BODY_METRICS_TAG_SQL),
    ("constellation_tag", P.CONSTELLATION_TAG_SQL),
    ("engagement_score", P.ENGAGEMENT_SCORE_SQL),
    ("segment_engagement", P.SEGMENT_ENGAGEMENT_SQL),
    ("composite_score", P.COMPOSITE_SCORE_SQL),
    ("normalize_score", P.NORMALIZE_SCORE_SQL),
    ("weighted_average", P.WEIGHTED_AVERAGE_SQL),
    ("source_weighted_profile", P.SOURCE_WEIGHTED_PROFILE_SQL),
    ("user_tag_snapshot", P.USER_TAG_SNAPSHOT_SQL),
    ("profile_class_counts", P.PROFILE_CLASS_COUNTS_SQL),
    ("tag_kv_rows", P.TAG_KV_ROWS_SQL),
]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    assert_same(getattr(P, name)(spark, tables_dir), sql, tables_dir)
