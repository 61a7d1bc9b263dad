"""Profiling jobs over the behavior and profile tables.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected.  The ``*_SQL`` constants state
the same results in plain SQL over the same tables (views named like the
tables); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import envelopes as env
from tagwise.operators import gender as g
from tagwise.operators import scoring, taggers
from tagwise.sources.tables import read_table


def _behavior(spark, tables_dir):
    return read_table(spark, tables_dir, "user_behavior")


def _profiles(spark, tables_dir):
    return read_table(spark, tables_dir, "user_profiles")


def behavior_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and weight of every behavior event."""
    return g.behavior_affinity(_behavior(spark, tables_dir))


def gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user weighted gender scores and event counts."""
    return g.gender_stats(_behavior(spark, tables_dir))


def gender_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user inferred gender label and rounded shares."""
    return g.gender_tag(_behavior(spark, tables_dir))


def gender_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user margin between the two largest gender shares."""
    return g.gender_confidence(_behavior(spark, tables_dir))


def gender_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per gender label, cold-start users apart."""
    return g.gender_label_counts(g.gender_tag(_behavior(spark, tables_dir)))


def gender_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running gender tag after every event, in arrival (seq) order."""
    return g.gender_tag_history(_behavior(spark, tables_dir))


def age_group_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder age band of every event's user."""
    return taggers.age_group_tag(_behavior(spark, tables_dir))


def body_metrics_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height, weight, BMI and BMI class of every profile reading."""
    return taggers.body_metrics_tag(_profiles(spark, tables_dir))


def constellation_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zodiac sign of every profile reading's birthday."""
    return taggers.constellation_tag(_profiles(spark, tables_dir))


def tag_union_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four taggers' envelopes as one bag."""
    return env.tag_union_batch(_behavior(spark, tables_dir), _profiles(spark, tables_dir))


def user_tag_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every tag, one wide row per user."""
    return env.user_tag_snapshot(_behavior(spark, tables_dir), _profiles(spark, tables_dir))


def tag_kv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the key-value view has to hold: one (key, field, value) row per user and tag.

    The last write of each field is decided here, so that a store receives one
    write per field (see ``tagwise.sinks.kv``).
    """
    return env.snapshot_kv_rows(user_tag_snapshot(spark, tables_dir))


def profile_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per BMI class and per zodiac sign in the snapshot."""
    return env.profile_class_counts(user_tag_snapshot(spark, tables_dir))


def engagement_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user engagement score and event count."""
    return scoring.engagement_score(_behavior(spark, tables_dir))


def segment_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and mean engagement per (gender, age band)."""
    return scoring.segment_engagement(_behavior(spark, tables_dir))


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user composite age score over dimension scores."""
    return scoring.composite_score(read_table(spark, tables_dir, "dimension_scores"))


def normalize_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite score min-max normalized across users."""
    return scoring.normalize_score(composite_score(spark, tables_dir))


def weighted_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, dimension) weighted mean score."""
    return scoring.weighted_average(read_table(spark, tables_dir, "dimension_scores"))


def source_weighted_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user trust-weighted height and weight."""
    return scoring.source_weighted_profile(_profiles(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect), for the tests.

_AFFINITY = """CASE WHEN category IS NULL OR event_type IS NULL THEN NULL
     WHEN category IN ('女装','女鞋','美容护肤','女士内衣','饰品','孕妇装','童装') THEN 'female'
     WHEN category IN ('男装','男鞋','运动服','运动鞋','网游装备','电玩') THEN 'male'
     WHEN category IN ('家居用品','厨房电器','生活电器','儿童用品','家庭保健') THEN 'family'
     ELSE 'other' END"""

_WEIGHT_TENTHS = """CASE WHEN event_type IS NULL THEN NULL WHEN event_type = 'purchase' THEN 10
     WHEN event_type = 'cart' THEN 6 WHEN event_type = 'favorite' THEN 4
     WHEN event_type = 'browse' THEN 3 ELSE 1 END"""

_PARTS = f"""SELECT seq, user_id, aff,
       CASE WHEN aff = 'female' THEN w ELSE 0 END::BIGINT AS f,
       CASE WHEN aff = 'male' THEN w ELSE 0 END::BIGINT AS m,
       CASE WHEN aff = 'family' THEN w ELSE 0 END::BIGINT AS y,
       CASE WHEN aff IS NULL THEN 0 ELSE 1 END::BIGINT AS c
FROM (SELECT seq, user_id, {_AFFINITY} AS aff, {_WEIGHT_TENTHS} AS w
      FROM user_behavior WHERE user_id IS NOT NULL)"""

_LABEL = """CASE WHEN n < 3 OR f + m + y = 0 THEN 'unknown'
     WHEN 10 * y >= 3 * (f + m + y) AND 10 * abs(f - m) <= f + m + y THEN 'family'
     WHEN 10 * (f - m) > f + m + y THEN 'female'
     WHEN 10 * (m - f) > f + m + y THEN 'male'
     ELSE 'unknown' END AS gender,
CASE WHEN n < 3 OR f + m + y = 0 THEN NULL ELSE ((2000 * f + f + m + y) // (2 * (f + m + y))) / 1000.0 END AS female,
CASE WHEN n < 3 OR f + m + y = 0 THEN NULL ELSE ((2000 * m + f + m + y) // (2 * (f + m + y))) / 1000.0 END AS male,
CASE WHEN n < 3 OR f + m + y = 0 THEN NULL ELSE ((2000 * y + f + m + y) // (2 * (f + m + y))) / 1000.0 END AS family"""

_USER_SUMS = f"""SELECT user_id, SUM(f)::BIGINT AS f, SUM(m)::BIGINT AS m, SUM(y)::BIGINT AS y, SUM(c)::BIGINT AS n
FROM ({_PARTS}) GROUP BY user_id"""

BEHAVIOR_AFFINITY_SQL = f"""
SELECT seq, user_id, {_AFFINITY} AS affinity,
       CASE WHEN ({_AFFINITY}) IS NULL THEN NULL ELSE ({_WEIGHT_TENTHS}) / 10.0 END AS weight
FROM user_behavior"""

GENDER_STATS_SQL = f"""
SELECT user_id, SUM(f) / 10.0 AS female_score, SUM(m) / 10.0 AS male_score, SUM(y) / 10.0 AS family_score,
       COUNT(*) FILTER (WHERE aff = 'female') AS female_count,
       COUNT(*) FILTER (WHERE aff = 'male') AS male_count,
       COUNT(*) FILTER (WHERE aff = 'family') AS family_count,
       COUNT(*) FILTER (WHERE aff = 'other') AS other_count,
       COUNT(aff) AS total_count
FROM ({_PARTS}) GROUP BY user_id"""

GENDER_TAG_SQL = f"""
SELECT user_id, {_LABEL} FROM ({_USER_SUMS})"""

GENDER_CONFIDENCE_SQL = f"""
SELECT user_id,
       CASE WHEN n < 3 OR f + m + y = 0 THEN NULL
            ELSE ((2000 * (greatest(f, m, y) - (f + m + y - greatest(f, m, y) - least(f, m, y))) + f + m + y)
                  // (2 * (f + m + y))) / 1000.0 END AS confidence
FROM ({_USER_SUMS})"""

GENDER_LABEL_COUNTS_SQL = f"""
SELECT gender, female IS NULL AS cold_start, COUNT(*) AS users
FROM ({GENDER_TAG_SQL}) GROUP BY ALL"""

GENDER_TAG_HISTORY_SQL = f"""
SELECT seq, user_id, {_LABEL}
FROM (SELECT seq, user_id,
             SUM(f) OVER w AS f, SUM(m) OVER w AS m, SUM(y) OVER w AS y, SUM(c) OVER w AS n
      FROM ({_PARTS})
      WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

_JAVA_HASH = """(SELECT CASE WHEN r >= 2147483648 THEN r - 4294967296 ELSE r END
 FROM (SELECT list_reduce(list_transform(str_split(user_id, ''), lambda ch: unicode(ch)::BIGINT),
                          lambda acc, x: (acc * 31 + x) % 4294967296, 0::BIGINT) AS r))"""

_AGE_BAND = f"""['18-24','25-29','30-34','35-39','40-49','50以上'][(abs({_JAVA_HASH}) % 6) + 1]"""

AGE_GROUP_TAG_SQL = f"""
SELECT seq, user_id, {_AGE_BAND} AS age_group, 0.7::DOUBLE AS age_confidence
FROM user_behavior WHERE user_id IS NOT NULL"""

_RAW_BMI = """CASE WHEN height IS NOT NULL AND weight IS NOT NULL AND height > 0
     THEN weight / ((height / 100.0) * (height / 100.0)) END"""

_BMI_CLASS = """CASE WHEN raw IS NULL THEN NULL WHEN raw < 18.5 THEN '偏瘦' WHEN raw < 24 THEN '正常'
     WHEN raw < 28 THEN '偏胖' ELSE '肥胖' END"""

BODY_METRICS_TAG_SQL = f"""
SELECT seq, user_id, height, weight, floor(raw * 10 + 0.5) / 10 AS bmi, {_BMI_CLASS} AS bmi_category
FROM (SELECT *, {_RAW_BMI} AS raw FROM user_profiles WHERE user_id IS NOT NULL)"""

def _sign_of(b: str) -> str:
    """SQL zodiac sign of the birthday text column ``b``."""
    return f"""CASE WHEN {b} IS NULL OR NOT regexp_full_match({b}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          OR TRY_CAST(substr({b}, 1, 4) AS INT) < 1 OR TRY_CAST(substr({b}, 6, 2) AS INT) NOT BETWEEN 1 AND 12
          OR TRY_CAST(substr({b}, 9, 2) AS INT) NOT BETWEEN 1 AND 31 THEN '未知'
     ELSE (SELECT CASE WHEN md >= 1222 OR md <= 119 THEN '摩羯座' WHEN md <= 218 THEN '水瓶座'
                       WHEN md <= 320 THEN '双鱼座' WHEN md <= 419 THEN '白羊座' WHEN md <= 520 THEN '金牛座'
                       WHEN md <= 621 THEN '双子座' WHEN md <= 722 THEN '巨蟹座' WHEN md <= 822 THEN '狮子座'
                       WHEN md <= 922 THEN '处女座' WHEN md <= 1023 THEN '天秤座' WHEN md <= 1122 THEN '天蝎座'
                       ELSE '射手座' END
           FROM (SELECT TRY_CAST(substr({b}, 6, 2) AS INT) * 100 + TRY_CAST(substr({b}, 9, 2) AS INT) AS md)) END"""


CONSTELLATION_TAG_SQL = f"""
SELECT seq, user_id, birthday, {_sign_of('birthday')} AS constellation
FROM user_profiles WHERE user_id IS NOT NULL"""

ENGAGEMENT_SCORE_SQL = """
SELECT user_id,
       SUM(CASE lower(event_type) WHEN 'purchase' THEN 50 WHEN 'cart' THEN 30 WHEN 'favorite' THEN 20
                WHEN 'search' THEN 15 ELSE 10 END) / 100.0 AS score,
       COUNT(*) AS n_events
FROM user_behavior WHERE user_id IS NOT NULL GROUP BY user_id"""

SEGMENT_ENGAGEMENT_SQL = f"""
SELECT t.gender, {_AGE_BAND.replace('user_id', 't.user_id')} AS age_group, COUNT(*) AS users, AVG(e.score) AS avg_score
FROM ({GENDER_TAG_SQL}) t JOIN ({ENGAGEMENT_SCORE_SQL}) e ON t.user_id = e.user_id
GROUP BY ALL"""

COMPOSITE_SCORE_SQL = """
SELECT user_id,
       COALESCE(SUM(CASE WHEN score IS NULL THEN 0.0 ELSE score * CASE dimension
            WHEN 'category' THEN 0.3 WHEN 'brand' THEN 0.2 WHEN 'price' THEN 0.15 WHEN 'time' THEN 0.1
            WHEN 'search' THEN 0.1 WHEN 'social' THEN 0.1 WHEN 'device' THEN 0.05 ELSE 0.0 END END), 0.0) AS score
FROM dimension_scores WHERE user_id IS NOT NULL GROUP BY user_id"""

NORMALIZE_SCORE_SQL = f"""
WITH s AS ({COMPOSITE_SCORE_SQL}), b AS (SELECT min(score) AS lo, max(score) AS hi FROM s)
SELECT user_id, score, CASE WHEN hi = lo THEN 0.5 ELSE (score - lo) / (hi - lo) END AS normalized FROM s, b"""

WEIGHTED_AVERAGE_SQL = """
SELECT user_id, dimension,
       CASE WHEN SUM(weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) > 0
            THEN SUM(score * weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL)
                 / SUM(weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL)
            ELSE 0.0 END AS average
FROM dimension_scores WHERE user_id IS NOT NULL AND dimension IS NOT NULL GROUP BY user_id, dimension"""

SOURCE_WEIGHTED_PROFILE_SQL = """
WITH p AS (SELECT user_id, height, weight,
                  CASE data_source WHEN 'device' THEN 1.0 WHEN 'verified' THEN 0.9 WHEN 'recent_shopping' THEN 0.85
                       WHEN 'historical_shopping' THEN 0.7 WHEN 'customer_service' THEN 0.6 END AS t
           FROM user_profiles WHERE user_id IS NOT NULL)
SELECT user_id,
       SUM(t * height) FILTER (WHERE t IS NOT NULL AND height IS NOT NULL)
         / SUM(t) FILTER (WHERE t IS NOT NULL AND height IS NOT NULL) AS height,
       SUM(t * weight) FILTER (WHERE t IS NOT NULL AND weight IS NOT NULL)
         / SUM(t) FILTER (WHERE t IS NOT NULL AND weight IS NOT NULL) AS weight
FROM p GROUP BY user_id"""

_SNAPSHOT_BEHAVIOR = f"""
SELECT t.user_id, {_AGE_BAND.replace('user_id', 't.user_id')} AS age_group, 0.7::DOUBLE AS age_confidence,
       t.gender, t.female, t.male, t.family
FROM ({GENDER_TAG_SQL}) t"""

_SNAPSHOT_PROFILE = f"""
SELECT user_id,
       arg_max(height, seq) FILTER (WHERE height IS NOT NULL) AS height,
       arg_max(weight, seq) FILTER (WHERE weight IS NOT NULL) AS weight,
       floor(arg_max(raw, seq) FILTER (WHERE raw IS NOT NULL) * 10 + 0.5) / 10 AS bmi,
       arg_max({_BMI_CLASS}, seq) FILTER (WHERE raw IS NOT NULL) AS bmi_category,
       arg_max({_sign_of('birthday')}, seq) AS constellation,
       arg_max(birthday, seq) FILTER (WHERE birthday IS NOT NULL) AS birthday
FROM (SELECT *, {_RAW_BMI} AS raw FROM user_profiles WHERE user_id IS NOT NULL) GROUP BY user_id"""

USER_TAG_SNAPSHOT_SQL = f"""
SELECT COALESCE(b.user_id, p.user_id) AS user_id, b.age_group, b.age_confidence, b.gender, b.female, b.male, b.family,
       p.height, p.weight, p.bmi, p.bmi_category, p.constellation, p.birthday
FROM ({_SNAPSHOT_BEHAVIOR}) b FULL OUTER JOIN ({_SNAPSHOT_PROFILE}) p ON b.user_id = p.user_id"""

PROFILE_CLASS_COUNTS_SQL = f"""
WITH s AS ({USER_TAG_SNAPSHOT_SQL})
SELECT 'bmi_category' AS kind, bmi_category AS value, COUNT(*) AS users FROM s WHERE constellation IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'constellation', constellation, COUNT(*) FROM s WHERE constellation IS NOT NULL GROUP BY 2"""

TAG_KV_ROWS_SQL = f"""
WITH s AS ({USER_TAG_SNAPSHOT_SQL}),
f AS (
  SELECT user_id, 'age_group' AS field, age_group AS value FROM s
  UNION ALL SELECT user_id, 'age_confidence', age_confidence::VARCHAR FROM s
  UNION ALL SELECT user_id, 'gender', gender FROM s
  UNION ALL SELECT user_id, 'gender_scores',
        '{{"female":' || female::VARCHAR || ',"male":' || male::VARCHAR || ',"family":' || family::VARCHAR || '}}' FROM s
  UNION ALL SELECT user_id, 'height', height::VARCHAR FROM s
  UNION ALL SELECT user_id, 'weight', weight::VARCHAR FROM s
  UNION ALL SELECT user_id, 'bmi', bmi::VARCHAR FROM s
  UNION ALL SELECT user_id, 'bmi_category', bmi_category FROM s
  UNION ALL SELECT user_id, 'constellation', constellation FROM s
  UNION ALL SELECT user_id, 'birthday', birthday FROM s
  UNION ALL SELECT user_id, 'version', '1' FROM s)
SELECT 'user:tag:' || user_id AS key, field, value FROM f WHERE value IS NOT NULL"""
