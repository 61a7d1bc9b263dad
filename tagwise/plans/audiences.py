"""Jobs that pick shoppers: written audiences, look-alikes of a seed list, and those to be erased.

Each function takes a session and the tables folder and returns a
DataFrame.  Reference SQL for the test suite stands below them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import erasure, lookalikes, selection
from tagwise.plans.commerce import USER_PROFILE_WIDE_SQL, user_profile_wide
from tagwise.session import new_work_dir, write_shared
from tagwise.sources.tables import read_table

AUDIENCES = (
    ("young_women", "gender", "=", "female"),
    ("young_women", "age_group", "=", "18-24"),
    ("young_women", "age_group", "=", "25-29"),
    ("big_spenders", "revenue", ">=", 5000),
    ("quiet_spenders", "revenue", ">=", 3000),
    ("quiet_spenders", "score", "<", 1),
)
SEED_CATEGORY = "厨房电器"
ERASED_USERS = ("U0000999999", "U0001000000", "U0001000001")
USER_TABLES = (
    "user_behavior", "behavior_messages", "user_profiles", "shop_users", "order_lines",
    "device_lines", "app_events", "order_comments", "dimension_scores", "user_vectors",
)


def audience_selection(spark: SparkSession, tables_dir: str, conditions=AUDIENCES, out_dir: str | None = None) -> DataFrame:
    """The shoppers of each audience, from the id lists written to ``out_dir`` (default: a new shared folder)."""
    chosen = selection.select_audiences(user_profile_wide(spark, tables_dir), conditions)
    folder = out_dir or new_work_dir(spark, "audiences")
    selection.write_id_lists(chosen, folder)
    return selection.read_id_lists(spark, folder)


def lookalike_audience(spark: SparkSession, tables_dir: str, category: str = SEED_CATEGORY, seed: DataFrame | None = None) -> DataFrame:
    """Everyone off the seed list, the likest first; by default every other buyer of the category is the seed."""
    behavior = read_table(spark, tables_dir, "user_behavior")
    return lookalikes.lookalike_audience(behavior, lookalikes.every_other_buyer(behavior, category) if seed is None else seed, category)


def lookalike_hits(spark: SparkSession, tables_dir: str, category: str = SEED_CATEGORY) -> DataFrame:
    """How many of the buyers left off the seed list the ranking finds, and how many mere activity does."""
    ranked = write_shared(lookalike_audience(spark, tables_dir, category), "lookalikes")
    return lookalikes.lookalike_hits(ranked, read_table(spark, tables_dir, "user_behavior"), category)


def erase_users(spark: SparkSession, tables_dir: str, user_ids=ERASED_USERS, out_dir: str | None = None) -> DataFrame:
    """Removed and kept rows of every table, written anew to ``out_dir`` (default: a new shared folder)."""
    tables = {name: read_table(spark, tables_dir, name) for name in USER_TABLES}
    return erasure.erase_users(tables, tables["app_events"], list(user_ids), out_dir or new_work_dir(spark, "after-erasure"))


AUDIENCE_SELECTION_SQL = f"""
WITH p AS ({USER_PROFILE_WIDE_SQL})
SELECT 'young_women' AS audience, user_id FROM p WHERE gender = 'female' AND age_group IN ('18-24', '25-29')
UNION ALL SELECT 'big_spenders', user_id FROM p WHERE revenue >= 5000
UNION ALL SELECT 'quiet_spenders', user_id FROM p WHERE revenue >= 3000 AND score < 1
"""

# every row as JSON text, where a name still has no letter or digit beside it unless an escape sequence ends there
ERASED_ROWS_SQL = """
WITH erased AS (SELECT unnest(['U0000999999', 'U0001000000', 'U0001000001']) AS name),
names AS (
  SELECT name FROM erased UNION
  SELECT userkey FROM app_events WHERE userkey <> '' AND user_id IS NOT NULL
  GROUP BY 1 HAVING bool_and(user_id IN (SELECT name FROM erased))
), pattern AS (SELECT '(^|[^A-Za-z0-9])(' || string_agg(name, '|') || ')([^A-Za-z0-9]|$)' AS p FROM names)
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept "
    f"FROM (SELECT regexp_matches(to_json(t)::VARCHAR, (SELECT p FROM pattern)) AS gone FROM {t} t)"
    for t in USER_TABLES
)
