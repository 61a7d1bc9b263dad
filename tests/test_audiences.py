"""Audiences, look-alikes, erasure and carts against plain versions.  Hand-written rows are made up for the test."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import ODD, SF, assert_same, rows_of_spark
from tagwise.operators.erasure import erase_users, mentions
from tagwise.operators.lookalikes import lookalike_audience
from tagwise.operators.numbering import numbered
from tagwise.operators.selection import ConditionRefused, audience_tests, select_audiences
from tagwise.plans import audiences as A
from tagwise.session import new_work_dir
from tagwise.sources.tables import read_table
from tagwise.streaming.carts import CART_OUTCOMES_SQL, current_carts, start_cart_job

DIRS = pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])


@DIRS
def test_audiences_match_sql(spark, tables_dir):
    assert_same(A.audience_selection(spark, tables_dir), A.AUDIENCE_SELECTION_SQL, tables_dir)


def test_conditions_of_one_audience(spark):
    profiles = spark.createDataFrame(
        [("a", "female", 0.99, Decimal("3000.00")), ("b", "Female", 1.0, Decimal("3000.01")), ("c", None, None, None), ("d", "male", 0.1, Decimal("9.99"))],
        "user_id string, gender string, score double, revenue decimal(28,2)",
    )

    def chosen(*conditions):
        return {(r.audience, r.user_id) for r in select_audiences(profiles, conditions).collect()}

    rich, calm = ("x y/ü", "revenue", ">=", "3000.001"), ("x y/ü", "score", "<", 1e300)
    assert chosen(rich) == chosen(calm, rich, rich) == {("x y/ü", "b")}
    assert chosen(("1", "revenue", "<", 10), ("1", "gender", "=", "male"), ("1", "gender", "=", "female"), ("2", "score", ">=", 0.99)) == {("1", "d"), ("2", "a"), ("2", "b")}
    assert chosen(("all", "revenue", "<", 10**400)) == {("all", u) for u in "abd"} and chosen() == set()


@pytest.mark.parametrize(
    "condition",
    [("a", "uname", "=", "x"), ("a", "gender", ">=", "x"), ("a", "score", "=", 1), ("a", "score", "<", "much"), ("a", "revenue", "<", math.nan), ("a", "revenue", "<", None),
     ("a", "revenue", "<", True), ("a", "gender", "=", None), ("", "gender", "=", "male")],
)
def test_refused_before_anything_is_written(spark, condition):
    folder = new_work_dir(spark, "refused")
    with pytest.raises(ConditionRefused):
        A.audience_selection(spark, SF, [("b", "gender", "=", "male"), condition], folder)
    with pytest.raises(ConditionRefused):
        audience_tests([condition])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)


def test_numbers_follow_the_order(spark):
    rows = numbered(spark.range(1000).repartition(7), [F.desc("id")], "place").collect()
    assert {r.id: r.place for r in rows} == {k: 1000 - k for k in range(1000)}
    assert numbered(spark.range(0), [F.col("id")], "place").count() == 0


@DIRS
def test_everyone_else_is_ranked_once(spark, tables_dir):
    ranked = A.lookalike_audience(spark, tables_dir).collect()
    events = read_table(spark, tables_dir, "user_behavior").filter("user_id IS NOT NULL")
    buyers = sorted(r.user_id for r in events.filter("event_type = 'purchase' AND category = '厨房电器'").select("user_id").distinct().collect())
    assert {r.user_id for r in ranked} == {r.user_id for r in events.select("user_id").distinct().collect()} - set(buyers[::2])
    assert sorted(r.rank for r in ranked) == list(range(1, len(ranked) + 1))
    assert [r.score for r in sorted(ranked, key=lambda r: r.rank)] == sorted((r.score for r in ranked), reverse=True)
    hits = A.lookalike_hits(spark, tables_dir).first()
    best = {r.user_id for r in ranked if r.rank <= math.ceil(len(ranked) / 10)}
    assert (hits.users, hits.hidden_buyers, hits.found_by_model) == (len(ranked), len(buyers[1::2]), len(best & set(buyers)))


def test_likes_of_the_seed_rank_before_the_busy(spark):
    # cooks buy pans and pots, gamers do more of everything else
    rows = [(f"{kind}{k:03d}", "browse", c) for kind, cats, n in (("cook", ["pan", "pot"], 2), ("gamer", ["game", "pad"], 6)) for k in range(60) for c in cats * (n + k % 3)]
    events = spark.createDataFrame([*rows, (None, "browse", "pan"), ("silent", "browse", None), ("own", "purchase", "oven")], "user_id string, event_type string, category string")
    seed = spark.createDataFrame([(f"cook{k:03d}",) for k in range(0, 60, 2)], "user_id string")
    ranked = {r.user_id: r.rank for r in lookalike_audience(events, seed, "oven").collect()}
    assert len(ranked) == 92 and {u for u, r in ranked.items() if r <= 30} == {f"cook{k:03d}" for k in range(1, 60, 2)}
    assert {r.score for r in lookalike_audience(events, seed.limit(0), "oven").collect()} == {0.0}


@DIRS
def test_erased_rows_match_sql(spark, tables_dir):
    folder = new_work_dir(spark, "erased")
    assert_same(A.erase_users(spark, tables_dir, out_dir=folder), A.ERASED_ROWS_SQL, tables_dir)
    again = A.erase_users(spark, folder).collect()
    assert len(again) == 10 and all(r.removed == 0 for r in again)


def test_names_stand_alone_in_any_text(spark):
    texts = {"U1": 1, "xU1": 0, "U12": 0, "éU1é": 1, '{"u":"U1"}': 1, "u1": 0, "k-1": 1, "k-12": 0, "ak-1": 0, "k 1": 0, "(k-1)": 1, "_U1_": 1, "--": 0, "": 0, None: 0}
    schema = "n int, s string, a array<string>, m map<string,array<string>>, t struct<`x.y`: array<struct<z: string>>>, `odd.name` string"
    rows = []
    for n, text in enumerate(texts):
        rows += [(n, text, None, None, None, None), (n, "", [None, text], None, None, None), (n, None, [], {"k": [text]}, None, None), (n, None, None, None, ([None, (text,)],), None), (n, None, None, None, None, text)]
        rows += [(n, None, None, {text: None}, None, None)] if text is not None else []
    table = spark.createDataFrame(rows, schema).coalesce(1).persist()
    for names in (["U1", "k-1"], ["U1", "k-1", *[f"other{k}" for k in range(30)]]):
        found = [r.n for r in table.filter(mentions(table.schema, names)).collect()]
        assert found == [r[0] for r in rows if list(texts.values())[r[0]]]
    line = spark.createDataFrame([], "s string").schema
    assert spark.createDataFrame([("a.-.b",), ("a-b",)], "s string").filter(mentions(line, [".-."])).count() == 0
    assert spark.createDataFrame([(" .-. ",), ("a-b",)], "s string").filter(mentions(line, [".-."])).count() == 1


def test_shared_devices_stay_and_blocks_find_all(spark):
    events = spark.createDataFrame([("u", f"k{n}") for n in range(25)] + [("u", "shared"), ("v", "shared"), (None, "k3"), ("u", ""), ("v", None)], "user_id string, userkey string")
    reports = spark.createDataFrame([(f'{{"userkey": "k{n}"}}',) for n in range(30)] + [("shared",), ("shared",), (None,)], "line string")
    found = erase_users({"events": events, "reports": reports}, events, ["u"], new_work_dir(spark, "erased"), names_at_once=4)
    assert rows_of_spark(found) == [("events", 28, 2), ("reports", 25, 8)]
    with pytest.raises(ValueError):
        erase_users({}, events, [""], new_work_dir(spark, "erased"))


EVENTS = "seq long, user_id string, event_type string, category string, event_ts string"
HOUR = 3_600_000


def _carts_after(spark, batches):
    """Outcomes after each batch, and how many rows the last one wrote."""
    source, out, state, checkpoint = (new_work_dir(spark, f"carts-{n}") for n in ("in", "out", "state", "ck"))
    found = []
    for number, rows in enumerate(batches):
        spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], EVENTS).coalesce(1).write.parquet(f"{source}/f{number}")
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", "1").parquet(f"{source}/f*")
        start_cart_job(stream, out, state, checkpoint).awaitTermination()
        found.append({(r.user_id, r.cart_time): (r.purchase_time, r.status) for r in current_carts(spark, out).collect()})
    return found, spark.read.parquet(f"{out}/batch_id={len(batches) - 1}").count()


def test_carts_change_with_late_purchases(spark):
    def at(hours, ms=0):
        return str(1_790_000_000_000 + round(hours * HOUR) + ms)

    def time(hours):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(at(hours)))

    batches = [
        [("u", "cart", "c", at(0)), ("u", "cart", "c", at(0)), ("v", "cart", "c", at(1)), ("u", "purchase", "d", at(2)), ("w", "cart", "c", None)],
        [(None, "browse", None, at(24))],  # exactly a day later: still open
        [("x", "browse", None, at(24, 1))],
        [("u", "purchase", "c", at(24)), ("v", "purchase", "c", at(25, 1)), ("v", "purchase", "c", at(0.5))],
        [("u", "purchase", "c", at(3)), ("u", "cart", "c", at(-40))],
        [("x", "browse", None, "soon")],
    ]
    found, last = _carts_after(spark, batches)
    u, v, old = ("u", time(0)), ("v", time(1)), ("u", time(-40))
    assert found[0] == found[1] == {u: (None, "open"), v: (None, "open")}
    assert found[2] == {u: (None, "abandoned"), v: (None, "open")}
    assert found[3] == {u: (time(24), "bought"), v: (None, "abandoned")}
    assert found[4] == found[5] == {u: (time(3), "bought"), v: (None, "abandoned"), old: (None, "abandoned")}
    assert last == 0


@DIRS
def test_carts_match_sql_in_one_batch(spark, tables_dir):
    source, out = new_work_dir(spark, "behavior"), new_work_dir(spark, "carts")
    events = read_table(spark, tables_dir, "user_behavior")
    events.write.parquet(source)
    start_cart_job(spark.readStream.schema(events.schema).parquet(source), out, new_work_dir(spark, "state"), new_work_dir(spark, "ck")).awaitTermination()
    assert_same(current_carts(spark, out), CART_OUTCOMES_SQL, tables_dir)
