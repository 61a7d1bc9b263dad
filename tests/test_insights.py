"""Order, payment, comment and tag insights against plain versions.  Hand-written rows are made up for the test."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comparing import ODD, SF, assert_same
from tagwise.operators.periods import validity_periods
from tagwise.operators.running import value_after, value_before
from tagwise.operators.screening import clean_words, read_words, screen_text
from tagwise.plans import insights as I
from tagwise.plans.profiling import tag_kv_rows
from tagwise.session import new_work_dir
from tagwise.streaming.order_payments import current_orders, start_order_payment_job

DIRS = pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])


@DIRS
@pytest.mark.parametrize("name", ["new_device_payments", "bought_together_products"])
def test_matches_sql(spark, tables_dir, name):
    assert_same(getattr(I, name)(spark, tables_dir), getattr(I, f"{name.upper()}_SQL"), tables_dir)


@pytest.mark.parametrize("width", [5, 40])
def test_value_before_across_chunks(spark, width):
    rows = [(k % 3, k * 7, f"v{k}") for k in range(60)]
    df = spark.createDataFrame([*rows, (None, 1, "no key"), (1, None, "no place")], "k int, at long, v string")
    found = value_before(df, ["k"], "at", "v", "was", chunk_width=width).collect()
    assert {r.v: r.was for r in found} == {f"v{k}": f"v{k - 3}" if k > 2 else None for k in range(60)}
    found = value_after(df, ["k"], "at", "v", "next", chunk_width=width).collect()
    assert {r.v: r.next for r in found} == {f"v{k}": f"v{k + 3}" if k < 57 else None for k in range(60)}


@pytest.mark.parametrize("width", [None, 5])
def test_periods_equal_runs_of_values(spark, width):
    values = {("u", "a"): "xxyyyxzz", ("u", "b"): "x", ("hot", "a"): "xy" * 40 + "z" * 30}
    # wide gaps between writes put neighbours into different chunks
    rows = [(u, t, (k * 30_011 if u == "hot" else k), v) for (u, t), text in values.items() for k, v in enumerate(text)]
    found = {(r.user_id, r.tag, r.from_seq): (r.value, r.to_seq, r.writes) for r in validity_periods(spark.createDataFrame(rows, "user_id string, tag string, seq long, value string"), width).collect()}
    want = {}
    for (u, t), _ in values.items():
        runs = [(v, list(run)) for v, run in groupby([r for r in rows if r[:2] == (u, t)], key=lambda r: r[3])]
        for (v, run), after in zip(runs, [*runs[1:], None]):
            want[u, t, run[0][2]] = (v, after and after[1][0][2], len(run))
    assert found == want


def test_tag_writes_are_shuffled_once(spark):
    writes = spark.range(1000).selectExpr("string(id % 100) AS user_id", "'a' AS tag", "id AS seq", "string(id % 7) AS value")
    plan = validity_periods(writes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_repeated_writes_open_one_period(spark):
    rows = [("u", "a", seq, value) for seq, value in [(1, "x"), (1, "x"), (2, "y"), (2, "y"), (3, "x")]]
    found = validity_periods(spark.createDataFrame(rows, "user_id string, tag string, seq long, value string")).collect()
    assert sorted((r.value, r.from_seq, r.to_seq, r.writes) for r in found) == [("x", 1, 2, 2), ("x", 3, None, 1), ("y", 2, 3, 2)]


def test_open_periods_are_the_tags_in_the_store(spark):
    current = I.tag_validity_periods(spark, ODD).filter("to_seq IS NULL").collect()
    stored = {(r.key, r.field): r.value for r in tag_kv_rows(spark, ODD).filter("field <> 'version'").collect()}
    assert {(f"user:tag:{r.user_id}", r.tag): r.value for r in current} == stored and len(current) == len(stored)


@given(st.text("aAbB一*", max_size=12), st.lists(st.text("aAb一 ", max_size=3), max_size=5))
def test_screening_equals_a_search_for_every_word(text, words):
    listed, lower = clean_words(words), text.replace("A", "a").replace("B", "b")
    masked, found = list(text), set()
    for w in {w.strip().replace("A", "a") for w in words} - {""}:
        for k in range(len(text)):
            if lower.startswith(w, k):
                masked[k : k + len(w)] = "*" * len(w)
                found.add(w)
    assert (screen_text(text, listed) if listed else None) == ((sorted(found), "".join(masked)) if found else None)


def test_word_list_file_and_comments(spark):
    path = new_work_dir(spark, "words")
    spark.createDataFrame([(" Late ",), ("",), ("面料一般",), ("一般",), ("late",)], "value string").coalesce(1).write.text(path)
    assert read_words(spark, path) == ("late", "一般", "面料一般")
    assert screen_text("Late, 面料一般", read_words(spark, path)) == (["late", "一般", "面料一般"], "****, ****")
    for found in (I.comment_word_screen(spark, SF), I.comment_word_screen(spark, SF, path)):
        rows = found.collect()
        assert rows and all(r.words and "*" in r.masked_comment and "一般" not in r.masked_comment for r in rows)


def test_named_categories_beat_the_most_purchased_ones(spark):
    named = I.next_purchase_categories(spark, SF).collect()
    by_user = {}
    for r in sorted(named, key=lambda r: r.rank):
        by_user.setdefault(r.user_id, []).append(r)
    assert all([r.rank for r in rows] == [1, 2, 3] and len({r.category for r in rows}) == 3 for rows in by_user.values())
    assert all(a.score >= b.score for rows in by_user.values() for a, b in zip(rows, rows[1:]))
    shares = I.next_purchase_hit_shares(spark, SF).first()
    assert shares.users >= 100 and shares.model_share >= 1.5 * shares.popular_share
    assert I.next_purchase_categories(spark, SF, "1900-01-01 00:00:00").count() == 0


def test_payments_before_and_after_their_order(spark):
    lines, events = "order_id string, line_no int, created_ts double", "order_id string, log_type string, ts double"
    a, b, out, ck = (new_work_dir(spark, n) for n in ("lines", "events", "paid", "ck"))
    spark.createDataFrame([("early", 1, 1.79e9), ("early", 1, 1.79e9), ("never", 1, 1.79e9)], lines).coalesce(1).write.parquet(f"{a}/f0")
    spark.createDataFrame([("late", "payment", 1.78e9), ("none", "payment", 1.0), (None, "payment", 1.0)], events).coalesce(1).write.parquet(f"{b}/f0")

    def run():
        streams = [spark.readStream.schema(s).parquet(f"{p}/f*") for s, p in ((lines, a), (events, b))]
        query = start_order_payment_job(*streams, out, ck)
        query.awaitTermination()
        return {r.order_id: (r.lines, r.payments, r.paid_time and r.paid_time.timestamp()) for r in current_orders(spark, out).collect()}

    assert run() == {"early": (1, 0, None), "never": (1, 0, None)}
    spark.createDataFrame([("late", 2, 1.79e12), ("early", 2, 1.79e9)], lines).coalesce(1).write.parquet(f"{a}/f1")
    spark.createDataFrame([("early", "payment", 1.7901e9), ("early", "payment", 1.7902e9), ("early", "search", 5.0)], events).coalesce(1).write.parquet(f"{b}/f1")
    assert run() == {"early": (2, 2, 1.7901e9), "never": (1, 0, None), "late": (1, 1, 1.78e9)}
