"""The comment feed, checked appends and the CSV user dump, on rows built here.

Replies, names and phone numbers below are made up for the tests."""

import json
from datetime import datetime

import pandas as pd
import pytest

from tagwise.operators import comments
from tagwise.sinks.tables import AppendRefused, checked_append
from tagwise.sources.user_dump import read_user_dump, write_user_dump
from tagwise.session import new_work_dir

LINES_SCHEMA = "order_id string, line_no int, user_id string, product_id string, sale_num int, created_ts bigint"
COMMENTS_SCHEMA = "id bigint, order_id string, user_id string, user_comment string, ds string, ts bigint"


def _fake_replies():
    """Made-up model replies: JSON for most orders, plain text for o4.  Built
    inside a function so Spark ships it by value to the Python workers."""

    def reply(prompts: pd.Series) -> pd.Series:
        out = []
        for p in prompts:
            order = p.split("order ")[1].split(".")[0]
            out.append("plain words" if order == "o4" else json.dumps({"user_comment": f"好评 {order}"}, ensure_ascii=False))
        return pd.Series(out)

    return reply


def _setup(spark):
    lines = spark.createDataFrame(
        [
            ("o1", 1, "u1", "p", 1, 1), ("o1", 2, "u1", "p", 1, 1), ("o2", 1, "u1", "p", 1, 1),
            ("o3", 1, "u2", "p", 1, 1), ("o4", 1, "u3", "p", 1, 1), ("o4", 1, "u3", "p", 1, 1),
            ("o5", 1, None, "p", 1, 1), ("o6", 1, "u6", "p", 1, 1),
        ],
        LINES_SCHEMA,
    )
    table = new_work_dir(spark, "comments")
    spark.createDataFrame([(7, "o1", "u9", "ok", "2026-01-01 00:00:00", 1)], COMMENTS_SCHEMA).write.parquet(table)
    return lines, table


def test_comment_feed_appends_one_comment_per_uncommented_order(spark):
    lines, table = _setup(spark)
    comments.comment_feed(lines, table, _fake_replies(), now_ms=1767225600000)
    got = {r.order_id: r for r in spark.read.parquet(table).collect()}
    # o1 has a comment; every other order gets one
    assert set(got) == {"o1", "o2", "o3", "o4", "o5", "o6"}
    assert got["o1"].user_comment == "ok"
    assert got["o2"].user_comment == "好评 o2"
    assert got["o4"].user_comment == "plain words"
    assert got["o5"].user_id is None
    new_ids = [got[o].id for o in ("o2", "o3", "o4", "o5", "o6")]
    assert len(set(new_ids)) == 5 and min(new_ids) > 7
    assert {got[o].ds for o in ("o2", "o3")} == {"2026-01-01 00:00:00"}
    assert {got[o].ts for o in ("o2", "o3")} == {1767225600000}
    # a second run finds nothing left to comment on
    again = comments.comment_feed(lines, table, _fake_replies(), now_ms=1767225600000)
    assert again.count() == 0
    assert spark.read.parquet(table).count() == 6


def test_comment_feed_sample(spark):
    lines, table = _setup(spark)
    comments.comment_feed(lines, table, _fake_replies(), sample_size=2, seed=5, now_ms=0)
    assert spark.read.parquet(table).count() == 3


def test_ask_model_keeps_every_row_in_small_batches(spark):
    req = spark.createDataFrame([(f"o{i}", "u", f"order o{i}.") for i in range(101)], "order_id string, user_id string, prompt string")
    def echo(prompts):
        assert len(prompts) <= 7
        return prompts.str.upper()

    got = comments.ask_model(req.repartition(3), echo, batch_rows=7).collect()
    assert sorted(r.order_id for r in got) == sorted(f"o{i}" for i in range(101))
    assert all(r.reply == f"ORDER {r.order_id.upper()}." for r in got)


def test_checked_append_refusals(spark):
    target = new_work_dir(spark, "target")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(target)
    rows = spark.createDataFrame([(2, "b", 9)], "k int, v string, extra int")
    with pytest.raises(AppendRefused):
        checked_append(rows, "", ["k"])
    with pytest.raises(AppendRefused):
        checked_append(rows, target, ["k", "extra"])
    with pytest.raises(AppendRefused):
        checked_append(rows.limit(0), target, ["k"])
    checked_append(rows, target, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, "a"), (2, None)]


def test_user_dump_round_trip_keeps_text(spark):
    rows = [
        (1, "U0000000001", "张三, Jr.", "0123456789", "1990-02-30", 1, 'say "hi"\nsecond line', datetime(2025, 1, 2, 3, 4, 5, 678901)),
        (2, "U0000000002", "", "+86 13800000000", " 1990-01-01", 0, None, datetime(2025, 1, 1)),
        (3, "U0000000003", None, "000", "1990-01-01\n", None, "  padded  ", None),
        (4, "U0000000004", "emoji 😀", "", "", 2, ",", datetime(1970, 1, 1)),
    ]
    schema = "id bigint, user_id string, uname string, phone_num string, birthday string, gender int, address string, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    path = new_work_dir(spark, "dump")
    write_user_dump(df.repartition(2), path)
    back = read_user_dump(spark, path)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
