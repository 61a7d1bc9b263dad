"""Malformed payloads, made up for the test, against rows written out by hand."""

from pyspark.sql import functions as F

from tagwise.functions.columns import epoch_millis_text_to_timestamp
from tagwise.operators.orders import comment_text
from tagwise.operators.scoring import composite_score, normalize_score
from tagwise.sources.behavior import decode_payload
from tagwise.sources.devices import parse_device_lines


def test_payloads_must_be_one_json_object_with_a_decimal_price(spark):
    good, bad = '{"userId":"u1","price":"1.5"}', "parse_error"
    cases = {good: "u1", good + " trailing": bad, good + good: bad, "{'userId':'u1'}": bad, '{"userId":"u1","price":"NaN"}': bad, '{"userId":"u1","price":"12d"}': bad}
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    found = {r.v: r.user_id for r in rows.select("v", *decode_payload(F.col("v"))).collect()}
    assert found.pop(good) == "u1"
    assert len(set(found.values())) == 1 and "u1" not in found.values()


def test_payloads_with_a_stray_bracket_or_comma_are_errors(spark):
    good = '{"userId":"x"}'
    rows = spark.createDataFrame([(v,) for v in [good, f" {good}\n", good + "]", "[" + good, good + ",", f"[{good}]", "]" + good]], "v string")
    assert [r[0] for r in rows.select(decode_payload(F.col("v"))[0]).collect()] == ["x", "x"] + ["parse_error"] * 5


def test_numbers_become_integer_text_and_strings_stay(spark):
    cases = {
        '{"userId":1.79e12,"timestamp":1.0}': ("1790000000000", "1"), '{"userId":12,"timestamp":1790000000123}': ("12", "1790000000123"),
        '{"userId":"1.0","timestamp":"1e5"}': ("1.0", "1e5"), '{"userId":"a \\" 1.5","timestamp":-2.0}': ('a " 1.5', "-2"), '{"userId":null}': (None, None),
    }
    rows = spark.createDataFrame([(v,) for v in cases], "v string")
    found = rows.select("v", *decode_payload(F.col("v"))).collect()
    assert {r.v: (r.user_id, r.event_ts) for r in found} == cases


def test_device_numbers_keep_their_text(spark):
    values = {"1.10": "1.10", "1e5": "1e5", "7": "7", '"1.10"': "1.10", '["1.5"]': '["1.5"]', '{"a":1.5}': '{"a":1.5}', "null": None, '"x 2.5e3"': "x 2.5e3"}
    rows = spark.createDataFrame([("o", k, f'{{"n": 3.50, "ip": {v}, "net":"1.0"}}') for k, v in enumerate(values)], "object_path string, line_no int, line string")
    found = parse_device_lines(rows, ["ip", "net"]).orderBy("line_no").collect()
    assert [(r.ip, r.net, r.reject_reason) for r in found] == [(v, "1.0", None) for v in values.values()]


def test_device_lines_with_trailing_text_or_single_quotes_are_rejected(spark):
    rows = spark.createDataFrame([("o", 1, '{"ip":"1"} x'), ("o", 2, "{'ip':'1'}"), ("o", 3, '{"ip":"1"}')], "object_path string, line_no int, line string")
    found = [r.reject_reason for r in parse_device_lines(rows, ["ip"]).orderBy("line_no").collect()]
    assert found == ["not_a_json_object", "not_a_json_object", None]


def test_replies_with_trailing_text_stay_unchanged(spark):
    rows = spark.createDataFrame([('{"user_comment":"ok"} extra',), ('{"user_comment":"ok"}',)], "r string")
    assert [r[0] for r in rows.select(comment_text(F.col("r"))).collect()] == ['{"user_comment":"ok"} extra', "ok"]


def test_times_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999",), ("0",), ("x",)], "t string")
    assert [r[0] is None for r in rows.select(epoch_millis_text_to_timestamp("t")).collect()] == [True, False, True]


def test_equal_scores_in_another_order_normalize_to_one_half(spark):
    parts = [0.1, 0.2, 0.3]
    rows = [("a", "category", p) for p in parts] + [("b", "category", p) for p in reversed(parts)]
    scored = composite_score(spark.createDataFrame(rows, "user_id string, dimension string, score double"))
    assert [r.normalized for r in normalize_score(scored).collect()] == [0.5, 0.5]
