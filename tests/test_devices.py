"""Device lines are parsed a fixed number of times, not once per value.  The line is made up for the test."""

import json

from tagwise.functions import rules
from tagwise.sources.devices import parse_device_lines


def test_a_line_is_not_parsed_again_for_each_value(spark):
    line = json.dumps({k: "1.5e" for k in rules.DEVICE_KEYS}).replace('"net": "1.5e"', '"net": 1.10')
    parsed = parse_device_lines(spark.createDataFrame([("a", 1, line)], "object_path string, line_no int, line string"))
    row = parsed.first()
    assert (row.net, row.ip, row.reject_reason) == ("1.10", "1.5e", None)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") < len(rules.DEVICE_KEYS)
