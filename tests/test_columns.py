"""Text expressions read each text once and agree with a plain computation.  The texts are made up."""

from pyspark.sql import functions as F

from tagwise.functions.columns import java_string_hash, zodiac_sign


def test_string_hash_counts_utf16_units(spark):
    texts = ["", "U0001000539", "é中", "a😀b", "x" * 50]

    def want(text):
        h, units = 0, text.encode("utf-16-be")
        for k in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[k : k + 2], "big")) & 0xFFFFFFFF
        return h - (h >> 31 << 32)

    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", java_string_hash("t").alias("h")).collect()
    assert {r.t: r.h for r in rows} == {t: want(t) for t in texts} | {None: None}


def test_birthdays_are_matched_once_and_not_per_sign(spark):
    df = spark.createDataFrame([("1990-01-19",), ("1990-12-22",), ("1990-02-31",), ("0000-05-05",), (None,)], "b string")
    signs = df.select(zodiac_sign(F.col("b")).alias("s"))
    assert [r.s for r in signs.collect()] == ["摩羯座", "摩羯座", "双鱼座", "未知", "未知"]
    plan = signs._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") + plan.count("regexp") == 1
