"""The batch tag union carries exactly the four taggers' outputs."""

import pytest
from pyspark.sql import functions as F

from comparing import ODD, SF, rows_of_spark
from tagwise.plans import profiling as P


@pytest.mark.parametrize("d", [SF, ODD], ids=["sf0.01", "odd"])
def test_tag_union_batch_equals_the_taggers(spark, d):
    u = P.tag_union_batch(spark, d)
    assert u.columns == ["tagger", "seq", "user_id", "tags", "version"]

    def part(name, *fields):
        e = u.filter(F.col("tagger") == name)
        return e.select("seq", "user_id", *[F.col("tags")[f].alias(f) for f in fields])

    age = P.age_group_tag(spark, d).select("seq", "user_id", "age_group", F.col("age_confidence").cast("string"))
    assert rows_of_spark(part("age", "age_group", "age_confidence")) == rows_of_spark(age)

    hist = P.gender_tag_history(spark, d)
    scores = F.when(F.col("female").isNotNull(), F.to_json(F.struct("female", "male", "family")))
    assert rows_of_spark(part("gender", "gender", "gender_scores")) == rows_of_spark(
        hist.select("seq", "user_id", "gender", scores)
    )

    body = P.body_metrics_tag(spark, d).select(
        "seq", "user_id", *[F.col(c).cast("string") for c in ("height", "weight", "bmi")], "bmi_category"
    )
    assert rows_of_spark(part("body", "height", "weight", "bmi", "bmi_category")) == rows_of_spark(body)

    zodiac = P.constellation_tag(spark, d).select("seq", "user_id", "constellation", "birthday")
    assert rows_of_spark(part("zodiac", "constellation", "birthday")) == rows_of_spark(zodiac)
    assert u.count() == age.count() + hist.count() + body.count() + zodiac.count()
