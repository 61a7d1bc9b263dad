"""Audiences by written conditions on shopper profiles."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal, InvalidOperation
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_FIELDS = ("age_group", "gender", "bmi_category", "constellation")
NUMBER_FIELDS = ("score", "revenue")
Condition = tuple[str, str, str, object]


class ConditionRefused(ValueError):
    """A condition that no audience can be selected by."""


def _bound(field: str, value: object) -> float | Decimal:
    """A bound as a number of the field's type; revenue is in whole cents, so its bounds are rounded up to one."""
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        number = Decimal("NaN")
    if not number.is_finite():
        raise ConditionRefused(f"{field} needs a number, not {value!r}")
    if field == "score":
        return float(number)
    most = Decimal(10) ** 25  # beyond any revenue
    return Decimal(math.ceil(Fraction(max(-most, min(most, number))) * 100)).scaleb(-2)


def audience_tests(conditions: Iterable[Condition]) -> dict[str, Column]:
    """One test per audience from (audience, field, op, value); raises ``ConditionRefused`` on the first unusable one.

    Values of one text field are alternatives; everything else has to hold together.
    """
    texts, bounds = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for audience, field, op, value in conditions:
        if not isinstance(audience, str) or not audience:
            raise ConditionRefused(f"an audience needs a name, not {audience!r}")
        if field in TEXT_FIELDS and op == "=" and isinstance(value, str):
            texts[audience][field].add(value)
        elif field in NUMBER_FIELDS and op in (">=", "<"):
            column, bound = F.col(field), F.lit(_bound(field, value))
            bounds[audience].append(column >= bound if op == ">=" else column < bound)
        else:
            raise ConditionRefused(f"unknown condition {field!r} {op!r} {value!r}")
    names = sorted(texts.keys() | bounds.keys())
    return {a: reduce(and_, bounds[a] + [F.col(f).isin(sorted(values)) for f, values in texts[a].items()]) for a in names}


def select_audiences(profiles: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    """A row per audience and shopper in it, from one pass over the profiles."""
    fitting = [F.when(test, name) for name, test in audience_tests(conditions).items()]
    return profiles.select(F.explode(F.array_compact(F.array(*fitting).cast("array<string>"))).alias("audience"), "user_id")


def write_id_lists(audiences: DataFrame, folder: str) -> None:
    """One list of shopper ids per audience, in ``folder/audience=<name>``."""
    audiences.write.partitionBy("audience").parquet(folder)


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("user_id string, audience string").parquet(folder).select("audience", "user_id")
