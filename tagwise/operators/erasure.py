"""Erasing shoppers from stored tables, wherever a row mentions them or their devices."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.session import scratch_tables

NAMES_AT_ONCE = 10_000
REPORT = "table_name string, removed bigint, kept bigint"
_RUN = "[A-Za-z0-9]+"


class ErasureIncomplete(RuntimeError):
    """A written table still mentions someone who was to be erased."""


def own_device_keys(events: DataFrame, user_ids: list[str]) -> DataFrame:
    """Device keys that app events link to erased users and to nobody who stays."""
    erased = F.col("user_id").isin(user_ids)
    users = events.filter((F.col("userkey") != "") & F.col("user_id").isNotNull()).groupBy("userkey")
    return users.agg(F.bool_and(erased).alias("own")).filter("own").select("userkey")


def _texts(value: Column, kind: T.DataType) -> Column | None:
    """All texts inside a value as one array, or None if its type holds no text."""
    if isinstance(kind, T.StringType):
        return F.array(value)
    if isinstance(kind, T.StructType):
        parts = [_texts(value.getField(f.name), f.dataType) for f in kind.fields]
    elif isinstance(kind, T.MapType):
        parts = [_texts(F.map_keys(value), T.ArrayType(kind.keyType)), _texts(F.map_values(value), T.ArrayType(kind.valueType))]
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, T.StringType):
            return F.coalesce(value, F.array().cast("array<string>"))
        if _texts(F.lit(None), kind.elementType) is None:
            return None
        inner = F.flatten(F.transform(value, lambda v: _texts(v, kind.elementType)))
        return F.coalesce(inner, F.array().cast("array<string>"))
    else:
        return None
    parts = [p for p in parts if p is not None]
    return F.concat(*parts) if parts else None


def mentions(schema: T.StructType, names: list[str]) -> Column:
    """Whether any text of a row holds one of ``names`` with no ASCII letter or digit right before or after it.

    Such a name stands in the text with its own runs of letters and digits unbroken.  So the
    runs of a text are looked up in a hash set, which takes the same time for any number of
    names, and only names with other characters in them need a closer look.
    """
    plain = [n for n in names if re.fullmatch(_RUN, n)]
    mixed = [n for n in names if not re.fullmatch(_RUN, n)]
    marks = [re.search(_RUN, n) for n in mixed]
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(map(re.escape, mixed))})(?![A-Za-z0-9])"

    def named(text: Column) -> Column:
        runs = F.split(text, "[^A-Za-z0-9]+")
        found = F.exists(runs, lambda r: r.isin(plain))
        if mixed:
            likely = F.exists(runs, lambda r: r.isin([m[0] for m in marks])) if all(marks) else F.lit(True)
            found = found | (likely & text.rlike(pattern))
        return found

    texts = _texts(F.struct(*[F.col(f"`{f.replace('`', '``')}`") for f in schema.names]), schema)
    return F.lit(False) if texts is None else F.coalesce(F.exists(texts, named), F.lit(False))


def erase_users(tables: dict[str, DataFrame], events: DataFrame, user_ids: list[str], out_dir: str, names_at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """Write every table to ``out_dir/<name>.parquet`` without the rows that mention an erased user or device.

    Device keys come from the app ``events`` and are looked up in blocks of about
    ``names_at_once``.  Each written table is read again, and ``ErasureIncomplete`` is
    raised if a row still holds an erased name.  Returns the removed and kept rows per table.
    """
    if not all(user_ids):
        raise ValueError("an empty user id would match every row")
    spark, report = events.sparkSession, []
    with scratch_tables(spark, "erasure") as keep:
        keys = keep(own_device_keys(events, user_ids))
        blocks = max(1, math.ceil(keys.count() / names_at_once))

        def names(block: int) -> list[str]:
            of_block = keys.filter(F.pmod(F.xxhash64("userkey"), F.lit(blocks)) == block)
            return sorted({r["userkey"] for r in of_block.collect()} | set(user_ids if block == 0 else []))

        for name, table in tables.items():
            path, left = f"{out_dir}/{name}.parquet", table
            for block in range(blocks):
                left = left.filter(~mentions(table.schema, names(block)))
                if block < blocks - 1:
                    left = keep(left)
            left.write.parquet(path)
            written = spark.read.schema(table.schema).parquet(path)
            for block in range(blocks):
                if not written.filter(mentions(table.schema, names(block))).isEmpty():
                    raise ErasureIncomplete(f"{path} still mentions an erased user or device")
            kept = written.count()
            report.append((name, table.count() - kept, kept))
    return spark.createDataFrame(report, REPORT)
