"""Validity periods of tags: from when to when a user carried each value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.running import chunk_width_for, running_totals, value_after, value_before, with_chunks


def tag_writes(envelopes: DataFrame) -> DataFrame:
    """One row per tag that an envelope carries: user_id, tag, seq, value."""
    return envelopes.select("user_id", "seq", F.explode("tags").alias("tag", "value"))


def validity_periods(writes: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Runs of equal values per user and tag, from :func:`tag_writes`.

    ``from_seq`` is the first write of the run, ``to_seq`` that of the next run (null
    for the current value), ``writes`` the number of writes in it.  ``writes`` is
    read several times, so pass a stored table.  Every step cuts busy users into
    chunks of ``seq``.
    """
    width = chunk_width or chunk_width_for(writes, "seq")
    keyed = writes.select(F.struct("user_id", "tag").alias("key"), "seq", "value", F.lit(1).alias("one"), (-F.col("seq")).alias("back"))
    # all steps read backwards, so that rows are dealt out and sorted once
    counted = running_totals(with_chunks(keyed, ["key"], "back", width), "key", "back", ["one"], ["left"])
    changed = value_after(counted, ["key"], "back", "value", "was")
    starts = changed.filter(F.col("was").isNull() | (F.col("was") != F.col("value")))
    # the start before this one, read backwards, is that of the next period
    followed = value_before(starts.withColumn("start", F.struct("seq", "left")), ["key"], "back", "start", "next")
    return followed.select(
        "key.user_id",
        "key.tag",
        "value",
        F.col("seq").alias("from_seq"),
        F.col("next.seq").alias("to_seq"),
        (F.col("left") - F.coalesce("next.left", F.lit(0))).alias("writes"),
    )
