"""Shared pieces of the streaming jobs: idempotent per-batch folders and
reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch_folder(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``root/batch_id=<id>``, replacing that folder.

    A retried batch rewrites only its own folder, so the output holds every
    batch exactly once even though ``foreachBatch`` is at-least-once.
    """
    df.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={int(batch_id)}")


def read_batch_folders(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id`` column."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(root)


def latest_per_key(df: DataFrame, key: str, order: str = "batch_id") -> DataFrame:
    """The row with the greatest ``order`` for each ``key`` (partial aggregate)."""
    cols = [c for c in df.columns if c not in (key, order)]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def running_max(df: DataFrame, order: str, value: str, out: str, chunk_width: int = 1 << 16,
                exclusive: bool = True) -> DataFrame:
    """Max of ``value`` over all rows with smaller ``order`` (or up to and
    including the row when ``exclusive`` is False), without gathering the
    frame in one task: per-chunk maxima, a prefix max over the (few) chunks,
    then a running max inside each chunk.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_width)).cast("bigint")
    staged = df.withColumn("_chunk", chunk)
    per_chunk = staged.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    # one row per chunk of the order range; the window spans only those rows
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("_chunk", F.max("_cmax").over(before).alias("_chunk_prior"))
    frame_end = -1 if exclusive else 0
    within = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    j = staged.join(offsets, "_chunk")
    best = F.greatest(F.max(value).over(within), F.col("_chunk_prior"))
    return j.withColumn(out, best).drop("_chunk", "_chunk_prior")
