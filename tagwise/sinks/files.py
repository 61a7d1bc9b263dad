"""Envelope folders: append-only, each batch replacing only itself."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.streaming.common import write_batch_folder


def write_envelopes(envelopes: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a batch of envelopes with its write time (``emitted_ms``).

    Re-running the same ``batch_id`` replaces that batch's folder instead
    of adding a second copy.
    """
    emitted = int(time.time() * 1000)
    write_batch_folder(envelopes.withColumn("emitted_ms", F.lit(emitted).cast("bigint")), root, batch_id, fmt)


def read_envelopes(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(root).drop("batch_id")
