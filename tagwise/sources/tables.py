"""Parquet table access by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan through the
    optimizer, so callers select and filter on the returned frame.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
