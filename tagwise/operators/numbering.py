"""Numbering all rows of a table in order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.session import write_shared


def numbered(rows: DataFrame, order: list[Column], number: str) -> DataFrame:
    """Add the place of each row, from 1, as a BIGINT column; ``order`` should have no ties.

    Rows are dealt by ranges of ``order`` and written once, which fixes the ranges.  Each
    range is then numbered by itself, on from the sizes of the ranges before it.
    """
    dealt = write_shared(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "numbered")
    # one row per range
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_start")
    return dealt.join(F.broadcast(starts), "_range").withColumn(number, place).drop("_range", "_start")
