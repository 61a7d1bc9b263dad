"""Checked appends to an existing table.

The target is either a JDBC table (``url`` set) or a Parquet table folder.
Before anything is written the input must have rows, the table name must be
non-empty and every chosen field must be a column of the target, compared
by exact name.  The JDBC writer commits once per partition, in batches of
``batch_size`` rows, and any failed insert fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class AppendRefused(ValueError):
    """The append was refused before writing anything."""


def target_schema(spark: SparkSession, table: str, url: str | None = None, properties: dict | None = None):
    """Schema of the target table, read from the database or the folder."""
    if url:
        return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties or {}).schema
    return spark.read.parquet(table).schema


def checked_append(df: DataFrame, table: str, fields: list[str] | None = None, url: str | None = None,
                   properties: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Append ``fields`` of ``df`` (default all) to ``table``; return what was appended.

    Target columns not chosen are written as nulls of their type.
    """
    if not table:
        raise AppendRefused("table name is empty")
    fields = list(fields) if fields else list(df.columns)
    spark = df.sparkSession
    schema = target_schema(spark, table, url, properties)
    names = [f.name for f in schema.fields]
    missing = [f for f in fields if f not in names]
    if missing:
        raise AppendRefused(f"fields not in target {table}: {missing}")
    absent_in_input = [f for f in fields if f not in df.columns]
    if absent_in_input:
        raise AppendRefused(f"fields not in input: {absent_in_input}")
    if df.limit(1).count() == 0:
        raise AppendRefused("input has no rows")
    row = df.select(
        *[
            (F.col(f.name) if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    if url:
        opts = {**(properties or {}), "batchsize": str(batch_size)}
        row.write.mode("append").jdbc(url, table, properties=opts)
    else:
        row.write.mode("append").parquet(table)
    return row.select(*fields)


def read_target(spark: SparkSession, table: str, fields: list[str] | None = None, url: str | None = None,
                properties: dict | None = None) -> DataFrame:
    t = spark.read.jdbc(url, table, properties=properties or {}) if url else spark.read.parquet(table)
    return t.select(*fields) if fields else t
