"""Parallel reads of a database table or query over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of ``query`` (a table name or a SELECT) read in parallel ranges.

    With ``partition_column`` the bounds are looked up first and the read is
    split into ``num_partitions`` ranges of that column; the ranges only
    decide the split, every row is read once.  Filters applied to the
    result are pushed into the database where the dialect allows.
    """
    props = dict(properties or {})
    relation = query if not query.strip().lower().startswith("select") else f"({query}) q"
    if not partition_column:
        return spark.read.jdbc(url, relation, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {relation}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, relation, properties=props)
    lo, hi = bounds[0], bounds[1]
    return spark.read.jdbc(
        url, relation, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=props,
    )
