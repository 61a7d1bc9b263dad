"""Sums per key over all batches of a stream, for steps that run on whole batches.

A batch adds its own sums as one small table, and every so often all of them are
merged into one, so reading the totals before a batch takes a bounded number of
tables however long the stream runs.  A retried batch replaces what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BatchTotals:
    """Totals under ``root``, a folder that belongs to one stream and its checkpoint.

    ``keys`` and ``values`` are column definitions such as ``user_id string``; a null
    is a key of its own.
    """

    root: str
    keys: str
    values: str
    merge_every: int = 20

    def _names(self, definitions: str) -> list[str]:
        return [d.split()[0] for d in definitions.split(",")]

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._names(self.keys)).agg(*[F.sum(v).alias(v) for v in self._names(self.values)])

    def _parts(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        merged = batch_id // self.merge_every
        paths = [f"{self.root}/merged/{merged}"] if merged else []
        paths += [f"{self.root}/added/{b}" for b in range(merged * self.merge_every, batch_id)]
        return spark.read.schema(f"{self.keys}, {self.values}").parquet(*paths) if paths else None

    def parts_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Sums of all batches before this one that are still to be added up, up to ``merge_every`` rows per key."""
        parts = self._parts(spark, batch_id)
        return spark.createDataFrame([], f"{self.keys}, {self.values}") if parts is None else parts

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Totals of all batches before this one, a row per key."""
        return self._summed(self.parts_before(spark, batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Record the sums of a batch."""
        spark, path = rows.sparkSession, f"{self.root}/added/{batch_id}"
        self._summed(rows).write.mode("overwrite").parquet(path)
        if (batch_id + 1) % self.merge_every == 0:
            added = spark.read.schema(f"{self.keys}, {self.values}").parquet(path)
            parts = self._parts(spark, batch_id)
            everything = added if parts is None else parts.unionByName(added)
            self._summed(everything).write.mode("overwrite").parquet(f"{self.root}/merged/{(batch_id + 1) // self.merge_every}")

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Totals of all batches up to and including this one."""
        return self.before(spark, batch_id + 1)
