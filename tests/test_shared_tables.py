"""Intermediate tables can be read back in little memory, however large single rows are."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagwise.session import scratch_tables, write_shared


def _most_rows_at_once(table):
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in table.inputFiles()]
    return max(f.metadata.row_group(k).num_rows for f in files for k in range(f.metadata.num_row_groups))


def test_large_rows_stand_in_small_groups(spark):
    numbers = np.random.default_rng(1).permutation(1 << 17).tolist()
    rows = spark.createDataFrame([(numbers,)], "ids array<int>").crossJoin(spark.range(0, 120, 1, 1)).select("id", F.transform("ids", lambda x: x + F.col("id").cast("int")).alias("ids"))
    table = write_shared(rows.coalesce(1), "large-rows")
    assert table.count() == 120
    assert _most_rows_at_once(table) <= 60
    with scratch_tables(spark, "large-rows") as keep:
        assert _most_rows_at_once(keep(rows.coalesce(1))) <= 60
