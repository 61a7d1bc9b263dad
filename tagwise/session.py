"""Session construction and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # per-user stream state lives in RocksDB on local disk, checkpointed as changelogs
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# A scan holds up to 4,096 rows of a row group at once.  Small groups, measured from the first row
# on, bound that where single rows are large.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1"}


def build_session(app_name: str = "tagwise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings the library expects.

    Timestamps are rendered in UTC, adaptive execution re-plans joins and
    splits skewed partitions at run time, and stream state is kept in
    RocksDB so that it can outgrow memory.  ``conf`` overrides any default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and intermediate tables only below
    this folder, so that they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def use_local_shared_dir(spark: SparkSession) -> None:
    """Let a session on one machine use a temporary folder where no shared one is set.

    Sessions on a cluster are left alone, since their executors could not see it.
    """
    unset = not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    if unset and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagwise-shared-"))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder path under the shared folder (not created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the shared folder and
    read it back.

    This cuts the lineage: later actions read the written rows instead of
    recomputing them, and a lost executor costs no recomputation from the
    sources.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**SMALL_ROW_GROUPS).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Written intermediate tables that live as long as the ``with`` block.

    Yields a function that writes a DataFrame below one fresh folder and reads
    it back, as :func:`write_shared` does.  The folder is deleted at the end of
    the block, so a result that reads from it must itself be written inside.
    """
    folder, count = new_work_dir(spark, name), 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal count
        path, count = f"{folder}/{count}", count + 1
        df.write.options(**SMALL_ROW_GROUPS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> str | None:
    """Make ``tagwise`` importable by Python workers (pandas UDFs, state
    functions, partition writers) by adding a zip of it with ``addPyFile``.

    The zip is written under the shared folder.  When that folder is not a
    local path, install the package on the executors instead; nothing is
    shipped and ``None`` is returned.
    """
    import os
    import zipfile

    import tagwise

    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return None
    folder = new_work_dir(spark, "pyfiles").removeprefix("file:")
    os.makedirs(folder)
    pkg = os.path.dirname(os.path.abspath(tagwise.__file__))
    target = os.path.join(folder, "tagwise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(dirpath, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    return target
