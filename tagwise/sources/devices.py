"""Device reports stored as JSON lines in bucket objects.

A line is accepted when it is a JSON object carrying all eleven device keys
(an explicit null counts as present).  ``from_json`` cannot tell a missing
key from a null one, so presence is checked on ``json_object_keys``.
Everything is a per-line projection; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.functions import rules
from tagwise.functions.columns import json_with_wrapped_numbers, whole_json_object, wrapped_number_text

DEVICE_SCHEMA = ", ".join(f"{k} string" for k in rules.DEVICE_KEYS)


def parse_device_lines(lines: DataFrame, keys=rules.DEVICE_KEYS) -> DataFrame:
    """Add the 11 device values and a ``reject_reason`` (null when accepted).

    ``lines`` has object_path, line_no and line.  Reasons: ``blank``,
    ``not_a_json_object`` or ``missing_keys:<names>``.
    """
    # columns of their own, so that a line is not parsed again for each of its values
    read = lines.select(
        "object_path", "line_no", "line",
        F.json_object_keys(whole_json_object("line")).alias("_found"),
        F.from_json("line", ", ".join(f"{k} string" for k in keys)).alias("_plain"),
        json_with_wrapped_numbers("line", list(keys)).alias("_wrapped"),
    )
    found = F.col("_found")
    missing = F.array_except(F.array(*[F.lit(k) for k in keys]), F.coalesce(found, F.array().cast("array<string>")))
    reason = (
        F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("blank"))
        .when(found.isNull(), F.lit("not_a_json_object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing_keys:"), F.array_join(missing, ",")))
    )
    plain, wrapped = F.col("_plain"), F.col("_wrapped")
    return read.select(
        "object_path", "line_no", "line",
        *[F.coalesce(wrapped_number_text(wrapped[k], plain[k]), plain[k]).alias(k) for k in keys],
        reason.alias("reject_reason"),
    )


def device_jsonl_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): accepted rows with the 11 values, rejects with reason."""
    parsed = parse_device_lines(lines)
    accepted = parsed.filter(F.col("reject_reason").isNull()).select("object_path", "line_no", *rules.DEVICE_KEYS)
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select("object_path", "line_no", "line", "reject_reason")
    return accepted, rejects


def device_ingest_summary(lines: DataFrame) -> DataFrame:
    """files, success_count, fail_count for one load, in one global aggregation."""
    parsed = parse_device_lines(lines)
    ok = F.col("reject_reason").isNull()
    return parsed.agg(
        F.count_distinct("object_path").alias("files"),
        F.count_if(ok).alias("success_count"),
        F.count_if(~ok).alias("fail_count"),
    )


def latest_device_per_userkey(accepted: DataFrame) -> DataFrame:
    """One row per userkey: the report with the greatest (object_path, line_no)."""
    a = accepted.filter(F.col("userkey").isNotNull())
    others = [k for k in rules.DEVICE_KEYS if k != "userkey"]
    picked = F.max_by(F.struct(*others), F.struct("object_path", "line_no")).alias("_d")
    return a.groupBy("userkey").agg(picked).select(*[F.col(f"_d.{k}") if k != "userkey" else F.col("userkey") for k in rules.DEVICE_KEYS])


def read_jsonl_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """Lines of every object under ``prefix`` (nested folders included) with
    their 1-based line number within the object.

    Files are read as text splits in parallel; a line belongs to the split
    it starts in, so multi-byte characters and a last line without a final
    newline are kept whole.  Line numbers come from each split's line count:
    a row's position inside its split plus the line counts of the earlier
    splits of the same file (a small per-split table), so no object is ever
    read by a single task as a whole.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(prefix)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("object_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = raw.groupBy("object_path", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("object_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "object_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(blocks, on=["object_path", "_block"]).select(
        "object_path",
        (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("int").alias("line_no"),
        "line",
    )


def device_load(spark: SparkSession, prefix: str, table_path: str, quarantine_path: str, path_of=None) -> DataFrame:
    """Load every object under ``prefix`` into the device table.

    Accepted lines are appended to ``table_path``, rejected lines (with
    object path, line number and reason) to ``quarantine_path``.  Returns
    the load summary: files read, accepted and rejected lines.  ``path_of``
    optionally maps the file URI column to the object path to store.
    """
    lines = read_jsonl_objects(spark, prefix)
    if path_of is not None:
        lines = lines.withColumn("object_path", path_of(F.col("object_path")))
    parsed = parse_device_lines(lines).persist()
    try:
        ok = F.col("reject_reason").isNull()
        parsed.filter(ok).select("object_path", "line_no", *rules.DEVICE_KEYS).write.mode("append").parquet(table_path)
        parsed.filter(~ok).select("object_path", "line_no", "line", "reject_reason").write.mode("append").parquet(quarantine_path)
        summary = parsed.agg(
            F.count_distinct("object_path").alias("files"),
            F.count_if(ok).alias("success_count"),
            F.count_if(~ok).alias("fail_count"),
        )
        row = summary.first()
    finally:
        parsed.unpersist()
    return spark.createDataFrame([tuple(row)], "files long, success_count long, fail_count long")
