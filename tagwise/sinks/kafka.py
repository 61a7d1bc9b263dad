"""Publishing rows as JSON messages.

Each row becomes one keyless UTF-8 JSON message with null fields kept and
non-ASCII text unescaped.  With the Kafka connector the producer is asked
for acknowledgement by all replicas, and any failed send fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """A single ``value`` column: ``value_col`` as is, or the whole row as JSON."""
    if value_col:
        return df.select(F.col(value_col).cast("string").alias("value"))
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish_json(df: DataFrame, topic: str, fmt: str = "kafka", options: dict | None = None,
                 value_col: str | None = None, path: str | None = None) -> None:
    """Publish each row of ``df`` to ``topic``; no rows publishes nothing.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` in ``options``.  Any
    other file format writes the same ``value`` column under ``path``, a
    stand-in topic that can be read back.
    """
    if not topic:
        raise ValueError("no topic given")
    msgs = json_messages(df, value_col)
    if fmt == "kafka":
        opts = {"kafka.acks": "all", **(options or {}), "topic": topic}
        msgs.write.format("kafka").options(**opts).save()
    else:
        msgs.write.mode("append").format(fmt).save(f"{path.rstrip('/')}/{topic}")


def publish_json_stream(stream: DataFrame, topic: str, checkpoint: str, fmt: str = "kafka", options: dict | None = None,
                        value_col: str | None = None, path: str | None = None, trigger: dict | None = None):
    """Streaming form of ``publish_json``; resumes from ``checkpoint``.

    A restart may send a message again but never a different one.
    """
    if not topic:
        raise ValueError("no topic given")
    msgs = json_messages(stream, value_col)
    w = msgs.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if fmt == "kafka":
        return w.format("kafka").options(**{"kafka.acks": "all", **(options or {}), "topic": topic}).start()
    return w.format(fmt).start(f"{path.rstrip('/')}/{topic}")
