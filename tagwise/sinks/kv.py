"""Key-value (hash per user) delivery that never undoes a newer write.

Every value carries its place in the order of writes, as text that sorts the same
way.  The store keeps that place beside the value and turns down an older one, so
readings that arrive late, replayed batches and retried tasks change nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_TIME = "update_time"

# per field: write unless a greater place stands in the hash of places
REDIS_PUT_NEWER = """
for i = 1, #ARGV, 3 do
  local held = redis.call('HGET', KEYS[2], ARGV[i])
  if not held or held <= ARGV[i + 2] then
    redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 1])
    redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 2])
  end
end
"""


class HashClient(Protocol):
    """What the writer needs of a store."""

    def put_newer(self, key: str, fields: dict[str, tuple[str, str]]) -> None:
        """Write each field's (value, place) unless the store holds a greater place for it."""

    def close(self) -> None: ...


class RedisHashClient:
    """Writes hashes through a Redis connection; places are kept under ``<key>:places``."""

    def __init__(self, connection):
        self.connection = connection

    def put_newer(self, key: str, fields: dict[str, tuple[str, str]]) -> None:
        flat = [part for field, (value, place) in fields.items() for part in (field, value, place)]
        self.connection.eval(REDIS_PUT_NEWER, 2, key, f"{key}:places", *flat)

    def close(self) -> None:
        self.connection.close()


def place_text(*parts: Column) -> Column:
    """Whole numbers that are 0 or more (null: 0) as one text that sorts like them."""
    return F.concat(*[F.lpad(F.coalesce(p, F.lit(0)).cast("string"), 19, "0") for p in parts])


def write_hash_rows(rows: DataFrame, client_factory: Callable[[], HashClient], batch_keys: int = 500) -> None:
    """Upsert (key, field, value, place) rows, one client per partition.

    Rows are sorted by key within each partition (no shuffle) so each key's
    fields are sent together; at most ``batch_keys`` keys are buffered.  Each call
    also sets ``update_time``, the time of the write in epoch milliseconds.  A write
    error fails the task, and so the batch.  Without a column ``place`` the last
    writer wins.
    """

    def upsert(client, buffered):
        for key, fields in buffered:
            now = str(time.time_ns() // 1_000_000)
            client.put_newer(key, fields | {UPDATE_TIME: (now, now)})

    def send(it):
        client = client_factory()
        try:
            key, fields, buffered = None, {}, []
            for r in it:
                if r["key"] != key:
                    if key is not None:
                        buffered.append((key, fields))
                    key, fields = r["key"], {}
                    if len(buffered) >= batch_keys:
                        upsert(client, buffered)
                        buffered = []
                fields[r["field"]] = (r["value"], r["place"])
            if key is not None:
                buffered.append((key, fields))
            upsert(client, buffered)
        finally:
            client.close()

    place = F.col("place") if "place" in rows.columns else F.lit("")
    rows.select("key", "field", "value", place.alias("place")).sortWithinPartitions("key").foreachPartition(send)
