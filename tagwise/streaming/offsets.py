"""Each record of a partitioned log once, however often and however late it is delivered.

The state is what has been seen, as ranges of offsets: a gap that closes joins two
ranges, so a partition that arrives whole needs a single range per block of offsets.
Blocks spread one busy partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 16


def not_within(offsets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the ``ranges`` (rows of first and last offset, in order)."""
    if not len(ranges):
        return np.ones(len(offsets), bool)
    at = np.searchsorted(ranges[:, 0], offsets, "right") - 1
    return (at < 0) | (offsets > ranges[at, 1])


def joined(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ranges with new offsets added; neighbours become one range."""
    every = np.concatenate([ranges, np.stack([offsets, offsets], axis=1)])
    every = every[np.argsort(every[:, 0])]
    apart = np.flatnonzero(every[1:, 0] > every[:-1, 1] + 1)
    return np.stack([every[np.concatenate([[0], apart + 1]), 0], every[np.concatenate([apart, [len(every) - 1]]), 1]], axis=1)


def first_deliveries(records: DataFrame, partition: str = "kafka_partition", offset: str = "kafka_offset") -> DataFrame:
    """The streamed records without redelivered ones; nothing expires and no late record is dropped."""

    columns = records.columns

    def fresh(key: tuple, parts: Iterator, state: GroupState) -> Iterator:
        ranges = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 2)
        for rows in parts:
            offsets = rows[offset].to_numpy()
            new = not_within(offsets, ranges) & ~rows[offset].duplicated().to_numpy()
            if new.any():
                ranges = joined(ranges, offsets[new])
                yield rows.loc[new, columns]
        state.update((ranges.ravel().tolist(),))

    blocks = records.withColumn("_block", F.floor(F.col(offset) / BLOCK)).groupBy(partition, "_block")
    return blocks.applyInPandasWithState(fresh, records.schema, "seen array<long>", "append", GroupStateTimeout.NoTimeout)
