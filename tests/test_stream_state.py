"""State of the streaming jobs: delivered offsets, totals per user, and the order of writes.

The records below are made up for the test."""

import json
from datetime import datetime

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tagwise.session import new_work_dir
from tagwise.streaming.offsets import first_deliveries, joined, not_within
from tagwise.streaming.tagging import start_tag_job
from tagwise.streaming.totals import BatchTotals

MESSAGES = "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, kafka_ts timestamp"
PROFILES = "seq bigint, user_id string, height double, weight double, birthday string, update_time bigint"


@given(st.lists(st.lists(st.integers(0, 60), max_size=30), max_size=6))
def test_ranges_hold_what_was_seen(batches):
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for batch in batches:
        offsets = np.unique(np.array(batch, np.int64))
        new = offsets[not_within(offsets, ranges)]
        assert set(new.tolist()) == set(batch) - seen
        if len(new):
            ranges = joined(ranges, new)
        seen |= set(batch)
        assert [x for lo, hi in ranges for x in range(lo, hi + 1)] == sorted(seen)
    assert all(a[1] + 1 < b[0] for a, b in zip(ranges, ranges[1:]))


def _parts(spark, name, schema):
    folder = new_work_dir(spark, name)

    def add(rows, number):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/f{number}")

    return add, lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/f*")


def test_redelivered_and_late_records_come_out_once(spark):
    add, stream = _parts(spark, "records", MESSAGES)
    out, checkpoint = new_work_dir(spark, "once"), new_work_dir(spark, "ck")
    batches = [[*range(0, 500), 3, 4], [*range(700, 900), 10, 899], [*range(480, 720), 70_000]]
    for number, offsets in enumerate(batches):
        add([(p, o, None, None, datetime(2026, 10, 1)) for p in (0, 1) for o in offsets], number)
        query = first_deliveries(stream()).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination()
    found = sorted((r.kafka_partition, r.kafka_offset) for r in spark.read.parquet(out).collect())
    assert found == [(p, o) for p in (0, 1) for o in [*range(900), 70_000]]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4  # two blocks of offsets in each partition


def test_totals_of_earlier_batches(spark):
    totals = BatchTotals(new_work_dir(spark, "totals"), "k string", "a long, b long", merge_every=3)
    for batch in [*range(8), 7]:  # the last batch is tried twice
        rows = [("x", batch, 1), (None, 1, 0), (f"only{batch}", 1, 1), ("x", 0, 1)]
        totals.add(spark.createDataFrame(rows, "k string, a long, b long"), batch)
    found = {r.k: (r.a, r.b) for r in totals.before(spark, 7).collect()}
    assert found == {"x": (21, 14), None: (7, 0)} | {f"only{k}": (1, 1) for k in range(7)}
    assert {r.k: r.a for r in totals.upto(spark, 7).collect()}["x"] == 28
    assert totals.before(spark, 0).count() == 0


def test_a_late_reading_has_an_earlier_place_in_the_store(spark, tmp_path):
    messages, message_stream = _parts(spark, "messages", MESSAGES)
    profiles, profile_stream = _parts(spark, "profiles", PROFILES)
    folder = str(tmp_path)  # local test session, so the workers see it

    def client():
        import uuid

        class Recorder:
            def put_newer(self, key, fields):
                with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
                    json.dump([key, fields], f)

            def close(self):
                pass

        return Recorder()

    files, state, checkpoint = (new_work_dir(spark, n) for n in ("files", "state", "ck"))
    event = '{"userId":"u1","eventType":"purchase","category":"x","timestamp":"1790000000000"}'
    for number, (seq, height, hour) in enumerate([(10, 180.0, 9), (5, 150.0, 3)]):
        profiles([(seq, "u1", height, None, None, 1_790_000_000_000)], number)
        messages([(0, number, None, event, datetime(2026, 10, 1, hour))] * 2, number)
        query = start_tag_job(message_stream(), profile_stream(), files, state, checkpoint, client)
        query.awaitTermination()
    writes = [json.loads(f.read_text())[1] for f in tmp_path.iterdir()]
    heights = sorted((w["height"][1], w["height"][0]) for w in writes if "height" in w)
    assert [h for _, h in heights] == ["150.0", "180.0"] and heights[0][0] < heights[1][0]
    assert spark.read.parquet(files).count() == 8  # two taggers for each of two events and two readings
