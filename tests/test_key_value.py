"""Deliveries to the hash store keep the newest value of each field."""

from tagwise.sinks.kv import UPDATE_TIME, RedisHashClient, place_text, write_hash_rows
from pyspark.sql import functions as F


def test_places_sort_like_their_numbers(spark):
    rows = [(5, None), (40, 2), (40, 10), (123456789012345678, 0)]
    found = [r[0] for r in spark.createDataFrame(rows, "a long, b int").select(place_text(F.col("a"), F.col("b"))).collect()]
    assert found == sorted(found) and len({len(p) for p in found}) == 1


def test_every_key_is_written_once_with_its_places_and_time(spark, tmp_path):
    folder = str(tmp_path)  # local test session, so the workers see it

    def client():
        import json
        import os
        import uuid

        class Recorder:
            calls = []

            def put_newer(self, key, fields):
                self.calls.append([key, fields])

            def close(self):
                with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
                    json.dump(self.calls, f)

        return Recorder()

    rows = [("u1", "gender", "male", "07"), ("u2", "gender", "female", "03"), ("u1", "height", "170.0", "02")]
    write_hash_rows(spark.createDataFrame(rows, "key string, field string, value string, place string").coalesce(1), client, batch_keys=1)
    import json

    calls = {key: fields for f in tmp_path.iterdir() for key, fields in json.loads(f.read_text())}
    assert all(int(fields.pop(UPDATE_TIME)[0]) > 0 for fields in calls.values())
    assert calls == {"u1": {"gender": ["male", "07"], "height": ["170.0", "02"]}, "u2": {"gender": ["female", "03"]}}


def test_redis_client_sends_value_and_place_of_each_field():
    class Connection:
        def eval(self, script, keys, *args):
            self.sent = keys, args

    connection = Connection()
    RedisHashClient(connection).put_newer("user:tag:u1", {"gender": ("male", "07"), "height": ("170.0", "02")})
    assert connection.sent == (2, ("user:tag:u1", "user:tag:u1:places", "gender", "male", "07", "height", "170.0", "02"))
