"""Alert and count-window streams give the batch results for any split and order
of their input."""

import random

from pyspark.sql import functions as F

from sensorium.operators import alerts, windows
from sensorium.session import work_dir
from sensorium.sources.tables import stream_files
from sensorium.streaming import alerting, jobs
from tests.data import readings


def rows_of_sensors(seed: int) -> list[tuple]:
    """Made-up readings with level, rising and falling stretches, and gaps."""
    rng = random.Random(seed)
    rows, now, temp = [], 1000, {"a": 20.0, "b": 30.0}
    for seq in range(1, 61):
        key = rng.choice("aab")
        now += rng.choice([0, 1, 2, 4, 11])
        temp[key] += rng.choice([0, 0, 1, 2, 12, -1, -12])
        rows.append((seq, key, rng.choice([now, now, now - 6, None]), rng.choice([temp[key]] * 9 + [None, float("nan")])))
    return rows


def landed(spark, parts: list, schema: str | None = None):
    """A stream that takes up one file per micro-batch, in this order."""
    folder = work_dir(spark, "test_landing")
    for at, part in enumerate(parts):
        path = f"{folder}/{at:03}"
        (readings(spark, part) if schema is None else spark.createDataFrame(part, schema)).coalesce(1).write.parquet(path)
    return folder


def run_in_parts(spark, job, parts: list, schema: str | None = None):
    """Stops after each part and starts again with the same folders."""
    folder, out = landed(spark, parts, schema), work_dir(spark, "test_out")
    kind = spark.read.parquet(f"{folder}/000").schema
    for at in range(len(parts)):
        # A growing set of folders, as files land over time.
        result = job(stream_files(spark, f"{folder}/{{{','.join(f'{n:03}' for n in range(at + 1))}}}", kind), f"{out}/o", f"{out}/c")
    return result


def test_sustained_rise_and_count_windows_with_older_readings_last(spark):
    rows = rows_of_sensors(1)
    parts = [rows[25:40], rows[40:], rows[:25]]
    batch = readings(spark, rows)

    counted = run_in_parts(spark, lambda s, o, c: jobs.count_window_stream(s, o, c, 5, 2), parts)
    expected = windows.count_window_sliding(batch, 5, 2)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, expected.select(counted.columns).collect()))

    newest = max(r[2] for r in rows if r[2])
    found = run_in_parts(spark, lambda s, o, c: alerting.sustained_rise_stream(s, o, c, 10, delay_s=0), parts)
    fired, pending = alerts.sustained_rises(batch, 10)
    expected = alerts.rise_messages(fired.unionByName(pending.where(F.col("deadline") <= newest)))
    assert found.count() > 3
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_alert_feed_does_not_depend_on_batches(spark):
    rows = [(i, k, t, v) for i, k, t, v in rows_of_sensors(5) if t and v == v and v is not None]
    payloads = [("sensor", i % 3, i, f"{k},{t},{v}".encode(), i) for i, k, t, v in rows] + [("sensor", 0, 999, b"junk", 30)]
    payloads.sort(key=lambda r: r[4])
    schema = "topic string, partition int, offset long, value binary, timestamp long"

    def feed(stream, out, checkpoint):
        return alerting.topic_alert_feed(stream.withColumn("timestamp", F.timestamp_seconds("timestamp")), out, checkpoint)

    batch = readings(spark, rows)
    fired, _ = alerts.sustained_rises(batch, 10)
    expected = [("rise", r.id, r.deadline) for r in fired.collect()]
    expected += [("jump", r.id, r.timestamp) for r in alerts.jump_alert(batch, with_timestamp=True).collect()]
    parts = [payloads[:9], payloads[9:33], payloads[8:10] + payloads[33:]]  # with two redelivered records
    found = run_in_parts(spark, feed, parts, schema)
    assert sorted((r.kind, r.id, int(r.alert_time.timestamp())) for r in found.collect()) == sorted(expected)
