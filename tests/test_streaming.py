"""Streaming jobs stopped and restarted between groups of files must end with
the same result as one batch run: nothing lost, nothing repeated."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorium.operators import alerts, rolling, words
from sensorium.operators.rows import parse_readings
from sensorium.sources.tables import read_table, stream_files
from sensorium.streaming import jobs
from tests.compare import spark_rows


def _split_by_seq(df, folder, parts=3, order="seq"):
    """Write the table as `parts` files in `order` (arrival order), each a
    separate landing, and return the paths."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_steps(spark, source, schema, landing, job, *args):
    """Run `job` on the landing folder after each file group arrives, with one
    output and checkpoint folder across runs (a stop and restart per step)."""
    out, ck = os.path.join(landing, "..", "out"), os.path.join(landing, "..", "ck")
    os.makedirs(landing)
    result = None
    for i, part in enumerate(source):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i:03d}-{name}"))
        result = job(stream_files(spark, landing, schema), *args, out, ck)
    return result


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="sensorium-stream-test-")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_per_sensor_streams_equal_batch(spark, odd, scratch):
    """With a stop after each file, and with older readings landing last."""
    readings = read_table(spark, odd, "readings")
    older, newer = _split_by_seq(readings, os.path.join(scratch, "src"), parts=2)
    cases = {
        "jump": (jobs.jump_alert_stream, alerts.jump_alert(readings, 10.0), [newer, older]),
        "max_by": (jobs.rolling_max_by_stream, rolling.rolling_max_by(readings), [older, newer]),
        "max": (jobs.running_max_stream, rolling.rolling_max(readings), [newer, older]),
        "counter": (jobs.keyed_counter_stream, rolling.keyed_counter(readings), [newer, older]),
        "counter in order": (jobs.keyed_counter_stream, rolling.keyed_counter(readings), [older, newer]),
        "count": (jobs.keyed_count_stream, readings.groupBy("id").agg(F.count_distinct("seq").alias("count")), [newer, older]),
    }
    for name, (job, want, parts) in cases.items():
        got = _run_in_steps(spark, parts, readings.schema, os.path.join(scratch, name, "in"), job)
        assert sorted(spark_rows(got.select(want.columns))[1], key=str) == sorted(spark_rows(want)[1], key=str), name


def test_silence_alerts_equal_batch_once_due(spark, odd, scratch):
    readings = read_table(spark, odd, "readings")
    parts = _split_by_seq(readings, os.path.join(scratch, "src"), parts=2)
    got = _run_in_steps(spark, parts, readings.schema, os.path.join(scratch, "s", "in"), jobs.silence_alert_stream)
    newest = readings.agg(F.max("timestamp")).first()[0]
    want = alerts.silence_alert(readings, 10).where(F.col("alert_time") <= F.timestamp_seconds(F.lit(newest)))
    assert sorted(spark_rows(got.select(want.columns))[1]) == sorted(spark_rows(want)[1])


def test_windows_judge_lateness_as_in_batch(spark, odd, scratch):
    from sensorium.operators import watermarks

    readings = read_table(spark, odd, "readings")
    parts = _split_by_seq(readings, os.path.join(scratch, "src"), parts=2)
    newest = readings.agg(F.max("timestamp")).first()[0]
    closed = F.col("window_end") <= F.timestamp_seconds(F.lit(newest - 1))
    sums = watermarks.window_sum_with_lateness(watermarks.classify_lateness(readings, 15, 1000, 60_000))
    late = watermarks.late_side_output(watermarks.classify_lateness(readings, 15, 1000, 60_000))
    for name, job, want in [("coldest", jobs.coldest_reading_stream, watermarks.window_coldest_on_time(readings)),
                            ("sums", jobs.window_sum_with_lateness_stream, sums)]:
        got = _run_in_steps(spark, parts, readings.schema, os.path.join(scratch, name, "in"), job)
        assert sorted(spark_rows(got.select(want.columns))[1]) == sorted(spark_rows(want.where(closed))[1]), name
    from sensorium.streaming.runner import read_log
    written = read_log(spark, os.path.join(scratch, "sums", "out", "late")).select(late.columns)
    assert late.count() > 0 and sorted(spark_rows(written)[1], key=str) == sorted(spark_rows(late)[1], key=str)


def test_running_job_takes_up_new_files(spark, odd, scratch):
    import time

    readings = read_table(spark, odd, "readings")
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    readings.limit(50).write.parquet(landing)
    query = jobs.keyed_count_stream(stream_files(spark, landing, readings.schema), out, os.path.join(scratch, "ck"),
                                    trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        readings.write.mode("append").parquet(landing)
        query.processAllAvailable()
        time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    from sensorium.streaming.runner import read_version
    total = read_version(spark, os.path.join(out, "totals")).agg(F.sum("count")).first()[0]
    assert total == readings.select("seq").distinct().count()


def test_half_written_attempt_is_not_read(spark, scratch):
    from sensorium.streaming.runner import batch_log_writer, read_log

    path = os.path.join(scratch, "log")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, count long")
    batch_log_writer(path)(rows, 0)
    # What a driver lost while committing leaves behind: rows without _SUCCESS.
    torn = os.path.join(path, "batch=0", "attempt=0")
    rows.limit(1).write.parquet(torn)
    os.remove(os.path.join(torn, "_SUCCESS"))
    assert sorted(tuple(r) for r in read_log(spark, path).collect()) == [("a", 1), ("b", 2)]


def test_word_streams_resume(spark, odd, scratch):
    lines = read_table(spark, odd, "word_lines")
    parts = _split_by_seq(lines, os.path.join(scratch, "src"), order="line_id")
    got = _run_in_steps(spark, parts, lines.schema, os.path.join(scratch, "d", "in"), jobs.word_totals_stream)
    assert sorted(spark_rows(got.select("word", "count"))[1]) == sorted(spark_rows(words.word_count(lines))[1])
    got = _run_in_steps(spark, parts, lines.schema, os.path.join(scratch, "e", "in"),
                        jobs.running_word_count_stream)
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(words.running_word_count(lines))[1])


def test_line_landing_stream_resumes(spark, odd, scratch):
    lines = read_table(spark, odd, "reading_lines")
    parts = _split_by_seq(lines, os.path.join(scratch, "src"), order="line_id")
    got = _run_in_steps(spark, parts, lines.schema, os.path.join(scratch, "f", "in"), jobs.land_lines_stream)
    want = parse_readings(lines).where("ok").join(lines.select("line_id", "file_name", "line_no"), "line_id")
    want = want.select("line_id", "file_name", "line_no", "id", "timestamp", "temperature")
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(want)[1])
    rejected = spark.read.parquet(os.path.join(scratch, "f", "out", "rejected"))
    assert got.count() + rejected.count() == lines.count()


def test_topic_upsert_stream_resumes(spark, odd, scratch):
    messages = read_table(spark, odd, "sensor_messages")
    table = read_table(spark, odd, "sensor_temp")
    parts = _split_by_seq(messages, os.path.join(scratch, "src"), order="offset")
    landing = os.path.join(scratch, "g", "in")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "g", "out"), os.path.join(scratch, "g", "ck")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i:03d}-{name}"))
        got = jobs.topic_upsert_stream(stream_files(spark, landing, messages.schema), table, out, ck)
    batch = jobs.latest_valid_records(jobs.decode_records(jobs.distinct_records(messages)))
    from sensorium.sinks.upsert import merge_latest
    want = merge_latest(table, batch.select("id", "temp"))
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(want)[1])


def test_topic_ingest_stream_lands_each_record_once(spark, odd, scratch):
    messages = read_table(spark, odd, "sensor_messages")
    parts = _split_by_seq(messages, os.path.join(scratch, "src"), order="offset")
    got = _run_in_steps(spark, parts, messages.schema, os.path.join(scratch, "h", "in"), jobs.topic_ingest_stream)
    want = jobs.landed_records(jobs.decode_records(jobs.distinct_records(messages)))
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(want)[1])


def test_streamed_windows_and_alerts_match_batch_once_closed(spark, odd, scratch):
    from sensorium.operators import windows

    readings = read_table(spark, odd, "readings")
    source = stream_files(spark, os.path.join(odd, "readings.parquet"), readings.schema)
    counts = jobs.count_window_stream(source, os.path.join(scratch, "cw"), os.path.join(scratch, "cwck"))
    assert sorted(spark_rows(counts)[1]) == sorted(spark_rows(windows.count_window_sliding(readings, 10, 2))[1])

    # Event-time outputs: everything the final watermark has closed equals the batch result.
    max_ts = readings.agg(F.max("timestamp")).first()[0]
    sessions = jobs.session_count_stream(source, os.path.join(scratch, "se"), os.path.join(scratch, "seck"))
    batch = windows.session_count(readings, 1)
    closed = F.col("session_end") <= F.timestamp_seconds(F.lit(max_ts - 10))
    assert sorted(spark_rows(sessions.where(closed))[1]) == sorted(spark_rows(batch.where(closed))[1])
    sliding = jobs.sliding_count_stream(source, os.path.join(scratch, "sl"), os.path.join(scratch, "slck"))
    batch = windows.sliding_count(readings, 15, 1)
    closed = F.col("window_end") <= F.timestamp_seconds(F.lit(max_ts - 1))
    assert sorted(spark_rows(sliding.where(closed))[1]) == sorted(spark_rows(batch.where(closed))[1])


def test_late_readings_join_sessions_and_sliding_windows(spark, scratch):
    """The middle of every session lands last, with copies of earlier readings."""
    from sensorium.operators import windows
    from tests.data import READINGS_SCHEMA

    rows = [(i + 1, f"s{i % 2}", i // 4 + 5 * (i // 24), 1.0) for i in range(96)] + [(97, "s0", None, 1.0), (98, "s1", 500, 1.0)]
    parts = [[r for r in rows if r[0] % 24 < 8 or r[0] > 96], [r for r in rows if r[0] % 24 > 16] + rows[:5],
             [r for r in rows if 8 <= r[0] % 24 <= 16]]
    for name, job, operator in [("sessions", jobs.session_count_stream, windows.session_count), ("sliding", jobs.sliding_count_stream, windows.sliding_count)]:
        landing = os.path.join(scratch, name)
        for part in parts:
            spark.createDataFrame(part, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            found = job(stream_files(spark, landing, READINGS_SCHEMA), landing + "-out", landing + "-ck")
        want = operator(spark.createDataFrame(rows, READINGS_SCHEMA)).where("unix_timestamp(%s) <= 490" % found.columns[2])
        assert sorted(spark_rows(found)[1]) == sorted(spark_rows(want)[1]) != []


@pytest.mark.parametrize("chunk", [2, 1000])
def test_sessions_from_overlapping_parts(spark, chunk):
    from sensorium.operators import windows

    parts = [("a", 0, 50, 3), ("a", 2, 4, 2), ("a", 10, 10, 1), ("a", 51, 52, 2), ("a", 54, 60, 2), ("a", 54, 54, 1), ("a", 90, 90, 1), ("b", 7, 7, 1)]
    found = windows.merged_sessions(spark.createDataFrame(parts, "id string, _start long, _last long, count long"), 1, chunk)
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in found.collect()) == [("a", 0, 52, 8), ("a", 54, 60, 3), ("a", 90, 90, 1), ("b", 7, 7, 1)]


def test_replayed_batch_is_read_once(spark, scratch):
    from sensorium.streaming.runner import batch_log_writer, latest_by_key, read_log, read_version, write_version

    path = os.path.join(scratch, "log")
    write = batch_log_writer(path)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "id string, count long")
    write(first, 0)
    write(first, 0)
    write(spark.createDataFrame([("a", 5)], "id string, count long"), 1)
    assert sorted(tuple(r) for r in read_log(spark, path).collect()) == [("a", 1), ("a", 5), ("b", 2)]
    assert sorted(tuple(r) for r in latest_by_key(spark, path, ["id"]).collect()) == [("a", 5), ("b", 2)]
    table = os.path.join(scratch, "table")
    write_version(first, table, 0)
    write_version(first, table, 0)
    write_version(first.limit(1), table, 1)
    assert read_version(spark, table, 0).count() == 2
    assert read_version(spark, table).count() == 1
