"""Known results on small inputs, and boundary cases of each rule."""

import pytest
from pyspark.sql import functions as F

from sensorium.operators import alerts, rolling, routing, watermarks, windows, words
from tests.data import SAMPLE, one_key, readings


def rows_by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_rolling_max_keeps_first_timestamp(spark):
    got = rows_by_seq(rolling.rolling_max(readings(spark, SAMPLE)), "timestamp", "temperature")
    assert got == [(12345678, 11.1), (23456789, 22.2), (1234567890, 66.6),
                   (12345678, 11.2), (23456789, 22.3), (1234567890, 66.6)]


def test_rolling_max_by_keeps_whole_record(spark):
    got = rows_by_seq(rolling.rolling_max_by(readings(spark, SAMPLE)), "timestamp", "temperature")
    assert got == [(12345678, 11.1), (23456789, 22.2), (1234567890, 66.6),
                   (1234567801, 11.2), (2345678901, 22.3), (1234567890, 66.6)]


def test_rolling_reduce_takes_newest_timestamp(spark):
    got = rows_by_seq(rolling.rolling_reduce_max(readings(spark, SAMPLE)), "timestamp", "temperature")
    assert got == [(12345678, 11.1), (23456789, 22.2), (1234567890, 66.6),
                   (1234567801, 11.2), (2345678901, 22.3), (123456789001, 66.6)]


def test_max_by_tie_keeps_first_record(spark):
    df = one_key(spark, [(0, 5), (1, 5), (2, 5)])
    assert [r.max_seq for r in rolling.rolling_max_by(df).orderBy("seq").collect()] == [1, 1, 1]


def test_keyed_counter_and_jump_alert_on_sample(spark):
    df = readings(spark, SAMPLE)
    assert rows_by_seq(rolling.keyed_counter(df), "count") == [(1,), (1,), (1,), (2,), (2,), (2,)]
    assert alerts.jump_alert(df, 10.0).count() == 0


def test_routing_on_sample(spark):
    tagged = routing.route_tags(readings(spark, SAMPLE), 30.0)
    high = [r.seq for r in routing.select_tags(tagged, ["high"]).collect()]
    low = [r.seq for r in routing.select_tags(tagged, ["low"]).collect()]
    both = routing.select_tags(tagged, ["high", "low"]).count()
    assert sorted(high) == [3, 6] and sorted(low) == [1, 2, 4, 5] and both == 6
    status = {r.seq: r.status for r in routing.connect_status(tagged).collect()}
    assert status == {1: "normal", 2: "normal", 3: "warning message!", 4: "normal", 5: "normal",
                      6: "warning message!"}
    assert routing.union_streams(tagged).count() == 12


def test_threshold_is_exclusive(spark):
    tagged = routing.route_tags(one_key(spark, [(0, 30.0), (1, 30.01)]), 30.0)
    assert [r.tags for r in tagged.orderBy("seq").collect()] == [["low"], ["high"]]


def test_latest_per_key_on_sample(spark):
    got = {r.id: r.temperature for r in rolling.latest_per_key(readings(spark, SAMPLE)).collect()}
    assert got == {"sensor_1": 11.2, "sensor_2": 22.3, "sensor_6": 66.4}


def test_word_count_of_reconstructed_lines(spark):
    # Made up for the test: four short lines sharing one word.
    lines = spark.createDataFrame([(1, "hello world"), (2, "hello stream"), (3, "hello spark"),
                                   (4, "hello batch")], "line_id long, value string")
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"hello": 4, "world": 1, "stream": 1, "spark": 1, "batch": 1}
    running = [r["count"] for r in words.running_word_count(lines).where("word = 'hello'")
               .orderBy("line_id").collect()]
    assert running == [1, 2, 3, 4]


def test_tumbling_boundaries(spark):
    got = windows.tumbling_count(one_key(spark, [(0, 1), (14, 1), (15, 1)]), 15)
    assert sorted((r.window_start.timestamp(), r["count"]) for r in got.collect()) == [(0, 2), (15, 1)]


def test_sliding_window_fan_out(spark):
    got = windows.sliding_count(one_key(spark, [(100, 1)]), 15, 1)
    assert got.count() == 15


def test_session_gap_merges_at_exactly_one_gap(spark):
    got = windows.session_count(one_key(spark, [(0, 1), (1, 1), (3, 1)]), 1)
    sessions = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r["count"])
                      for r in got.collect())
    assert sessions == [(0, 2, 2), (3, 4, 1)]


def test_count_windows(spark):
    tumbling = windows.count_window_tumbling(one_key(spark, [(i, i) for i in range(1, 6)]), 2)
    assert [r.avg_temp for r in tumbling.orderBy("window_no").collect()] == [1.5, 3.5]
    sliding = windows.count_window_sliding(one_key(spark, [(i, i) for i in range(1, 7)]), 3, 2)
    assert [r.avg_temp for r in sliding.orderBy("seq").collect()] == [1.5, 3.0, 5.0]


def test_count_window_mean_on_sample(spark):
    got = windows.count_window_sliding(readings(spark, SAMPLE), 10, 2)
    assert {r.id: r.avg_temp for r in got.collect()} == pytest.approx(
        {"sensor_1": 11.15, "sensor_2": 22.25, "sensor_6": 66.5})


def test_jump_alert_both_directions(spark):
    got = alerts.jump_alert(one_key(spark, [(0, 20), (1, 30), (2, 39), (3, 25)]), 10.0)
    assert [(r.temperature, r.change) for r in got.orderBy("seq").collect()] == [(30.0, 10.0), (25.0, -14.0)]


def test_silence_alert(spark):
    got = alerts.silence_alert(one_key(spark, [(0, 1), (5, 1), (20, 1)]), 10)
    assert sorted(r.alert_time.timestamp() for r in got.collect()) == [15, 30]


def test_sustained_rise(spark):
    points = [(0, 10), (4, 11), (8, 11), (12, 5), (15, 4), (16, 6), (20, 7)]
    got = alerts.sustained_rise_alert(one_key(spark, points), 10)
    assert sorted(r.alert_time.timestamp() for r in got.collect()) == [10, 26]
    assert {r.message for r in got.collect()} == {"sensors temperature 10 increase."}


def test_late_data_rule(spark):
    times = [1, 14, 15, 13, 16, 2, 75, 3, 76, 4]
    df = one_key(spark, [(t, 1.0) for t in times])
    classes = [r.lateness for r in watermarks.classify_lateness(df, 15, 1000, 60_000).orderBy("seq").collect()]
    assert classes == ["on_time"] * 5 + ["allowed", "on_time", "allowed", "on_time", "late"]
    firings = watermarks.allowed_lateness_firings(watermarks.classify_lateness(df, 15, 1000, 60_000), 15)
    first = [(r.firing, r["count"]) for r in firings.where(F.col("window_start") == F.timestamp_seconds(F.lit(0)))
             .orderBy("firing").collect()]
    assert first == [(0, 3), (1, 4), (2, 5)]
    late = watermarks.late_side_output(watermarks.classify_lateness(df, 15, 1000, 60_000))
    assert [r.seq for r in late.collect()] == [10]


def test_watermark_never_decreases(spark):
    df = one_key(spark, [(5, 1), (3, 1), (9, 1), (1, 1), (9, 1)])
    wm = [r.watermark for r in watermarks.watermark_bounded(df, 1000).orderBy("seq").collect()]
    assert wm[0] is None
    assert all(a <= b for a, b in zip(wm[1:], wm[2:]))
    flags = [r.out_of_order for r in watermarks.watermark_ascending(df).orderBy("seq").collect()]
    assert flags == [False, True, False, True, False]
