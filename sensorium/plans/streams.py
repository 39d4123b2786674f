"""Streaming jobs over the project's tables. Each reads its table as a stream
of files, runs over everything available with its state and progress in a
checkpoint under `spark.checkpoint.dir`, and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.session import work_dir
from sensorium.sources.tables import read_table, stream_table
from sensorium.streaming import alerting, jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def rolling_max_by_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's hottest record so far, one result per streamed reading."""
    out, ck = _folders(spark, "rolling_max_by_stream")
    return jobs.rolling_max_by_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def jump_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts from streamed readings, previous temperatures in state."""
    out, ck = _folders(spark, "jump_alert_stream")
    return jobs.jump_alert_stream(stream_table(spark, tables_dir, "readings"), out, ck, 10.0)


def resumable_keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpointed count of distinct readings per sensor."""
    out, ck = _folders(spark, "resumable_keyed_count")
    return jobs.keyed_count_stream(stream_table(spark, tables_dir, "readings"), out, ck)


RESUMABLE_KEYED_COUNT_SQL = "SELECT id, count(DISTINCT seq) AS count FROM readings GROUP BY id"


def word_count_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals maintained from a stream of lines."""
    out, ck = _folders(spark, "word_count_stream_totals")
    return jobs.word_totals_stream(stream_table(spark, tables_dir, "word_lines"), out, ck)


def word_count_running_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts per occurrence from a stream of lines."""
    out, ck = _folders(spark, "word_count_running")
    return jobs.running_word_count_stream(stream_table(spark, tables_dir, "word_lines"), out, ck)


def readings_file_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor lines landed continuously, rejects quarantined."""
    out, ck = _folders(spark, "readings_file_stream_ingest")
    return jobs.land_lines_stream(stream_table(spark, tables_dir, "reading_lines"), out, ck)


def topic_readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records landed once each as typed readings."""
    out, ck = _folders(spark, "topic_readings_ingest")
    return jobs.topic_ingest_stream(stream_table(spark, tables_dir, "sensor_messages"), out, ck)


def topic_readings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record text of each valid topic record, for the output topic."""
    out, ck = _folders(spark, "topic_readings_export")
    return jobs.topic_export_stream(stream_table(spark, tables_dir, "sensor_messages"), out, ck)


def topic_latest_temperature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after upserting the latest temperature of each sensor
    seen on the topic."""
    out, ck = _folders(spark, "topic_latest_temperature_upsert")
    return jobs.topic_upsert_stream(stream_table(spark, tables_dir, "sensor_messages"),
                                    read_table(spark, tables_dir, "sensor_temp"), out, ck)


def tumbling_window_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor 15-second window counts, each emitted when its window closes."""
    out, ck = _folders(spark, "tumbling_window_count_stream")
    return jobs.tumbling_count_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def window_coldest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15-second window, emitted when it closes."""
    out, ck = _folders(spark, "window_coldest_stream")
    return jobs.coldest_reading_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def window_sum_with_lateness_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-second temperature sums of closed windows, with one minute of allowed
    lateness; later readings are written to a side output."""
    out, ck = _folders(spark, "window_sum_with_lateness_stream")
    return jobs.window_sum_with_lateness_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def sustained_rise_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained-rise alerts, each once the event time has passed its deadline."""
    out, ck = _folders(spark, "sustained_rise_stream")
    return alerting.sustained_rise_stream(stream_table(spark, tables_dir, "readings"), out, ck, 10)


def topic_alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump and sustained-rise alerts of the sensor topic, as published."""
    out, ck = _folders(spark, "topic_alert_feed")
    return alerting.topic_alert_feed(stream_table(spark, tables_dir, "sensor_messages"), out, ck)


# What the topic jobs accept: a non-null UTF-8 payload of at least three
# comma-separated fields, an integer second field, a finite decimal third field
# (spaces trimmed). Copies of a record (same topic, partition, offset) count once.
TOPIC_RECORDS_SQL = """
m AS (SELECT * FROM sensor_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
d AS (SELECT *, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt FROM m),
f AS (SELECT *, CASE WHEN txt = '' THEN ['']
                     WHEN regexp_replace(txt, ',+\\z', '') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(regexp_replace(txt, ',+\\z', ''), ',') END AS fields FROM d),
g AS (SELECT *, fields[1] AS f1, fields[2] AS f2,
             regexp_replace(fields[3], '^ +| +\\z', '', 'g') AS f3, len(fields) AS nf FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
             CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(f3 AS DOUBLE) END AS temp FROM g),
records AS (SELECT *, coalesce(txt IS NOT NULL AND nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL
                               AND NOT isnan(temp) AND NOT isinf(temp), false) AS ok FROM h)
"""

TOPIC_READINGS_INGEST_SQL = "WITH " + TOPIC_RECORDS_SQL + """
SELECT "partition", "offset", f1 AS id, ts AS "timestamp", temp AS temperature, "timestamp" AS msg_time
FROM records WHERE ok
"""

TOPIC_LATEST_TEMPERATURE_UPSERT_SQL = "WITH " + TOPIC_RECORDS_SQL + """,
l AS (SELECT f1 AS id, arg_max(temp, ("timestamp", "partition", "offset")) AS t FROM records WHERE ok GROUP BY f1)
SELECT coalesce(s.id, l.id) AS id, coalesce(l.t, s.temp) AS temp
FROM sensor_temp s FULL OUTER JOIN l ON s.id = l.id
"""

TOPIC_READINGS_EXPORT_SQL = "WITH " + TOPIC_RECORDS_SQL + """
SELECT "partition" AS source_partition, "offset" AS source_offset,
       'SensorReading{id=''' || f1 || ''', timestamp=' || CAST(ts AS VARCHAR) || ', temperature=' ||
       CASE WHEN CAST(temp AS VARCHAR) SIMILAR TO '-?[0-9]+' THEN CAST(temp AS VARCHAR) || '.0'
            ELSE CAST(temp AS VARCHAR) END || '}' AS value
FROM records WHERE ok
"""


def session_window_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time sessions (one-second gap) per sensor, emitted as they close."""
    out, ck = _folders(spark, "session_window_count_stream")
    return jobs.session_count_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def sliding_window_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor counts in 15-second windows sliding by one second, emitted as they close."""
    out, ck = _folders(spark, "sliding_window_count_stream")
    return jobs.sliding_count_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def silence_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence alerts (10 s) from streamed readings, with event-time timers."""
    out, ck = _folders(spark, "silence_alert_stream")
    return jobs.silence_alert_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def count_window_sliding_avg_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second reading of a sensor, the mean of its last ten, from a stream."""
    out, ck = _folders(spark, "count_window_sliding_avg_stream")
    return jobs.count_window_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def keyed_counter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's readings numbered in arrival order, from a stream."""
    out, ck = _folders(spark, "keyed_counter_stream")
    return jobs.keyed_counter_stream(stream_table(spark, tables_dir, "readings"), out, ck)


def rolling_max_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum per sensor with its first reading's timestamp, from a stream."""
    out, ck = _folders(spark, "rolling_max_stream")
    return jobs.running_max_stream(stream_table(spark, tables_dir, "readings"), out, ck, keep="first")


def rolling_reduce_max_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum per sensor with each reading's own timestamp, from a stream."""
    out, ck = _folders(spark, "rolling_reduce_max_stream")
    return jobs.running_max_stream(stream_table(spark, tables_dir, "readings"), out, ck, keep="own")
