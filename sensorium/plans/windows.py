"""Jobs computing time windows, sessions and count windows per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import windows as W
from sensorium.sources.tables import read_table

DISTINCT_READINGS = "(SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
VALID = "temperature IS NOT NULL AND NOT isnan(temperature)"
EXACT_SUM = "CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE)"


def _ws(size: int) -> str:
    return f'("timestamp" - (("timestamp" % {size}) + {size}) % {size})'


def _windowed(size: int, valid: bool = False) -> str:
    cond = f'"timestamp" IS NOT NULL' + (f" AND {VALID}" if valid else "")
    return f"(SELECT *, {_ws(size)} AS ws FROM {DISTINCT_READINGS} WHERE {cond})"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def tumbling_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and 15-second event-time window."""
    return W.tumbling_count(_readings(spark, tables_dir), 15)


TUMBLING_WINDOW_COUNT_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS count
FROM {_windowed(15)} GROUP BY id, ws
"""


def window_end_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 15-second window: the window end in epoch ms and the count."""
    return W.window_end_count(_readings(spark, tables_dir), 15)


WINDOW_END_COUNT_SQL = f"""
SELECT id, (ws + 15) * 1000 AS window_end_ms, count(*) AS count FROM {_windowed(15)} GROUP BY id, ws
"""


def window_first_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived reading per sensor and 15-second window."""
    return W.window_first_reading(_readings(spark, tables_dir), 15)


WINDOW_FIRST_READING_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       min(seq) AS seq, arg_min_null("timestamp", seq) AS "timestamp",
       arg_min_null(temperature, seq) AS temperature
FROM {_windowed(15)} GROUP BY id, ws
"""


def window_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window."""
    return W.window_mean(_readings(spark, tables_dir), 15)


WINDOW_MEAN_TEMPERATURE_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       count(*) AS n, {EXACT_SUM} / count(*) AS avg_temp
FROM {_windowed(15, True)} GROUP BY id, ws
"""


def window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature sum per sensor and 15-second window, timestamp of the first arrival."""
    return W.window_sum(_readings(spark, tables_dir), 15)


WINDOW_SUM_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       arg_min("timestamp", seq) AS "timestamp", {EXACT_SUM} AS temperature
FROM {_windowed(15, True)} GROUP BY id, ws
"""


def window_stats_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, minimum, maximum, mean and sum of temperature per sensor."""
    return W.window_stats(_readings(spark, tables_dir), 3600)


WINDOW_STATS_PER_SENSOR_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       count(*) AS n, min(temperature) AS min_temp, max(temperature) AS max_temp,
       {EXACT_SUM} / count(*) AS avg_temp, {EXACT_SUM} AS sum_temp
FROM {_windowed(3600, True)} GROUP BY id, ws
"""


def window_readings_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of each sensor's 15-second window as one ordered list."""
    return W.window_readings_list(_readings(spark, tables_dir), 15)


WINDOW_READINGS_LIST_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       list({{'seq': seq, 'timestamp': "timestamp", 'temperature': temperature}} ORDER BY seq) AS readings
FROM {_windowed(15)} GROUP BY id, ws
"""


def all_sensors_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean temperature per 15-second window over all sensors."""
    return W.all_sensors_window(_readings(spark, tables_dir), 15)


ALL_SENSORS_WINDOW_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS count,
       CAST(sum(CAST(CASE WHEN {VALID} THEN temperature END AS DECIMAL(38,10))) AS DOUBLE)
         / count(*) FILTER (WHERE {VALID}) AS avg_temp
FROM {_windowed(15)} GROUP BY ws
"""


def sliding_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor in 15-second windows starting every second."""
    return W.sliding_count(_readings(spark, tables_dir), 15, 1)


SLIDING_WINDOW_COUNT_SQL = f"""
WITH r AS (SELECT id, "timestamp" FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL),
w AS (SELECT id, unnest(range("timestamp" - 14, "timestamp" + 1)) AS ws FROM r)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS count
FROM w GROUP BY id, ws
"""


def tumbling_proctime_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and 15-second window of arrival time."""
    return W.tumbling_proctime_count(_readings(spark, tables_dir), 15)


TUMBLING_PROCTIME_COUNT_SQL = f"""
WITH r AS (SELECT id, epoch_us(ingest_time) AS t FROM {DISTINCT_READINGS}),
w AS (SELECT id, t - ((t % 15000000) + 15000000) % 15000000 AS ws FROM r)
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 15000000) AS window_end,
       count(*) AS count
FROM w GROUP BY id, ws
"""


def session_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time sessions per sensor with a one-second gap."""
    return W.session_count(_readings(spark, tables_dir), 1)


SESSION_WINDOW_COUNT_SQL = f"""
WITH r AS (SELECT id, seq, "timestamp" AS t FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= 1 THEN 0 ELSE 1 END AS s FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, to_timestamp(min(t)) AS session_start, to_timestamp(max(t) + 1) AS session_end, count(*) AS count
FROM g GROUP BY id, sid
"""


def session_proctime_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-time sessions per sensor with a one-second gap."""
    return W.session_proctime_count(_readings(spark, tables_dir), 1)


SESSION_PROCTIME_COUNT_SQL = f"""
WITH r AS (SELECT id, seq, epoch_us(ingest_time) AS t FROM {DISTINCT_READINGS}),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= 1000000 THEN 0 ELSE 1 END AS s FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, (to_timestamp(0) + to_microseconds(min(t))) AS session_start, (to_timestamp(0) + to_microseconds(max(t) + 1000000)) AS session_end,
       count(*) AS count
FROM g GROUP BY id, sid
"""


def count_window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of each full group of 100 consecutive readings per sensor."""
    return W.count_window_tumbling(_readings(spark, tables_dir), 100)


COUNT_WINDOW_TUMBLING_SQL = f"""
WITH r AS (SELECT id, seq, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS k
           FROM {DISTINCT_READINGS} WHERE {VALID})
SELECT id, (k - 1) // 100 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       {EXACT_SUM} / count(*) AS avg_temp
FROM r GROUP BY id, (k - 1) // 100 + 1 HAVING count(*) = 100
"""


def count_window_sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second reading of a sensor, the mean over its last ten readings."""
    return W.count_window_sliding(_readings(spark, tables_dir), 10, 2)


COUNT_WINDOW_SLIDING_AVG_SQL = f"""
WITH r AS (SELECT id, seq, CAST(temperature AS DECIMAL(38,10)) AS t,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS k
           FROM {DISTINCT_READINGS} WHERE {VALID}),
w AS (SELECT seq, id, k, count(*) OVER win AS n, sum(t) OVER win AS s FROM r
      WINDOW win AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT seq, id, n, CAST(s AS DOUBLE) / n AS avg_temp FROM w WHERE k % 2 = 0
"""
