"""Jobs over each sensor's readings in arrival order: counters, running
aggregates, keyed state, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import alerts, rolling, series
from sensorium.operators.partitioning import in_small_parts
from sensorium.operators.readings import valid_temperature
from sensorium.session import work_dir, write_and_read
from sensorium.sources.tables import read_table

# One row per arrival: rows sharing a seq are copies.
DISTINCT_READINGS = "(SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
VALID = "temperature IS NOT NULL AND NOT isnan(temperature)"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def keyed_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each sensor's readings 1, 2, 3, ... in arrival order."""
    return rolling.keyed_counter(_readings(spark, tables_dir))


KEYED_COUNTER_SQL = f"""
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count
FROM {DISTINCT_READINGS}
"""


def rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum temperature per sensor, other fields from its first reading."""
    return rolling.rolling_max(_readings(spark, tables_dir))


ROLLING_MAX_SQL = f"""
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq) AS temperature
FROM {DISTINCT_READINGS} WHERE {VALID}
"""


def rolling_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, the sensor's hottest record so far (earliest on ties)."""
    return rolling.rolling_max_by(_readings(spark, tables_dir))


ROLLING_MAX_BY_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_READINGS} WHERE {VALID}),
b AS (SELECT seq, id, max({{'t': temperature, 'ns': -seq, 'seq': seq, 'ts': "timestamp"}})
        OVER (PARTITION BY id ORDER BY seq) AS best FROM r)
SELECT seq, id, best.seq AS max_seq, best.ts AS "timestamp", best.t AS temperature FROM b
"""


def rolling_reduce_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with the newest reading's own timestamp."""
    return rolling.rolling_reduce_max(_readings(spark, tables_dir))


ROLLING_REDUCE_MAX_SQL = f"""
SELECT seq, id, "timestamp", max(temperature) OVER (PARTITION BY id ORDER BY seq) AS temperature
FROM {DISTINCT_READINGS} WHERE {VALID}
"""


def latest_reduced_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final folded value per sensor."""
    return rolling.latest_reduced(_readings(spark, tables_dir))


LATEST_REDUCED_PER_SENSOR_SQL = f"""
SELECT id, arg_max_null("timestamp", seq) AS "timestamp", max(temperature) AS temperature
FROM readings WHERE {VALID} GROUP BY id
"""


def keyed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's full temperature history in arrival order."""
    return rolling.keyed_history(_readings(spark, tables_dir))


KEYED_HISTORY_SQL = f"""
SELECT id, list(temperature ORDER BY seq) AS temperatures, count(*) AS n
FROM {DISTINCT_READINGS} GROUP BY id
"""


def keyed_map_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, the last-arrived temperature of that day."""
    return rolling.keyed_map_state(_readings(spark, tables_dir))


KEYED_MAP_STATE_SQL = f"""
SELECT id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       arg_max(temperature, seq) AS temperature
FROM readings WHERE {VALID} AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def global_arrival_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number all arrivals 1..N in seq order."""
    return rolling.global_arrival_number(_readings(spark, tables_dir))


GLOBAL_ARRIVAL_NUMBER_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM (SELECT DISTINCT seq FROM readings)
"""


def jump_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings differing from the sensor's previous one by at least 10 degrees."""
    return alerts.jump_alert(_readings(spark, tables_dir), 10.0)


JUMP_ALERT_SQL = f"""
WITH r AS (SELECT seq, id, temperature,
                  temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS change
           FROM {DISTINCT_READINGS} WHERE {VALID})
SELECT seq, id, temperature, change FROM r WHERE abs(change) >= 10.0
"""


def silence_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings not followed by the sensor's next reading within 10 s of event time."""
    return alerts.silence_alert(_readings(spark, tables_dir), 10)


SILENCE_ALERT_SQL = f"""
WITH r AS (SELECT id, seq, "timestamp",
                  lead("timestamp") OVER (PARTITION BY id ORDER BY seq) AS nxt
           FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL)
SELECT id, seq, to_timestamp("timestamp" + 10) AS alert_time FROM r
WHERE nxt IS NULL OR nxt >= "timestamp" + 10
"""


def sustained_rise_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature has not fallen for 10 s after a rise,
    written to the main output; readings at or below 30 degrees go to a
    low-temperature side output."""
    return sustained_rise_job(spark, _readings(spark, tables_dir), work_dir(spark, "sustained_rise_alert"))


def sustained_rise_job(spark: SparkSession, readings: DataFrame, out_dir: str,
                       interval_s: int = 10, low_threshold: float = 30.0) -> DataFrame:
    """The whole process-function job: alerts to the main output, readings at
    or below the threshold to a low-temperature side output."""
    from sensorium.operators.routing import side_output
    result = alerts.sustained_rise_alert(readings, interval_s)
    result.write.parquet(f"{out_dir}/alerts")
    (side_output(readings, low_threshold).where(F.col("route") == "low").drop("route")
     .write.parquet(f"{out_dir}/low"))
    return spark.read.parquet(f"{out_dir}/alerts")


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert feed from the jump, sustained-rise and silence rules, written
    to a single output."""
    readings = _readings(spark, tables_dir)
    jump = alerts.jump_alert(readings, 10.0, with_timestamp=True)
    parts = [
        jump.select(F.lit("jump").alias("kind"), "id",
                    F.timestamp_seconds("timestamp").alias("alert_time")),
        alerts.sustained_rise_alert(readings, 10).select(F.lit("rise").alias("kind"), "id", "alert_time"),
        alerts.silence_alert(readings, 10).select(F.lit("silence").alias("kind"), "id", "alert_time"),
    ]
    return write_and_read(parts[0].unionByName(parts[1]).unionByName(parts[2]), spark, "alert_digest")



SUSTAINED_RISE_ALERT_SQL = f"""
WITH RECURSIVE r AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS k, "timestamp" AS t, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM {DISTINCT_READINGS} WHERE {VALID} AND "timestamp" IS NOT NULL),
s(id, k, d, alert) AS (
  SELECT id, k, t + 10, CAST(NULL AS BIGINT) FROM r WHERE k = 1
  UNION ALL
  SELECT r.id, r.k,
         CASE WHEN s.d IS NOT NULL AND r.t >= s.d THEN r.t + 10
              WHEN s.d IS NULL THEN CASE WHEN r.temperature > r.prev THEN r.t + 10 END
              WHEN r.temperature < r.prev THEN NULL
              ELSE s.d END,
         CASE WHEN s.d IS NOT NULL AND r.t >= s.d THEN s.d END
  FROM s JOIN r ON r.id = s.id AND r.k = s.k + 1),
alerts AS (
  SELECT id, alert FROM s WHERE alert IS NOT NULL
  UNION ALL
  SELECT id, d FROM s WHERE d IS NOT NULL AND k = (SELECT max(k) FROM r WHERE r.id = s.id))
SELECT id, to_timestamp(alert) AS alert_time, 'sensor' || id || ' temperature 10 increase.' AS message
FROM alerts
"""

ALERT_DIGEST_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_READINGS}),
j AS (SELECT id, "timestamp", temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS change
      FROM r WHERE {VALID}),
s AS (SELECT id, "timestamp", lead("timestamp") OVER (PARTITION BY id ORDER BY seq) AS nxt
      FROM r WHERE "timestamp" IS NOT NULL)
SELECT 'jump' AS kind, id, to_timestamp("timestamp") AS alert_time FROM j WHERE abs(change) >= 10.0
UNION ALL
SELECT 'silence', id, to_timestamp("timestamp" + 10) FROM s WHERE nxt IS NULL OR nxt >= "timestamp" + 10
UNION ALL
SELECT 'rise', id, alert_time FROM ({SUSTAINED_RISE_ALERT_SQL})
"""


def warning_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents: unbroken runs of readings above 30 degrees, with length and peak."""
    return alerts.warning_episodes(_readings(spark, tables_dir), 30.0)


WARNING_EPISODES_SQL = f"""
WITH r AS (SELECT *, count(*) FILTER (WHERE temperature <= 30.0) OVER (PARTITION BY id ORDER BY seq) AS run,
                  count(*) FILTER (WHERE temperature <= 30.0) OVER (PARTITION BY id) AS lows
           FROM {DISTINCT_READINGS} WHERE {VALID})
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, to_timestamp(min("timestamp")) AS start_time,
       to_timestamp(max("timestamp")) AS end_time, count(*) AS count, max(temperature) AS max_temp, run < any_value(lows) AS ended
FROM r WHERE temperature > 30.0 GROUP BY id, run
"""


def alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert with the sensor's temperatures from five minutes before it to five
    minutes after."""
    alerted = alert_digest(spark, tables_dir).where("alert_time IS NOT NULL")
    moments = in_small_parts(alerted, ["id", "alert_time"], alerted.count()).distinct()
    usable = _readings(spark, tables_dir).where(valid_temperature() & F.col("timestamp").isNotNull())
    return series.around_moments(moments, usable)


ALERT_CONTEXT_SQL = f"""
WITH a AS (SELECT DISTINCT kind, id, alert_time, CAST(epoch(alert_time) AS BIGINT) AS t FROM ({ALERT_DIGEST_SQL}) WHERE alert_time IS NOT NULL),
r AS (SELECT * FROM {DISTINCT_READINGS} WHERE {VALID} AND "timestamp" IS NOT NULL)
SELECT a.kind, a.id, a.alert_time, count(r.seq) AS count, arg_min(r.temperature, (r."timestamp", r.seq)) AS first_temp,
       arg_max(r.temperature, (r."timestamp", r.seq)) AS last_temp, min(r.temperature) AS min_temp, max(r.temperature) AS max_temp
FROM a LEFT JOIN r ON r.id = a.id AND r."timestamp" BETWEEN a.t - 300 AND a.t + 300
GROUP BY a.kind, a.id, a.alert_time
"""
