"""Jobs on event time, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.functions.time import event_time
from sensorium.operators import watermarks as WM
from sensorium.session import work_dir, write_and_read
from sensorium.sources.tables import read_table

DISTINCT_READINGS = "(SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
VALID = "temperature IS NOT NULL AND NOT isnan(temperature)"

# Each arrival with a timestamp, its 15-second window start `ws` and the largest
# earlier event time `m` (seconds); the class follows the allowed-lateness rule.
CLASSIFIED = f"""
WITH a AS (SELECT *, "timestamp" - (("timestamp" % 15) + 15) % 15 AS ws,
                  max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL),
c AS (SELECT *, m * 1000 - 1000 AS wm, (ws + 15) * 1000 - 1 AS fire_at FROM a),
classified AS (SELECT *, CASE WHEN wm IS NULL OR wm < fire_at THEN 'on_time'
                              WHEN wm < fire_at + 60000 THEN 'allowed' ELSE 'late' END AS lateness FROM c)
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WM.classify_lateness(_readings(spark, tables_dir), 15, 1000, 60_000)


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its event time from the timestamp in seconds."""
    return _readings(spark, tables_dir).select("seq", "id", "timestamp",
                                               event_time("timestamp").alias("event_time"))


ASSIGN_EVENT_TIME_SQL = """
SELECT seq, id, "timestamp", to_timestamp("timestamp") AS event_time FROM readings
"""


def watermark_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-second bounded watermark in force at each arrival."""
    return WM.watermark_bounded(_readings(spark, tables_dir), 1000)


WATERMARK_BOUNDED_SQL = f"""
WITH a AS (SELECT seq, id, "timestamp",
                  max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL)
SELECT seq, id, to_timestamp("timestamp") AS event_time,
       to_timestamp(0) + to_milliseconds(m * 1000 - 1000) AS watermark,
       coalesce("timestamp" * 1000 < m * 1000 - 1000, false) AS behind
FROM a
"""


def watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending-time watermark with out-of-order flags."""
    return WM.watermark_ascending(_readings(spark, tables_dir))


WATERMARK_ASCENDING_SQL = f"""
WITH a AS (SELECT seq, id, "timestamp",
                  max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL)
SELECT seq, id, to_timestamp("timestamp") AS event_time,
       to_timestamp(0) + to_milliseconds(m * 1000 - 1) AS watermark,
       coalesce("timestamp" < m, false) AS out_of_order
FROM a
"""


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings past their window's one-minute allowed lateness."""
    return WM.late_side_output(_classified(spark, tables_dir))


LATE_SIDE_OUTPUT_SQL = CLASSIFIED + """
SELECT seq, id, "timestamp", temperature, to_timestamp(ws) AS window_start
FROM classified WHERE lateness = 'late'
"""


def lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day: on-time, allowed-late and late reading counts."""
    return WM.lateness_report(_classified(spark, tables_dir))


LATENESS_REPORT_SQL = CLASSIFIED + """
SELECT id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       count(*) FILTER (WHERE lateness = 'on_time') AS on_time,
       count(*) FILTER (WHERE lateness = 'allowed') AS allowed,
       count(*) FILTER (WHERE lateness = 'late') AS late
FROM classified GROUP BY 1, 2
"""


def window_sum_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final 15-second window sums with one minute of allowed lateness; late
    readings are written to a side output beside the sums."""
    return window_sum_with_lateness_job(spark, _readings(spark, tables_dir),
                                        work_dir(spark, "window_sum_with_lateness"))


def window_sum_with_lateness_job(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """The late-data job: final window sums to one output, late readings to a
    side output, both from one classification of the input."""
    classified = WM.classify_lateness(readings, 15, 1000, 60_000).persist()
    try:
        WM.window_sum_with_lateness(classified, 15).write.parquet(f"{out_dir}/sums")
        WM.late_side_output(classified).write.parquet(f"{out_dir}/late")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/sums")


WINDOW_SUM_WITH_LATENESS_SQL = CLASSIFIED + f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) AS count,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) AS temp_sum
FROM classified WHERE lateness <> 'late' AND {VALID} GROUP BY id, ws
"""


def allowed_lateness_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full firing log of 15-second windows with one minute of allowed lateness."""
    return WM.allowed_lateness_firings(_classified(spark, tables_dir), 15)


ALLOWED_LATENESS_FIRINGS_SQL = CLASSIFIED + f""",
v AS (SELECT *, CAST(temperature AS DECIMAL(38,10)) AS t FROM classified WHERE lateness <> 'late' AND {VALID}),
o AS (SELECT id, ws, count(*) AS n0, sum(t) AS s0 FROM v WHERE lateness = 'on_time' GROUP BY id, ws),
l AS (SELECT id, ws, row_number() OVER w AS firing, sum(t) OVER w AS s FROM v WHERE lateness = 'allowed'
      WINDOW w AS (PARTITION BY id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, CAST(0 AS INTEGER) AS firing,
       n0 AS count, CAST(s0 AS DOUBLE) AS temp_sum FROM o
UNION ALL
SELECT l.id, to_timestamp(l.ws), to_timestamp(l.ws + 15), CAST(l.firing AS INTEGER),
       coalesce(o.n0, 0) + l.firing, CAST(coalesce(o.s0, 0) + l.s AS DOUBLE)
FROM l LEFT JOIN o USING (id, ws)
"""


def window_coldest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15-second window, late rows dropped,
    written as the job's output."""
    return write_and_read(WM.window_coldest_on_time(_readings(spark, tables_dir), 15, 1000),
                          spark, "window_coldest_reading")


WINDOW_COLDEST_READING_SQL = f"""
WITH a AS (SELECT *, "timestamp" - (("timestamp" % 15) + 15) % 15 AS ws,
                  max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM {DISTINCT_READINGS} WHERE "timestamp" IS NOT NULL),
k AS (SELECT * FROM a WHERE (m IS NULL OR m * 1000 - 1000 < (ws + 15) * 1000 - 1) AND {VALID})
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       arg_min(seq, (temperature, seq)) AS seq, arg_min("timestamp", (temperature, seq)) AS "timestamp",
       min(temperature) AS temperature
FROM k GROUP BY id, ws
"""


def late_readings_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowing job's published sums, completed with the readings it set aside."""
    out = work_dir(spark, "late_readings_merge")
    classified = _classified(spark, tables_dir)
    WM.window_sum_with_lateness(classified, 15).write.parquet(f"{out}/sums")
    WM.late_side_output(classified).write.parquet(f"{out}/late")
    return WM.merge_late_readings(spark.read.parquet(f"{out}/sums"), spark.read.parquet(f"{out}/late"), 15)


LATE_READINGS_MERGE_SQL = CLASSIFIED + f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end, count(*) FILTER (WHERE lateness != 'late') AS published,
       count(*) FILTER (WHERE lateness = 'late') AS merged, count(*) AS count,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) AS temp_sum
FROM classified WHERE {VALID} GROUP BY id, ws
"""
