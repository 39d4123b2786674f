"""Monitoring jobs: quality of the readings and of the sensor topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.custom import DecayingMean, aggregate_by_key
from sensorium.operators.quality import clean_readings, reading_quality, topic_partition_quality
from sensorium.operators.recovery import recover_readings
from sensorium.operators.series import hourly_series
from sensorium.plans.lines import ingest_lines
from sensorium.plans.streams import TOPIC_RECORDS_SQL
from sensorium.session import work_dir
from sensorium.sources.tables import read_table
from sensorium.streaming.jobs import decode_records, distinct_records


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: rows, readings, copies, replays, missing fields, NaN and fault codes."""
    return reading_quality(read_table(spark, tables_dir, "readings"))


READING_QUALITY_REPORT_SQL = """
WITH s AS (SELECT id, seq, count(*) AS n, any_value("timestamp") AS ts, any_value(temperature) AS t
           FROM readings GROUP BY id, seq)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS readings, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE ts IS NOT NULL AND t IS NOT NULL)
         - count(DISTINCT CASE WHEN ts IS NOT NULL AND t IS NOT NULL THEN (ts, t) END) AS replays,
       count(*) FILTER (WHERE ts IS NULL) AS missing_timestamp,
       count(*) FILTER (WHERE t IS NULL) AS missing_temperature,
       count(*) FILTER (WHERE isnan(t)) AS nan_temperature,
       count(*) FILTER (WHERE t = 9999.0) AS fault_code
FROM s GROUP BY id
"""


def topic_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, copies, producer retries, undecodable and unparsable records."""
    return topic_partition_quality(decode_records(read_table(spark, tables_dir, "sensor_messages")))


TOPIC_INGEST_REPORT_SQL = "WITH " + TOPIC_RECORDS_SQL + """,
c AS (SELECT topic, "partition", "offset", count(*) AS n FROM sensor_messages GROUP BY ALL)
SELECT r.topic, r."partition", CAST(sum(c.n) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(c.n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE r.value IS NOT NULL)
         - count(DISTINCT CASE WHEN r.value IS NOT NULL THEN (r.key, r.value) END) AS retries,
       count(*) FILTER (WHERE r.txt IS NULL) AS undecodable,
       count(*) FILTER (WHERE r.txt IS NOT NULL AND NOT r.ok) AS unparsable
FROM records r JOIN c USING (topic, "partition", "offset") GROUP BY r.topic, r."partition"
"""


def curated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings table as written; unusable readings go to a quarantine
    folder beside it."""
    out = work_dir(spark, "curated_readings")
    clean, unusable = clean_readings(read_table(spark, tables_dir, "readings"))
    clean.write.parquet(f"{out}/clean")
    unusable.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


CURATED_READINGS_SQL = """
WITH u AS (SELECT * REPLACE (translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id) FROM readings
           WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
                 AND temperature != 9999.0)
SELECT seq, id, "timestamp", temperature, ingest_time FROM u
QUALIFY row_number() OVER (PARTITION BY id, "timestamp", temperature ORDER BY seq) = 1
"""


def sensor_temperature_level(spark: SparkSession, tables_dir: str, half_life: float = 3600.0) -> DataFrame:
    """Each sensor's present temperature level: the mean of its clean readings, where
    one that is `half_life` seconds older counts half as much."""
    clean, _ = clean_readings(read_table(spark, tables_dir, "readings"))
    levels = aggregate_by_key(clean.select("id", "timestamp", "temperature"), "id", DecayingMean(half_life))
    return levels.select("id", "count", F.timestamp_seconds("latest").alias("latest"), "level")


SENSOR_TEMPERATURE_LEVEL_SQL = f"""
WITH c AS ({CURATED_READINGS_SQL}),
w AS (SELECT *, 0.5 ** ((max("timestamp") OVER (PARTITION BY id) - "timestamp") / 3600.0) AS weight FROM c)
SELECT id, count(*) AS count, to_timestamp(max("timestamp")) AS latest, sum(weight * temperature) / sum(weight) AS level
FROM w GROUP BY id
"""


def hourly_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's clean readings as an hourly series without gaps."""
    clean, _ = clean_readings(read_table(spark, tables_dir, "readings"))
    return hourly_series(clean)


HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH c AS ({CURATED_READINGS_SQL}),
r AS (SELECT *, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS nxt FROM c),
h AS (SELECT id, unnest(generate_series(min("timestamp") // 3600, max("timestamp") // 3600)) * 3600 AS h FROM c GROUP BY id),
s AS (SELECT h.id, h.h, r."timestamp" AS t, r.seq, r.temperature,
             least(coalesce(r.nxt, h.h + 3600), h.h + 3600) - greatest(r."timestamp", h.h) AS seconds
      FROM h JOIN r ON r.id = h.id AND r."timestamp" < h.h + 3600 AND (r.nxt IS NULL OR r.nxt > h.h OR r."timestamp" >= h.h))
SELECT id, to_timestamp(h) AS hour, count(*) FILTER (WHERE t >= h) AS count,
       sum(temperature * seconds) / sum(seconds) AS avg_temp, arg_max(temperature, (t, seq)) AS end_temp
FROM s GROUP BY id, h
"""


def recover_quarantined(lines: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Recover readings from rejected lines (line_id, value) and topic records
    (partition, offset, value in bytes). Readings go to `recovered`, all other
    texts to `remaining`, which can be gone through again. Returns the readings."""
    text = F.col("value").cast("string")
    texts = lines.select(F.lit("file").alias("source"), F.lit(None).cast("int").alias("partition"), F.col("line_id").alias("position"), F.col("value").alias("text"), F.lit(None).cast("binary").alias("payload"))
    texts = texts.unionByName(records.select(F.lit("topic").alias("source"), "partition", F.col("offset").alias("position"),
                                             F.when(F.is_valid_utf8(text), text).alias("text"), F.col("value").alias("payload")))
    recovered, remaining = recover_readings(texts)
    recovered.drop("payload").write.parquet(f"{out_dir}/recovered")
    remaining.write.parquet(f"{out_dir}/remaining")
    return lines.sparkSession.read.parquet(f"{out_dir}/recovered")


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings recovered from what the file and topic ingests reject."""
    out = work_dir(spark, "quarantine_recovery")
    ingest_lines(read_table(spark, tables_dir, "reading_lines"), f"{out}/lines")
    decoded = decode_records(distinct_records(read_table(spark, tables_dir, "sensor_messages")))
    return recover_quarantined(spark.read.parquet(f"{out}/lines/rejected"), decoded.where("NOT _p.ok"), out)
