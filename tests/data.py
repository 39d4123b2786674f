"""Small inputs built by the tests."""

from pyspark.sql import SparkSession

READINGS_SCHEMA = "seq long, id string, timestamp long, temperature double"

# Six sample records of a sensor text file, with their line number as seq.
SAMPLE = [
    (1, "sensor_1", 12345678, 11.1),
    (2, "sensor_2", 23456789, 22.2),
    (3, "sensor_6", 1234567890, 66.6),
    (4, "sensor_1", 1234567801, 11.2),
    (5, "sensor_2", 2345678901, 22.3),
    (6, "sensor_6", 123456789001, 66.4),
]


def readings(spark: SparkSession, rows, with_ingest: bool = False):
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    if with_ingest:
        df = df.selectExpr("*", "timestamp_seconds(timestamp) AS ingest_time")
    return df


def one_key(spark: SparkSession, points, key: str = "s"):
    """Readings of one sensor from (time, temperature) pairs, in arrival order."""
    return readings(spark, [(i + 1, key, t, float(v)) for i, (t, v) in enumerate(points)])
