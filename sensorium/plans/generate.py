"""Jobs producing data: generated readings and number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.sources.generator import generate_readings as generate
from sensorium.sources.ranges import sequence_between
from sensorium.sources.tables import read_table

DEFAULT_TICKS = 1000
DEFAULT_SEED = 42


def generate_readings(spark: SparkSession, tables_dir: str, ticks: int = DEFAULT_TICKS,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Random-walk readings for every sensor of the keyed temperature table."""
    return generate(read_table(spark, tables_dir, "sensor_temp").select("id"), ticks, seed)


def sequence_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole epoch minute from the earliest to the latest reading
    timestamp, both included: a time spine for gap filling and completeness
    checks."""
    readings = read_table(spark, tables_dir, "readings")
    minute = F.floor(F.col("timestamp") / F.lit(60))
    bounds = readings.agg(F.min(minute).alias("lo"), F.max(minute).alias("hi"))
    return sequence_between(bounds, "lo", "hi")


SEQUENCE_RANGE_SQL = """
SELECT range AS value FROM range((SELECT min(floor("timestamp" / 60)) FROM readings)::BIGINT,
                                 (SELECT max(floor("timestamp" / 60)) FROM readings)::BIGINT + 1)
"""
