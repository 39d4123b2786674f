"""Number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_range(spark: SparkSession, start: int, end: int,
                   partitions: int | None = None) -> DataFrame:
    """The whole numbers `start..end`, both ends included, generated in parallel."""
    return spark.range(start, end + 1, 1, partitions).withColumnRenamed("id", "value")


def sequence_between(df: DataFrame, start: str, end: str) -> DataFrame:
    """`sequence_range` with both ends read from a one-row DataFrame of bounds
    (two numbers are fetched; the range itself is generated in parallel)."""
    bounds = df.select(F.col(start).cast("long").alias("lo"), F.col(end).cast("long").alias("hi"))
    spark = df.sparkSession
    row = bounds.first()
    if row is None or row.lo is None or row.hi is None:
        return spark.range(0).withColumnRenamed("id", "value")
    return sequence_range(spark, row.lo, row.hi)
