"""Source-quality reports: what arrives dirty, per sensor and per topic partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators.partitioning import in_small_parts

FAULT_CODE = 9999.0  # temperature value the sensors send when a probe fails


def reading_quality(readings: DataFrame) -> DataFrame:
    """Per sensor: rows received, distinct readings (by seq), redelivered
    copies, replays (a reading repeating an earlier reading's timestamp and
    temperature under a new seq), and readings with a missing timestamp, a
    missing or NaN temperature, or the fault code. Copies are merged by (id, seq),
    then readings by (timestamp, temperature), where all but the first are replays.
    Both steps deal the rows in parts of limited size; only sums go to the sensor."""
    rows = readings.count()
    per_seq = in_small_parts(readings.select("id", "seq", "timestamp", "temperature"), ["id", "seq"], rows).groupBy("id", "seq").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("timestamp").alias("timestamp"),
        F.first("temperature").alias("temperature"))
    t = F.col("temperature")
    # Readings without a timestamp are spread by seq instead.
    dealt = in_small_parts(per_seq.withColumn("_at", F.coalesce("timestamp", "seq")), ["id", "_at"], rows)
    equal = dealt.groupBy("id", "_at", "timestamp", "temperature").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return equal.groupBy("id").agg(
        F.sum("_rows").alias("rows"),
        F.sum(n).alias("readings"),
        (F.sum("_rows") - F.sum(n)).alias("copies"),
        F.sum(F.when(F.col("timestamp").isNotNull() & t.isNotNull(), n - 1).otherwise(0)).alias("replays"),
        readings_if(F.col("timestamp").isNull()).alias("missing_timestamp"),
        readings_if(t.isNull()).alias("missing_temperature"),
        readings_if(F.isnan(t)).alias("nan_temperature"),
        readings_if(t == F.lit(FAULT_CODE)).alias("fault_code"))


def topic_partition_quality(decoded: DataFrame) -> DataFrame:
    """Per topic partition: records received, distinct records (by offset),
    redelivered copies, producer retries (a key and payload repeated at a new
    offset), and distinct records that are undecodable or unparsable.
    Expects `decode_records` output (column `_p`)."""
    per_offset = decoded.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("key").alias("key"), F.first("value").alias("value"),
        F.first("_p.ok").alias("ok"),
        F.first(F.col("value").isNotNull()
                & F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))).alias("decodable"))
    payload = F.when(F.col("value").isNotNull(), F.struct("key", "value"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        (F.count(payload) - F.count_distinct(payload)).alias("retries"),
        F.count_if(~F.col("decodable")).alias("undecodable"),
        F.count_if(F.col("decodable") & ~F.col("ok")).alias("unparsable"))


FAULT_CODE = 9999.0


def clean_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, unusable): one row per real measurement with a tidy sensor id, and
    the readings without a timestamp or a usable temperature, as they came.

    Ids lose surrounding spaces and upper-case letters A to Z. Of readings equal in
    id, timestamp and temperature, the first to arrive is kept; copies count once.
    """
    t = F.col("temperature")
    usable = F.coalesce(F.col("timestamp").isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf")) & (t != FAULT_CODE), F.lit(False))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tidy = F.translate(F.trim("id"), upper, upper.lower())
    columns = ["seq", "id", "timestamp", "temperature", "ingest_time"]
    clean = (readings.where(usable).select("seq", tidy.alias("id"), "timestamp", "temperature", "ingest_time")
             .groupBy("id", "timestamp", "temperature").agg(F.min_by(F.struct("seq", "ingest_time"), "seq").alias("_r")))
    return (clean.select("_r.seq", "id", "timestamp", "temperature", "_r.ingest_time"),
            readings.where(~usable).select(*columns).dropDuplicates(["seq"]))
