"""Even time series from readings that come in bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.operators.partitioning import in_small_parts

HOUR = 3600


def hourly_series(readings: DataFrame) -> DataFrame:
    """Per sensor and hour, from its first reading's hour to its last's: the
    readings, the mean over time of the temperature in force, and the one in force
    at the end. A temperature is in force until the sensor's next reading.

    Takes clean readings (seq, id, timestamp in seconds, temperature). They are
    first worked out within each hour, so that a sensor with many readings is
    spread over tasks; only one row per hour is then ordered per sensor, to carry
    temperatures over the edges of hours and fill the hours between.
    """
    start = F.col("timestamp") - F.expr(f"pmod(timestamp, {HOUR})")
    within = Window.partitionBy("id", "_hour").orderBy("timestamp", "seq")
    until = F.coalesce(F.lead("timestamp").over(within), F.col("_hour") + HOUR)
    df = readings.select("id", start.alias("_hour"), "timestamp", "seq", "temperature")
    df = df.withColumn("_area", F.col("temperature") * (until - F.col("timestamp")))
    hours = df.groupBy("id", "_hour").agg(
        F.count(F.lit(1)).alias("count"), F.min("timestamp").alias("_first"), F.sum("_area").alias("_area"),
        F.max_by("temperature", F.struct("timestamp", "seq")).alias("end_temp"))

    by_hour = Window.partitionBy("id").orderBy("_hour")
    before, open_s = F.lag("end_temp").over(by_hour), F.col("_first") - F.col("_hour")
    mean = F.when(before.isNull(), F.col("_area") / (HOUR - open_s)).otherwise((before * open_s + F.col("_area")) / HOUR)
    last = F.coalesce(F.lead("_hour").over(by_hour) - HOUR, F.col("_hour"))
    hours = hours.select("id", "_hour", "count", mean.alias("_mean"), "end_temp", last.alias("_last"))
    filled = hours.withColumn("_at", F.explode(F.sequence("_hour", "_last", F.lit(HOUR).cast("long"))))
    own = F.col("_at") == F.col("_hour")
    return filled.select("id", F.timestamp_seconds("_at").alias("hour"), F.when(own, F.col("count")).otherwise(F.lit(0)).alias("count"),
                         F.when(own, F.col("_mean")).otherwise(F.col("end_temp")).alias("avg_temp"), "end_temp")


def around_moments(moments: DataFrame, readings: DataFrame, around_s: int = 300, block_s: int = HOUR) -> DataFrame:
    """`moments` (id, alert_time and more) with the sensor's readings from `around_s`
    seconds before to as many after: their count, first and last temperature by
    event time, lowest and highest. Takes readings with a time and a temperature.

    Time is cut into blocks, and a reading near an edge goes to both blocks, so that
    no task needs a sensor's whole history. There, readings are first merged per
    second, and none is paired with each moment near it. Blocks are dealt to tasks in
    parts of limited size.
    """
    def block(t: Column) -> Column:
        return t - F.pmod(t, F.lit(block_s))

    t, step = F.col("_t"), F.lit(block_s).cast("long")
    rows = readings.count()
    blocks = F.explode(F.sequence(block(t - around_s), block(t + around_s), step))
    dealt = in_small_parts(readings.select("id", F.col("timestamp").alias("_t"), "seq", "temperature").withColumn("_block", blocks), ["id", "_block"], rows)
    seconds = dealt.dropDuplicates(["id", "_block", "_t", "seq"]).groupBy("id", "_block", "_t").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("temperature", "seq").alias("_first"), F.max_by("temperature", "seq").alias("_last"),
        F.min("temperature").alias("_min"), F.max("temperature").alias("_max"))
    asked = moments.select("id", F.unix_seconds("alert_time").alias("_t"), F.struct("*").alias("_moment")).withColumn("_block", block(t))

    near = Window.partitionBy("id", "_block").orderBy("_t").rangeBetween(-around_s, around_s)
    read_at = F.when(F.col("_n").isNotNull(), t)
    both = in_small_parts(asked.unionByName(seconds, allowMissingColumns=True), ["id", "_block"], 2 * rows)
    found = both.select(
        "_moment", F.coalesce(F.sum("_n").over(near), F.lit(0)).alias("count"), F.min_by("_first", read_at).over(near).alias("first_temp"),
        F.max_by("_last", read_at).over(near).alias("last_temp"), F.min("_min").over(near).alias("min_temp"), F.max("_max").over(near).alias("max_temp"))
    return found.where("_moment IS NOT NULL").select("_moment.*", "count", "first_temp", "last_temp", "min_temp", "max_temp")
