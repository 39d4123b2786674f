"""Routing readings by temperature: tags, selection, side outputs, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators.readings import valid_temperature

HIGH, LOW = "high", "low"
WARNING, NORMAL = "warning message!", "normal"
READING_COLS = ["seq", "id", "timestamp", "temperature"]


def route_tags(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tag each routable reading ["high"] above the threshold, else ["low"].
    Rows with a null or NaN temperature are not routed."""
    high = F.col("temperature") > F.lit(float(threshold))
    return (readings.where(valid_temperature())
            .select(*READING_COLS, F.array(F.when(high, HIGH).otherwise(LOW)).alias("tags")))


def select_tags(tagged: DataFrame, wanted=(HIGH,), columns=READING_COLS) -> DataFrame:
    """Keep rows carrying any of the wanted tags."""
    want = F.array(*[F.lit(t) for t in wanted]) if wanted else F.array().cast("array<string>")
    return tagged.where(F.arrays_overlap("tags", want)).select(*columns)


def side_output(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Each routable reading with `route`: "main" above the threshold, else "low"."""
    high = F.col("temperature") > F.lit(float(threshold))
    return (readings.where(valid_temperature())
            .select(*READING_COLS, F.when(high, "main").otherwise("low").alias("route")))


def connect_status(tagged: DataFrame) -> DataFrame:
    """Merge the high and low streams into (id, temperature, status), with a
    warning for high readings. Nothing is matched between the two."""
    high = F.array_contains("tags", HIGH)
    return select_tags(tagged.withColumn("status", F.when(high, WARNING).otherwise(NORMAL)), [HIGH, LOW],
                       ["seq", "id", "temperature", "status"])


def union_streams(tagged: DataFrame) -> DataFrame:
    """Bag union of the high, low and all-readings streams; no duplicate removed."""
    streams = F.concat(F.filter("tags", lambda t: t.isin(HIGH, LOW)), F.array(F.lit("all")))
    return select_tags(tagged, [HIGH, LOW], [*READING_COLS, F.explode(streams).alias("source")])
