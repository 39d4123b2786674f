"""Per-row work: projections, record text, line lengths, fields, prefixes, parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.parsing import LINE_TRIM, parse_reading_fields
from sensorium.functions.text import java_split, record_text


def project_readings(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "id", "temperature")


def format_readings(readings: DataFrame) -> DataFrame:
    """Each reading as its fixed one-line record text."""
    return readings.select("seq", record_text().alias("text"))


def labelled_lines(readings: DataFrame, label: str = "data") -> DataFrame:
    """Record text prefixed by a label and "> ", one line per reading."""
    return readings.select("seq", F.concat(F.lit(f"{label}> "), record_text()).alias("line"))


def line_length(lines: DataFrame) -> DataFrame:
    """Length of each line in Unicode code points."""
    return lines.select("line_id", F.length("value").cast("int").alias("length"))


def line_fields(lines: DataFrame) -> DataFrame:
    """Comma-separated fields of each line with their 0-based position; trailing
    empty fields are dropped and fields are kept untrimmed."""
    return lines.select("line_id", F.posexplode(java_split("value", ",")).alias("position", "field"))


def lines_with_prefix(lines: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Lines starting with `prefix`, compared literally (no wildcards)."""
    return lines.where(F.col("value").startswith(prefix)).select("line_id", "value")


def parse_lines(lines: DataFrame, text: str = "value", trim: str = LINE_TRIM) -> DataFrame:
    """Add `_p`, the parsed struct (ok, id, timestamp, temperature) of each line."""
    return lines.withColumn("_p", parse_reading_fields(text, trim))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Each raw line with its verdict and, when valid, its typed fields."""
    return parse_lines(lines).select("line_id", "_p.ok", "_p.id", "_p.timestamp", "_p.temperature")
