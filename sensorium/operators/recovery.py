"""Readings that are plain to see in texts which an ingest has rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.parsing import parse_reading_fields

# Spaces, tabs and carriage returns at either end of a comma-separated field.
FIELD_EDGES = r"(?:^|(?<=,))[ \t\r]++|(?<![ \t\r])[ \t\r]++(?=,|\z)"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER = "^(BIGINT|DECIMAL|FLOAT|DOUBLE)"


def json_reading(text: Column) -> Column:
    """`struct<id, timestamp, temperature>` of a JSON object that has each of them
    once: a string, an integer and a finite number. Null for any other text."""
    names = ["id", "timestamp", "temperature"]
    found = F.from_json(text, ", ".join(f"{n} variant" for n in names), STRICT)
    keys = F.json_object_keys(text)
    once = [F.size(keys) - F.size(F.array_remove(keys, n)) == 1 for n in names]
    # Parsers stop at the end of the object; within brackets and braces, what follows it is an error.
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1)
    temperature = F.try_variant_get(found["temperature"], "$", "double")
    typed = (F.schema_of_variant(found["id"]) == "STRING") & (F.schema_of_variant(found["timestamp"]) == "BIGINT") & (
        F.schema_of_variant(found["temperature"]).rlike(NUMBER)) & (F.abs(temperature) < float("inf"))
    return F.when(once[0] & once[1] & once[2] & alone & typed, F.struct(
        F.try_variant_get(found["id"], "$", "string").alias("id"), F.try_variant_get(found["timestamp"], "$", "long").alias("timestamp"),
        temperature.alias("temperature")))


def recover_readings(rejected: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(recovered, remaining) of rejected texts: the first with id, timestamp and
    temperature in place of the text, the second as they came.

    A reading is recovered from a line that is valid without the blanks around its
    fields, or from a JSON object. Null texts remain.
    """
    line = parse_reading_fields(F.regexp_replace(text, FIELD_EDGES, ""))
    df = rejected.withColumn("_line", line).withColumn("_reading", F.when(F.col("_line.ok"), F.struct(
        "_line.id", "_line.timestamp", "_line.temperature")).otherwise(json_reading(F.col(text))))
    others = [c for c in rejected.columns if c != text]
    return (df.where("_reading IS NOT NULL").select(*others, "_reading.*"),
            df.where("_reading IS NULL").select(*rejected.columns))
