"""Text rendering and splitting for the comma-separated reading format and the record text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(value: Column | str, sep: str) -> Column:
    """Split at every `sep` and drop trailing empty pieces.

    An empty string gives `[""]`, a string made only of separators gives `[]`,
    and leading or doubled separators give empty pieces.
    """
    v = _col(value)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(v, f"(?:{pattern})+\\z", "")
    return (F.when(v == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, pattern, -1)))


def double_text(value: Column | str) -> Column:
    """A double as its shortest round-tripping decimal text, with at least one
    digit after the point: 35.8, 60.0, NaN, 9999.0, 10000000.0, 0.0001.

    Spark prints very large and very small magnitudes in exponent form; there
    the point is moved, which keeps every digit.
    """
    text = _col(value).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "-|\\.0\\z|\\.", "")
    places = F.substring_index(text, "E", -1).try_cast("int") + 1
    whole = F.concat(F.rpad(F.substring(digits, F.lit(1), places), places, "0"), F.lit("."),
                     F.when(F.length(digits) > places, F.substring(digits, places + 1, F.length(digits))).otherwise("0"))
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(places > 0, whole).otherwise(fraction))).otherwise(text)


def record_text(id_col: Column | str = "id", ts_col: Column | str = "timestamp",
                temp_col: Column | str = "temperature") -> Column:
    """The fixed one-line record text of a reading, with null shown as null:
    SensorReading{id='sensor_1', timestamp=1709251200, temperature=35.8}."""
    null = F.lit("null")
    return F.concat(
        F.lit("SensorReading{id='"), F.coalesce(_col(id_col), null),
        F.lit("', timestamp="), F.coalesce(_col(ts_col).cast("string"), null),
        F.lit(", temperature="), F.coalesce(double_text(temp_col), null),
        F.lit("}"))
