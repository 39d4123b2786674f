"""Validation and typing of comma-separated reading text: `id,timestamp,temperature`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium.functions.text import java_split

# An optional minus sign and ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Characters removed around the temperature field of a text line.
LINE_TRIM = " \t\r"


def _strip(col: Column, chars: str) -> Column:
    cls = "".join({" ": " ", "\t": "\\t", "\r": "\\r", "\n": "\\n"}.get(c, c) for c in chars)
    return F.regexp_replace(col, f"^[{cls}]+|[{cls}]+\\z", "")


def parse_reading_fields(text: Column | str, trim: str = LINE_TRIM) -> Column:
    """Parse one line into `struct<ok, id, timestamp, temperature>`.

    A line is valid when it has at least three comma-separated fields, the
    second is an integer within 64-bit range written without spaces, and the
    third, stripped of the `trim` characters, is a finite decimal number.
    Extra fields are ignored and the id is kept exactly as written. Every
    field is null when the line is rejected.
    """
    t = F.col(text) if isinstance(text, str) else text
    fields = java_split(t, ",")
    n = F.size(fields)
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    f3 = _strip(F.get(fields, 2), trim)
    ts = F.when(f2.rlike(INTEGER_PATTERN), f2.try_cast("bigint"))
    temp = F.when(f3.rlike(DECIMAL_PATTERN), f3.try_cast("double"))
    ok = (t.isNotNull() & (n >= 3) & ts.isNotNull() & temp.isNotNull()
          & ~F.isnan(temp) & (F.abs(temp) != F.lit(float("inf"))))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, f1).alias("id"),
        F.when(ok, ts).alias("timestamp"),
        F.when(ok, temp).alias("temperature"))
