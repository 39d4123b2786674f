"""Event-time helpers. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis}


def event_time(ts: Column | str = "timestamp", unit: str = "seconds") -> Column:
    """The instant `ts` units after the epoch; null when `ts` is null."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}")
    return UNITS[unit](F.col(ts) if isinstance(ts, str) else ts)


def tumbling_start(value: Column | str, size: int) -> Column:
    """Start of the epoch-aligned window of width `size` holding `value`
    (both in the same integer unit)."""
    v = F.col(value) if isinstance(value, str) else value
    return v - F.pmod(v, F.lit(size))


def day_of(seconds: Column | str) -> Column:
    """UTC calendar day of an epoch time in seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
