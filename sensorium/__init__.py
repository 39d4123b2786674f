"""Keyed sensor-reading analytics on Spark: parsing, routing, rolling aggregates,
time and count windows, watermarks and late data, stateful alerts, word counts,
and idempotent sinks, each written as DataFrame functions for batch and stream."""

__version__ = "0.1.0"
