"""Labelled text lines written to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorium.operators.rows import labelled_lines


def write_labelled_text(readings: DataFrame, out_dir: str, label: str = "data") -> DataFrame:
    """Write one labelled record line per reading as text files and return the
    lines (seq, line)."""
    lines = labelled_lines(readings, label)
    lines.select("line").write.text(out_dir)
    return lines
