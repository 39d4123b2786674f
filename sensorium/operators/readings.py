"""Selections over readings shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_temperature(col: str = "temperature") -> Column:
    """Temperature present and a number (NaN counts as bad input)."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def with_valid_temperature(df: DataFrame, col: str = "temperature") -> DataFrame:
    return df.where(valid_temperature(col))


def one_per_seq(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows sharing a `seq` are copies of one arrival; keep one. Grouping keys
    derived from the row may be given so that the following aggregate by those
    keys can merge partial results instead of reshuffling whole rows."""
    return df.dropDuplicates([*(keys or []), "seq"])
