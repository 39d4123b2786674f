"""Shared steps of the corpus operators: intermediate tables and null-safe
columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.session import work_dir

# Arrays are added up in runs of this many elements, so that long ones take time
# in proportion to their length.
RUN = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder below the shared checkpoint folder and read
    back. This cuts the lineage, survives lost executors, and tells Spark the
    table's real size when it picks a join."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def running_totals(steps: Column) -> Column:
    """For an array of int, the sum of each element and all before it."""
    def totals(xs: Column) -> Column:
        start = F.array().cast("array<int>")
        return F.aggregate(xs, start, lambda sums, x: F.concat(sums, F.array(
            x + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)))))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / RUN).cast("int")),
                       lambda k: F.slice(steps, k * RUN + 1, F.lit(RUN)))
    inner = F.transform(runs, totals)
    before = F.concat(F.array(F.lit(0)), totals(F.transform(inner, lambda run: F.element_at(run, -1))))
    return F.flatten(F.zip_with(inner, F.slice(before, F.lit(1), F.size(before) - 1),
                                lambda run, offset: F.transform(run, lambda x: x + offset)))
