"""Redistributing rows: by key or round robin."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About how many rows a task gets whose sorts and aggregates hold most of them in memory.
TASK_ROWS = 250_000


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id())


def partition_by_key(df: DataFrame, keys=("id",), n: int | None = None) -> DataFrame:
    """All rows of a key in one partition (hash of the key)."""
    cols = [F.col(k) for k in keys]
    out = df.repartition(n, *cols) if n else df.repartition(*cols)
    return _tag(out)


def in_small_parts(df: DataFrame, keys: list[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """All rows of a key in one partition, and about `task_rows` of the `rows` rows in
    each, so that a task's memory stays the same however large the input is. Later
    aggregates and windows whose keys include these need no further shuffle."""
    n = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / task_rows))
    return df.repartition(n, *keys)


def partition_round_robin(df: DataFrame, n: int) -> DataFrame:
    """Rows spread evenly over `n` partitions, independent of their values."""
    return _tag(df.repartition(n))
