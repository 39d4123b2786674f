"""User code where built-in expressions do not fit. Prefer Column expressions;
these helpers move Arrow batches to Python, never single rows.

* `aggregate_by_key`: a user's own aggregate, summed up where the rows are and
  merged per key;
* `window_process`: a function over all readings of one key and time window
  at once, with the window bounds, returning any number of rows. A window's
  rows are bounded by the key's rate over one window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.functions.time import tumbling_start
from sensorium.session import ship_package



class Aggregate:
    """What a user's own aggregate defines. A state is a tuple of values of the
    types in `state`; merging may come in any grouping and order."""

    state: str  # such as "total double, n long"
    output: str  # columns of the result, written the same way

    def start(self) -> tuple:
        """The state of no rows."""
        raise NotImplementedError

    def add(self, state: tuple, rows: pd.DataFrame) -> tuple:
        """The state with some rows of one key added."""
        raise NotImplementedError

    def merge(self, left: tuple, right: tuple) -> tuple:
        """The state of both states' rows."""
        raise NotImplementedError

    def result(self, state: tuple) -> tuple:
        """The values of `output`."""
        raise NotImplementedError


def aggregate_by_key(df: DataFrame, key: str, aggregate: Aggregate) -> DataFrame:
    """`aggregate` over the rows of each `key`: the key and the output columns.

    Every task adds up the rows it has and sends one state per key, so the rows of
    a key that holds much of the table never meet in one task. The states of a key,
    at most one per task, are merged in parts first, then the parts. Rows with a
    null key form a group of their own; no rows give no result.
    """
    ship_package(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    names = [f.name for f in T.StructType.fromDDL(aggregate.state)]
    out = [f.name for f in T.StructType.fromDDL(aggregate.output)]
    schema = f"_key {kind}, {aggregate.state}"

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Any = None
        for batch in batches:
            found = []
            for _, rows in batch.groupby(key, dropna=False, sort=False):
                value = rows[key].iloc[0]
                if held is not None and (held[0] == value or (pd.isna(held[0]) and pd.isna(value))):
                    held = (value, aggregate.add(held[1], rows))
                else:
                    found += [held] if held is not None else []
                    held = (value, aggregate.add(aggregate.start(), rows))
            if found:
                yield pd.DataFrame([(k, *s) for k, s in found], columns=["_key", *names])
        if held is not None:
            yield pd.DataFrame([(held[0], *held[1])], columns=["_key", *names])

    def merged(rows: pd.DataFrame) -> tuple:
        return reduce(aggregate.merge, rows[names].itertuples(index=False, name=None))

    def merge_some(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows["_key"].iloc[0], *merged(rows))], columns=["_key", *names])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows["_key"].iloc[0], *aggregate.result(merged(rows)))], columns=[key, *out])

    # Sorted, a key's rows in a task follow each other and make one state.
    states = df.sortWithinPartitions(key).mapInPandas(add_up, schema)
    tasks = df.sparkSession.sparkContext.defaultParallelism
    states = states.withColumn("_part", F.spark_partition_id() % F.lit(max(1, tasks // 8)))
    some = states.groupBy("_key", "_part").applyInPandas(merge_some, schema)
    return some.groupBy("_key").applyInPandas(finish, f"`{key}` {kind}, {aggregate.output}")


class DecayingMean(Aggregate):
    """The mean temperature with weights that halve every `half_life` seconds before
    the newest reading, with the number of readings and the newest time. Rows have
    `timestamp` in seconds and `temperature`."""

    state = "latest long, count long, weight double, total double, low double, high double"
    output = "count long, latest long, level double"

    def __init__(self, half_life: float = 3600.0):
        self.half_life = half_life

    def start(self) -> tuple:
        return 0, 0, 0.0, 0.0, float("inf"), float("-inf")

    def add(self, state: tuple, rows: pd.DataFrame) -> tuple:
        latest, values = int(rows["timestamp"].max()), rows["temperature"]
        weights = 0.5 ** ((latest - rows["timestamp"]) / self.half_life)
        return self.merge(state, (latest, len(rows), float(weights.sum()), float((weights * values).sum()),
                                  float(values.min()), float(values.max())))

    def merge(self, left: tuple, right: tuple) -> tuple:
        if not left[1] or not right[1]:
            return left if left[1] else right
        older, newer = sorted((left, right))
        fade = 0.5 ** ((newer[0] - older[0]) / self.half_life)
        return (newer[0], older[1] + newer[1], older[2] * fade + newer[2], older[3] * fade + newer[3],
                min(older[4], newer[4]), max(older[5], newer[5]))

    def result(self, state: tuple) -> tuple:
        latest, count, weight, total, low, high = state
        return count, latest, min(max(total / weight, low), high)


def window_process(df: DataFrame, keys: list[str], time_col: str, size_s: int,
                   fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame],
                   schema: T.StructType | str) -> DataFrame:
    """Call `fn(key, window_start, window_end, rows)` once per key and
    tumbling window of `size_s` seconds over the integer seconds column
    `time_col`; rows come sorted by `seq` when present."""
    ship_package(df.sparkSession)
    framed = df.where(F.col(time_col).isNotNull()).withColumn(
        "window_start_s", tumbling_start(time_col, int(size_s)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if "seq" in pdf.columns:
            pdf = pdf.sort_values("seq", kind="stable")
        start = int(pdf["window_start_s"].iloc[0])
        key = tuple(pdf[k].iloc[0] for k in keys)
        return fn(key, start, start + int(size_s), pdf.drop(columns=["window_start_s"]))

    return framed.groupBy(*keys, "window_start_s").applyInPandas(run, schema)
