"""Per-sensor running results in arrival order, and keyed state read back as tables.

Every function treats rows sharing a `seq` as one reading and orders each
sensor's readings by `seq`. Ordered work is cut into chunks (see `ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.time import day_of
from sensorium.operators import ordered as O
from sensorium.operators.readings import valid_temperature

KEY = ["id"]
ORDER = ["seq"]


def _prepared(readings: DataFrame, skip_bad_temperature: bool,
              chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """(chunked rows, chunked rows without copies and with positions). Chunk
    summaries that copies cannot change are aggregated from the first."""
    df = readings.select("seq", "id", "timestamp", "temperature")
    if skip_bad_temperature:
        df = df.where(valid_temperature())
    raw = O.with_key_chunks(df, KEY, "seq", chunk_rows)
    return raw, O.distinct_in_order(raw, KEY, ORDER)


def keyed_counter(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number each sensor's readings 1, 2, 3, ... in arrival order."""
    raw, df = _prepared(readings, False, chunk_rows)
    return O.ordinal(df, raw, KEY).select("seq", "id", F.col("_k").alias("count"))


def number_by_shard(df: DataFrame, shard: str, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number the distinct arrivals of each shard 1, 2, 3, ... in seq order, as
    a running counter per shard would; `shard` is any column of `df`."""
    raw = O.with_key_chunks(df.select(shard, "seq"), [shard], "seq", chunk_rows)
    numbered = O.ordinal(O.distinct_in_order(raw, [shard], ORDER), raw, [shard])
    return numbered.select(shard, "seq", F.col("_k").alias("count"))


def rolling_max(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running maximum temperature per sensor, one row per reading. As with a
    field maximum, the other fields stay those of the sensor's first reading."""
    raw, df = _prepared(readings, True, chunk_rows)
    df = df.withColumn("_run", F.max("temperature").over(O.running(KEY, ORDER)))
    summary = raw.groupBy(*KEY, O.CHUNK).agg(F.max("temperature").alias("_cmax"),
                                           F.min_by("timestamp", "seq").alias("_cts"))
    summary = summary.select(
        *KEY, O.CHUNK,
        F.max("_cmax").over(O.before_chunk(KEY)).alias("_before"),
        F.first("_cts").over(O.over_chunks(KEY)).alias("_first_ts"))
    out = O.join_summary(df, summary, KEY)
    return out.select("seq", "id", F.col("_first_ts").alias("timestamp"),
                      F.greatest("_run", "_before").alias("temperature"))


def _best_record():
    # Highest temperature first; on equal temperatures the smaller seq wins.
    return F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("ns"),
                    F.col("seq").alias("seq"), F.col("timestamp").alias("ts"))


def rolling_max_by(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each reading, the whole record holding the sensor's highest
    temperature so far; the earlier record wins a tie."""
    raw, df = _prepared(readings, True, chunk_rows)
    df = df.withColumn("_run", F.max(_best_record()).over(O.running(KEY, ORDER)))
    summary = raw.groupBy(*KEY, O.CHUNK).agg(F.max(_best_record()).alias("_cbest"))
    summary = summary.select(*KEY, O.CHUNK,
                             F.max("_cbest").over(O.before_chunk(KEY)).alias("_before"))
    out = O.join_summary(df, summary, KEY).withColumn("_best", F.greatest("_run", "_before"))
    return out.select("seq", "id", F.col("_best.seq").alias("max_seq"),
                      F.col("_best.ts").alias("timestamp"), F.col("_best.t").alias("temperature"))


def rolling_reduce_max(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running fold keeping the highest temperature so far with the newest
    reading's own timestamp."""
    raw, df = _prepared(readings, True, chunk_rows)
    df = df.withColumn("_run", F.max("temperature").over(O.running(KEY, ORDER)))
    summary = raw.groupBy(*KEY, O.CHUNK).agg(F.max("temperature").alias("_cmax"))
    summary = summary.select(*KEY, O.CHUNK,
                             F.max("_cmax").over(O.before_chunk(KEY)).alias("_before"))
    out = O.join_summary(df, summary, KEY)
    return out.select("seq", "id", "timestamp",
                      F.greatest("_run", "_before").alias("temperature"))


def latest_reduced(readings: DataFrame) -> DataFrame:
    """Final value of the fold per sensor: its maximum temperature and the
    timestamp of its last reading. Copies agree, so no de-duplication is needed
    and the aggregate combines partial results before the shuffle."""
    df = readings.where(valid_temperature())
    return df.groupBy("id").agg(F.max_by("timestamp", "seq").alias("timestamp"),
                                F.max("temperature").alias("temperature"))


def keyed_history(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each sensor's temperatures in arrival order, nulls and NaN kept in place.

    Lists are first built per (sensor, chunk) and then joined end to end, so
    only the final concatenation per sensor sees the whole list.
    """
    _, df = _prepared(readings, False, chunk_rows)
    parts = df.groupBy(*KEY, O.CHUNK).agg(
        F.array_sort(F.collect_list(F.struct("seq", "temperature"))).alias("_items"))
    parts = parts.select(*KEY, O.CHUNK, F.col("_items.temperature").alias("_temps"))
    whole = parts.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(O.CHUNK, "_temps"))).alias("_parts"))
    temps = F.flatten(F.col("_parts._temps"))
    return whole.select("id", temps.alias("temperatures"), F.size(temps).cast("long").alias("n"))


def keyed_map_state(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the temperature of the last reading to arrive for
    that day; a late arrival overwrites an earlier one."""
    df = readings.where(valid_temperature() & F.col("timestamp").isNotNull())
    df = df.withColumn("day", day_of("timestamp"))
    return df.groupBy("id", "day").agg(F.max_by("temperature", "seq").alias("temperature"))


def latest_per_key(readings: DataFrame, value: str = "temperature") -> DataFrame:
    """The value of the last arrival per sensor, skipping null values."""
    return (readings.where(F.col(value).isNotNull())
            .groupBy("id").agg(F.max_by(value, "seq").alias(value)))


def global_arrival_number(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number the distinct arrivals 1..N in `seq` order without a single task:
    each seq range is numbered on its own and offset by the counts before it."""
    seqs = readings.select("seq")
    raw = O.with_range_chunks(seqs, "seq", chunk_rows, O.spread_chunks(seqs))
    df = O.distinct_in_order(raw, [], ORDER)
    counts = raw.groupBy(O.CHUNK).agg(F.count_distinct("seq").alias("_n"))
    offsets = counts.select(O.CHUNK, F.coalesce(
        F.sum("_n").over(Window.orderBy(O.CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).cast("long").alias("_off"))
    out = O.join_summary(df, offsets, [])
    return out.select("seq", (F.col("_off") + F.col(O.POS)).alias("n"))
