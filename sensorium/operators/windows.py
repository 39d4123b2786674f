"""Time windows (tumbling, sliding, session) and count windows per sensor.

Time windows are half-open `[start, start + size)` and aligned to the epoch;
empty windows give no row. Event time is `timestamp` in seconds unless a
function says otherwise. Rows sharing a `seq` count once. Readings are dealt to
tasks by sensor and window, in parts of limited size, so a hot sensor spreads
over its many windows and no task's memory grows with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.time import tumbling_start
from sensorium.operators import ordered as O
from sensorium.operators.partitioning import in_small_parts
from sensorium.operators.readings import one_per_seq, valid_temperature

MICROS = 1_000_000
# Sliding windows are worked out in stretches of time with this many starts.
BLOCK_STEPS = 3600


def with_tumbling(df: DataFrame, size_s: int, ts: str = "timestamp") -> DataFrame:
    """Add `_ws` (window start, epoch seconds) for rows with an event time."""
    return df.where(F.col(ts).isNotNull()).withColumn("_ws", tumbling_start(ts, int(size_s)))


def window_cols(size_s: int, start: str = "_ws") -> list[Column]:
    return [F.timestamp_seconds(F.col(start)).alias("window_start"),
            F.timestamp_seconds(F.col(start) + F.lit(int(size_s))).alias("window_end")]


def windowed_readings(readings: DataFrame, size_s: int, keys: tuple[str, ...] = ("id",),
                      valid_only: bool = False) -> DataFrame:
    """One row per arrival with its tumbling window; the common first step."""
    df = readings.select("seq", "id", "timestamp", "temperature")
    if valid_only:
        df = df.where(valid_temperature())
    # A window over all sensors can hold very many readings, so those are spread by seq.
    df = in_small_parts(with_tumbling(df, size_s), [*keys, "_ws"] if keys else ["_ws", "seq"], readings.count())
    return one_per_seq(df, [*keys, "_ws"])


def tumbling_count(readings: DataFrame, size_s: int = 15) -> DataFrame:
    df = windowed_readings(readings, size_s)
    return (df.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("count"))
              .select("id", *window_cols(size_s), "count"))


def window_end_count(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Per sensor and window: the window's exclusive end in epoch ms, and the count."""
    df = windowed_readings(readings, size_s)
    return (df.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("count"))
              .select("id", ((F.col("_ws") + F.lit(int(size_s))) * F.lit(1000)).alias("window_end_ms"),
                      "count"))


def window_first_reading(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """The first-arrived reading (smallest seq) of each sensor and window."""
    df = windowed_readings(readings, size_s)
    # One scalar min_by per field keeps the aggregate hash-based; seq is unique
    # per group after de-duplication, so the fields come from the same reading.
    return (df.groupBy("id", "_ws").agg(F.min("seq").alias("seq"),
                                        F.min_by("timestamp", "seq").alias("timestamp"),
                                        F.min_by("temperature", "seq").alias("temperature"))
              .select("id", *window_cols(size_s), "seq", "timestamp", "temperature"))


def window_mean(readings: DataFrame, size_s: int = 15) -> DataFrame:
    df = windowed_readings(readings, size_s, valid_only=True)
    return (df.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("n"),
                                        O.exact_avg("temperature").alias("avg_temp"))
              .select("id", *window_cols(size_s), "n", "avg_temp"))


def window_sum(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Sum of temperatures per window; the timestamp is that of the window's
    first-arrived reading, as a field sum keeps the first record's fields."""
    df = windowed_readings(readings, size_s, valid_only=True)
    return (df.groupBy("id", "_ws").agg(F.min_by("timestamp", "seq").alias("timestamp"),
                                        O.exact_sum("temperature").alias("temperature"))
              .select("id", *window_cols(size_s), "timestamp", "temperature"))


def window_stats(readings: DataFrame, size_s: int = 3600) -> DataFrame:
    df = windowed_readings(readings, size_s, valid_only=True)
    t = F.col("temperature")
    return (df.groupBy("id", "_ws").agg(
                F.count(F.lit(1)).alias("n"), F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
                O.exact_avg(t).alias("avg_temp"), O.exact_sum(t).alias("sum_temp"))
              .select("id", *window_cols(size_s), "n", "min_temp", "max_temp", "avg_temp", "sum_temp"))


def window_readings_list(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Every reading of a window handed over as one list in seq order. The list
    of a window is bounded by the sensor's rate over one window."""
    df = windowed_readings(readings, size_s)
    items = F.array_sort(F.collect_list(F.struct("seq", "timestamp", "temperature")))
    return (df.groupBy("id", "_ws").agg(items.alias("readings"))
              .select("id", *window_cols(size_s), "readings"))


def window_coldest(df: DataFrame, size_s: int = 15) -> DataFrame:
    """The coldest whole reading per sensor and window; the smaller seq wins a
    tie. Expects one row per arrival with `_ws`."""
    coldest = F.min_by(F.struct("seq", "timestamp", "temperature"), F.struct("temperature", "seq"))
    return (df.groupBy("id", "_ws").agg(coldest.alias("_r"))
              .select("id", *window_cols(size_s), "_r.seq", "_r.timestamp", "_r.temperature"))


def all_sensors_window(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Count and mean temperature per window across all sensors together."""
    df = windowed_readings(readings, size_s, keys=())
    t = F.when(valid_temperature(), F.col("temperature"))
    return (df.groupBy("_ws").agg(F.count(F.lit(1)).alias("count"), O.exact_avg(t).alias("avg_temp"))
              .select(*window_cols(size_s), "count", "avg_temp"))


def step_counts(readings: DataFrame, slide_s: int = 1) -> DataFrame:
    """Readings per sensor and step of `slide_s` seconds: id, `_step`, `_n`."""
    df = readings.select("seq", "id", "timestamp").where(F.col("timestamp").isNotNull())
    df = in_small_parts(df.withColumn("_step", tumbling_start("timestamp", slide_s)), ["id", "_step"], readings.count())
    return one_per_seq(df, ["id", "_step"]).groupBy("id", "_step").agg(F.count(F.lit(1)).alias("_n"))


def windows_of_steps(steps: DataFrame, size_s: int = 15, slide_s: int = 1, rows: int | None = None) -> DataFrame:
    """Counts of sliding windows from the counts of the steps that they cover; `rows` is
    about how many steps there are, if that is known.

    A step's count is added at the first window that covers it and taken off after the
    last. The running sum holds until the next change, so windows are written out from
    it and never grouped. Time is cut into blocks, and a step whose windows reach into
    two blocks goes to both, so a sensor with many readings spreads over tasks.
    """
    if size_s % slide_s:
        raise ValueError("size must be a multiple of slide")
    block_s = slide_s * max(BLOCK_STEPS, size_s // slide_s)
    first, last = F.col("_step") - F.lit(size_s - slide_s), F.col("_step")
    blocks = F.sequence(tumbling_start(first, block_s), tumbling_start(last, block_s), F.lit(block_s).cast("long"))
    dealt = in_small_parts(steps.select("id", "_step", "_n", F.explode(blocks).alias("_block")), ["id", "_block"],
                           steps.count() if rows is None else rows)
    begins, ends = F.greatest(first, "_block"), F.least(last + slide_s, F.col("_block") + block_s)
    changes = dealt.select("id", "_block", F.inline(F.array(F.struct(begins.alias("_at"), F.col("_n").alias("_change")),
                                                            F.struct(ends.alias("_at"), (-F.col("_n")).alias("_change")))))
    # Changes at the same time share one running sum, and only the last of them has a later one next.
    by_time = Window.partitionBy("id", "_block").orderBy("_at")
    held = changes.select("id", "_at", F.sum("_change").over(by_time).alias("count"), F.lead("_at").over(by_time).alias("_until"))
    starts = F.sequence("_at", F.col("_until") - slide_s, F.lit(slide_s).cast("long"))
    return (held.where((F.col("count") > 0) & (F.col("_until") > F.col("_at"))).select("id", "count", F.explode(starts).alias("_ws"))
            .select("id", *window_cols(size_s), "count"))


def sliding_count(readings: DataFrame, size_s: int = 15, slide_s: int = 1) -> DataFrame:
    """Counts in windows of `size_s` starting every `slide_s` seconds. Readings
    are first counted per (sensor, slide step); the windows are made from those."""
    return windows_of_steps(step_counts(readings, slide_s), size_s, slide_s, readings.count())


def tumbling_proctime_count(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Counts per window of arrival (ingest) time, at microsecond precision."""
    size_us = int(size_s) * MICROS
    df = readings.select("seq", "id", F.unix_micros("ingest_time").alias("_t"))
    df = in_small_parts(df.withColumn("_ws", tumbling_start("_t", size_us)), ["id", "_ws"], readings.count())
    return (one_per_seq(df, ["id", "_ws"]).groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("count"))
            .select("id", F.timestamp_micros("_ws").alias("window_start"),
                    F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"), "count"))


def sessions(df: DataFrame, time_col: str, gap: int, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sessions per sensor over an integer time column: readings sorted by time
    whose consecutive times differ by at most `gap` share a session.

    The time range is cut into chunks; a chunk's first reading continues the
    previous chunk's last session when it is within `gap` of that chunk's
    latest time. Session numbers are running counts of session starts.
    Returns one row per session: id, `_start`, `_last`, count.
    """
    keys, order = ["id"], [time_col, "seq"]
    raw = O.with_key_chunks(df.where(F.col(time_col).isNotNull()), keys, time_col, chunk_rows)
    df = O.distinct_in_order(raw, keys, order)
    df = df.withColumn("_lag", F.lag(time_col).over(O.in_chunk(keys, order)))
    bounds = raw.groupBy(*keys, O.CHUNK).agg(F.max(time_col).alias("_cmax"))
    carry = bounds.select(*keys, O.CHUNK, F.lag("_cmax").over(O.over_chunks(keys)).alias("_carry"))
    df = O.join_summary(df, carry, keys)
    prev = F.when(F.col(O.POS) == 1, F.col("_carry")).otherwise(F.col("_lag"))
    df = df.withColumn("_new", (prev.isNull() | (F.col(time_col) - prev > F.lit(gap))).cast("int"))
    df = df.withColumn("_run", F.sum("_new").over(O.running(keys, order)))
    starts = df.groupBy(*keys, O.CHUNK).agg(F.sum("_new").alias("_s"))
    offsets = starts.select(*keys, O.CHUNK, F.coalesce(
        F.sum("_s").over(O.before_chunk(keys)), F.lit(0)).alias("_soff"))
    df = O.join_summary(df, offsets, keys).withColumn("_session", F.col("_soff") + F.col("_run"))
    return df.groupBy(*keys, "_session").agg(
        F.min(time_col).alias("_start"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("count"))


def merged_sessions(parts: DataFrame, gap: int, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sessions put together from the sessions of parts of the readings (id, `_start`,
    `_last`, count), which may touch, overlap or lie within each other.

    A part opens a new session when it starts more than `gap` after everything that
    began before it has ended.
    """
    keys, order = ["id"], ["_start"]
    parts = parts.groupBy("id", "_start").agg(F.max("_last").alias("_last"), F.sum("count").alias("count"))
    df = O.with_key_chunks(parts, keys, "_start", chunk_rows)
    ends = df.groupBy(*keys, O.CHUNK).agg(F.max("_last").alias("_end"))
    carry = ends.select(*keys, O.CHUNK, F.max("_end").over(O.before_chunk(keys)).alias("_carry"))
    reach = F.max("_last").over(O.in_chunk(keys, order).rowsBetween(Window.unboundedPreceding, -1))
    df = O.join_summary(df.withColumn("_reach", reach), carry, keys)
    before = F.greatest("_reach", "_carry")
    df = df.withColumn("_new", (before.isNull() | (F.col("_start") - before > F.lit(gap))).cast("int"))
    opened = df.groupBy(*keys, O.CHUNK).agg(F.sum("_new").alias("_s"))
    offsets = opened.select(*keys, O.CHUNK, F.coalesce(F.sum("_s").over(O.before_chunk(keys)), F.lit(0)).alias("_soff"))
    df = O.join_summary(df.withColumn("_run", F.sum("_new").over(O.running(keys, order))), offsets, keys)
    return df.groupBy(*keys, (F.col("_soff") + F.col("_run")).alias("_session")).agg(
        F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("count").alias("count"))


def event_sessions(sessions: DataFrame, gap_s: int) -> DataFrame:
    return sessions.select("id", F.timestamp_seconds("_start").alias("session_start"),
                           F.timestamp_seconds(F.col("_last") + F.lit(int(gap_s))).alias("session_end"), "count")


def session_count(readings: DataFrame, gap_s: int = 1, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Event-time sessions; readings exactly one gap apart merge."""
    return event_sessions(sessions(readings.select("seq", "id", "timestamp"), "timestamp", int(gap_s), chunk_rows), gap_s)


def session_proctime_count(readings: DataFrame, gap_s: int = 1,
                           chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Arrival-time sessions over `ingest_time` in microseconds."""
    gap_us = int(gap_s) * MICROS
    df = readings.select("seq", "id", F.unix_micros("ingest_time").alias("_t"))
    s = sessions(df, "_t", gap_us, chunk_rows)
    return s.select("id", F.timestamp_micros("_start").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"), "count")


# --- count windows ----------------------------------------------------------------

def numbered_valid(readings: DataFrame, *columns: str, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """`columns` of the readings with a valid temperature, and `_k`, their number
    within the sensor."""
    raw = O.with_key_chunks(readings.select(*columns).where(valid_temperature()), ["id"], "seq", chunk_rows)
    return O.ordinal(O.distinct_in_order(raw, ["id"], ["seq"]), raw, ["id"])


def count_window_tumbling(readings: DataFrame, size: int = 100,
                          chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Consecutive groups of `size` readings per sensor; only full groups fire."""
    df = numbered_valid(readings, "seq", "id", "temperature", chunk_rows=chunk_rows)
    df = df.withColumn("window_no", F.expr(f"(_k - 1) div {int(size)} + 1"))
    groups = df.groupBy("id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        O.exact_avg("temperature").alias("avg_temp"))
    return groups.where(F.col("_n") == size).select("id", "window_no", "first_seq", "last_seq", "avg_temp")


def count_window_sliding(readings: DataFrame, size: int = 10, slide: int = 2,
                         chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every `slide`-th reading of a sensor, the mean over its last `size`
    readings (fewer at the start). A sensor's numbered readings are cut into
    stretches, and each stretch also gets the `size - 1` readings before it."""
    df = numbered_valid(readings, "seq", "id", "temperature", chunk_rows=chunk_rows)
    stretch = F.expr(f"(_k - 1) div {max(1, int(chunk_rows))}")
    ahead = F.expr(f"(_k + {int(size) - 2}) div {max(1, int(chunk_rows))}")
    df = df.withColumn("_own", stretch).withColumn("_stretch", F.explode(F.sequence(stretch, ahead)))
    w = Window.partitionBy("id", "_stretch").orderBy("_k").rowsBetween(1 - int(size), 0)
    n = F.least(F.col("_k"), F.lit(int(size)))
    df = df.withColumn("_sum", O.exact_sum("temperature", w))
    return (df.where((F.col("_own") == F.col("_stretch")) & (F.col("_k") % F.lit(int(slide)) == 0))
            .select("seq", "id", n.cast("long").alias("n"), (F.col("_sum") / n).alias("avg_temp")))
