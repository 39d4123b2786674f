"""Watermarks over arrival order, and the late-data rule of event-time windows.

A reading's watermark is the largest event time among all earlier arrivals
(any sensor, smaller `seq`) minus a bound. That is a prefix maximum over the
whole table. It is computed per `seq` range (chunk) in parallel, and each
chunk adds the maximum of the chunks before it, read from a table with one
row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.operators import ordered as O
from sensorium.operators.readings import valid_temperature
from sensorium.operators.windows import window_cols, with_tumbling

ON_TIME, ALLOWED, LATE = "on_time", "allowed", "late"


def with_prior_max(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per distinct seq with a timestamp, plus `_prior_max`: the largest
    timestamp (seconds) among earlier arrivals; null for the first."""
    timed = readings.select("seq", "id", "timestamp", "temperature").where(F.col("timestamp").isNotNull())
    raw = O.with_range_chunks(timed, "seq", chunk_rows, O.spread_chunks(timed))
    df = O.distinct_in_order(raw, [], ["seq"])
    df = df.withColumn("_m", F.max("timestamp").over(
        O.in_chunk([], ["seq"]).rowsBetween(Window.unboundedPreceding, -1)))
    maxima = raw.groupBy(O.CHUNK).agg(F.max("timestamp").alias("_cmax"))
    before = maxima.select(O.CHUNK, F.max("_cmax").over(
        Window.orderBy(O.CHUNK).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    df = O.join_summary(df, before, [])
    return df.withColumn("_prior_max", F.greatest("_m", "_before")).drop("_m", "_before")


def watermark_bounded(readings: DataFrame, bound_ms: int = 1000,
                      chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Bounded-out-of-orderness watermark in force when each reading arrived."""
    df = with_prior_max(readings, chunk_rows)
    wm = F.col("_prior_max") * F.lit(1000) - F.lit(int(bound_ms))
    event_ms = F.col("timestamp") * F.lit(1000)
    return df.select("seq", "id", F.timestamp_seconds("timestamp").alias("event_time"),
                     F.timestamp_millis(wm).alias("watermark"),
                     F.coalesce(event_ms < wm, F.lit(False)).alias("behind"))


def watermark_ascending(readings: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Watermark for input assumed in time order (largest time so far minus
    1 ms), flagging readings earlier than a previous arrival."""
    df = with_prior_max(readings, chunk_rows)
    return df.select("seq", "id", F.timestamp_seconds("timestamp").alias("event_time"),
                     F.timestamp_millis(F.col("_prior_max") * F.lit(1000) - F.lit(1)).alias("watermark"),
                     F.coalesce(F.col("timestamp") < F.col("_prior_max"), F.lit(False)).alias("out_of_order"))


def classify_lateness(readings: DataFrame, size_s: int = 15, bound_ms: int = 1000,
                      allowance_ms: int = 60_000, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Class of each arrival under the window rule, with e its window's end in
    ms and wm its watermark: on_time when wm is null or wm < e - 1; allowed when
    e - 1 <= wm < e - 1 + allowance; late otherwise. Adds `_ws` and `lateness`."""
    df = with_tumbling(with_prior_max(readings, chunk_rows), size_s)
    wm = F.col("_prior_max") * F.lit(1000) - F.lit(int(bound_ms))
    fire_at = (F.col("_ws") + F.lit(int(size_s))) * F.lit(1000) - F.lit(1)
    cls = (F.when(wm.isNull() | (wm < fire_at), F.lit(ON_TIME))
            .when(wm < fire_at + F.lit(int(allowance_ms)), F.lit(ALLOWED))
            .otherwise(F.lit(LATE)))
    return df.withColumn("lateness", cls)


def late_side_output(classified: DataFrame) -> DataFrame:
    """Readings past their window's allowed lateness, with the window they missed."""
    return (classified.where(F.col("lateness") == LATE)
            .select("seq", "id", "timestamp", "temperature",
                    F.timestamp_seconds("_ws").alias("window_start")))


def lateness_report(classified: DataFrame) -> DataFrame:
    """Per sensor and UTC day of event time, counts per lateness class."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    counts = [F.count_if(F.col("lateness") == c).alias(c) for c in (ON_TIME, ALLOWED, LATE)]
    return classified.groupBy("id", day.alias("day")).agg(*counts)


def window_sum_with_lateness(classified: DataFrame, size_s: int = 15) -> DataFrame:
    """Final per-window count and sum over on-time and allowed readings."""
    df = classified.where((F.col("lateness") != LATE) & valid_temperature())
    return (df.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("count"),
                                        O.exact_sum("temperature").alias("temp_sum"))
              .select("id", *window_cols(size_s), "count", "temp_sum"))


def merge_late_readings(sums: DataFrame, late: DataFrame, size_s: int = 15) -> DataFrame:
    """Published window sums (see `window_sum_with_lateness`) completed with the
    late readings (see `late_side_output`). Both inputs stay as they are, so the
    merge gives the same result however often it runs."""
    late = late.where(valid_temperature()).dropDuplicates(["window_start", "seq"])
    added = late.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("merged"), O.exact_sum("temperature").alias("temp_sum")).select(
        "id", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {int(size_s)} SECONDS")).alias("window_end"),
        F.lit(0).cast("long").alias("published"), "merged", "temp_sum")
    both = added.unionByName(sums.select("id", "window_start", "window_end", F.col("count").alias("published"),
                                         F.lit(0).cast("long").alias("merged"), "temp_sum"))
    counts = both.groupBy("id", "window_start", "window_end").agg(
        F.sum("published").alias("published"), F.sum("merged").alias("merged"), O.exact_sum("temp_sum").alias("temp_sum"))
    return counts.select("id", "window_start", "window_end", "published", "merged", (F.col("published") + F.col("merged")).alias("count"), "temp_sum")


def allowed_lateness_firings(classified: DataFrame, size_s: int = 15) -> DataFrame:
    """Firing log: firing 0 with the on-time readings (when there are any), then
    firing k for the k-th allowed reading, with all readings counted so far."""
    df = classified.where((F.col("lateness") != LATE) & valid_temperature())
    df = df.withColumn("_own", F.when(F.col("lateness") == ALLOWED, F.col("seq")))
    # On-time readings come first and fire together; each allowed one fires again.
    w = Window.partitionBy("id", "_ws").orderBy(F.col("_own").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    fired = df.select("id", "_ws", "_own", F.count(F.lit(1)).over(w).alias("count"), O.exact_sum("temperature", w).alias("temp_sum"),
                      F.count("_own").over(w).alias("firing"), F.row_number().over(
                          Window.partitionBy("id", "_ws").orderBy(F.col("_own").asc_nulls_first())).alias("_n"))
    once = fired.where(F.col("_own").isNotNull() | (F.col("_n") == 1))
    return once.select("id", *window_cols(size_s), F.col("firing").cast("int"), F.col("count").cast("long"), "temp_sum")


def window_coldest_on_time(readings: DataFrame, size_s: int = 15, bound_ms: int = 1000,
                           chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The event-time job: bounded watermark, no allowance, rows behind the
    watermark dropped, coldest whole reading per sensor and window."""
    from sensorium.operators.windows import window_coldest
    df = classify_lateness(readings, size_s, bound_ms, 0, chunk_rows)
    df = df.where((F.col("lateness") == ON_TIME) & valid_temperature())
    return window_coldest(df, size_s)
