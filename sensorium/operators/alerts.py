"""Alert rules over each sensor's readings in arrival order.

* jump: the temperature differs from the previous reading by at least a threshold;
* silence: no next reading arrives within an interval of event time;
* sustained rise: after a rise, the temperature does not fall for an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.operators import ordered as O
from sensorium.operators.readings import valid_temperature
from sensorium.session import ship_package

KEY = ["id"]
ORDER = ["seq"]
# Readings folded at once in Python, which needs some hundred bytes for each.
FOLD_ROWS = 100_000


def _chunked(df: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    raw = O.with_key_chunks(df, KEY, "seq", chunk_rows)
    return raw, O.distinct_in_order(raw, KEY, ORDER)


def with_previous(chunked: tuple[DataFrame, DataFrame], col: str) -> DataFrame:
    """Add `_prev_<col>`: the value of `col` on the key's previous row in seq
    order, across chunk boundaries. Takes the pair from `_chunked`; the last
    value per chunk is aggregated from the rows before de-duplication."""
    raw, df = chunked
    prev = f"_prev_{col}"
    df = df.withColumn("_lag", F.lag(col).over(O.in_chunk(KEY, ORDER)))
    last = raw.groupBy(*KEY, O.CHUNK).agg(F.max_by(col, "seq").alias("_last"))
    carry = last.select(*KEY, O.CHUNK, F.lag("_last").over(O.over_chunks(KEY)).alias("_carry"))
    df = O.join_summary(df, carry, KEY)
    return (df.withColumn(prev, F.when(F.col(O.POS) == 1, F.col("_carry")).otherwise(F.col("_lag")))
              .drop("_lag", "_carry"))


def with_next(chunked: tuple[DataFrame, DataFrame], col: str) -> DataFrame:
    """Add `_next_<col>`: the value of `col` on the key's next row in seq order."""
    raw, df = chunked
    nxt = f"_next_{col}"
    df = df.withColumn("_lead", F.lead(col).over(O.in_chunk(KEY, ORDER)))
    df = df.withColumn("_is_last", F.lead("seq").over(O.in_chunk(KEY, ORDER)).isNull())
    first = raw.groupBy(*KEY, O.CHUNK).agg(F.min_by(col, "seq").alias("_first"))
    carry = first.select(*KEY, O.CHUNK, F.lead("_first").over(O.over_chunks(KEY)).alias("_carry"))
    df = O.join_summary(df, carry, KEY)
    return (df.withColumn(nxt, F.when(F.col("_is_last"), F.col("_carry")).otherwise(F.col("_lead")))
              .drop("_lead", "_carry", "_is_last"))


def jump_alert(readings: DataFrame, threshold: float = 10.0,
               chunk_rows: int = O.DEFAULT_CHUNK_ROWS, with_timestamp: bool = False) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous valid
    reading by at least `threshold`, either way. The first never alerts."""
    df = readings.select("seq", "id", "timestamp", "temperature").where(valid_temperature())
    df = with_previous(_chunked(df, chunk_rows), "temperature")
    change = F.col("temperature") - F.col("_prev_temperature")
    extra = ["timestamp"] if with_timestamp else []
    return (df.where(F.abs(change) >= F.lit(float(threshold)))
              .select("seq", "id", "temperature", change.alias("change"), *extra))


def silence_alert(readings: DataFrame, interval_s: int = 10,
                  chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each reading arms a deadline at its event time plus `interval_s`; the
    sensor's next reading cancels it if it comes earlier in event time.
    Otherwise, or when there is no next reading, the deadline fires."""
    df = readings.select("seq", "id", "timestamp").where(F.col("timestamp").isNotNull())
    df = with_next(_chunked(df, chunk_rows), "timestamp")
    deadline = F.col("timestamp") + F.lit(int(interval_s))
    fires = F.col("_next_timestamp").isNull() | (F.col("_next_timestamp") >= deadline)
    return df.where(fires).select("id", "seq", F.timestamp_seconds(deadline).alias("alert_time"))


def warning_episodes(readings: DataFrame, threshold: float = 30.0, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Unbroken runs of readings above the threshold, per sensor in arrival order.

    The readings of a run have the same number of other readings before them, so
    that number names the run; it is counted per chunk and carried on. A run has
    ended if the sensor has a later reading at or below the threshold.
    """
    df = readings.select("seq", "id", "timestamp", "temperature").where(valid_temperature())
    raw, df = _chunked(df, chunk_rows)
    low = F.when(F.col("temperature") <= F.lit(float(threshold)), F.col("seq"))
    df = df.withColumn("_low", F.count(low).over(O.running(KEY, ORDER)))
    counts = raw.groupBy(*KEY, O.CHUNK).agg(F.count_distinct(low).alias("_lows"))
    lows = F.coalesce(F.sum("_lows").over(O.before_chunk(KEY)), F.lit(0))
    every = F.sum("_lows").over(Window.partitionBy(*KEY))
    df = O.join_summary(df, counts.select(*KEY, O.CHUNK, lows.alias("_off"), every.alias("_all")), KEY)
    runs = df.where(F.col("temperature") > F.lit(float(threshold))).groupBy(*KEY, (F.col("_off") + F.col("_low")).alias("_run"), "_all").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.timestamp_seconds(F.min("timestamp")).alias("start_time"),
        F.timestamp_seconds(F.max("timestamp")).alias("end_time"), F.count(F.lit(1)).alias("count"), F.max("temperature").alias("max_temp"))
    return runs.select("id", "first_seq", "last_seq", "start_time", "end_time", "count", "max_temp", (F.col("_run") < F.col("_all")).alias("ended"))


# --- sustained rise -----------------------------------------------------------------

_FOLD_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("d_in", T.LongType()),
    T.StructField("d_out", T.LongType()),
    T.StructField("alert", T.LongType()),
])


def rise_fold(times, temps, prevs, deadline, interval):
    """The sustained-rise rule over one run of readings in arrival order.

    State is the pending deadline (or None). Per reading at time t:
    a due deadline (t >= deadline) alerts and re-arms at t + interval;
    with no deadline, a rise (or the key's first reading) arms one;
    otherwise a fall cancels it. Returns (alerts, deadline after the run).
    """
    alerts = []
    for t, temp, prev in zip(times, temps, prevs):
        if deadline is not None and t >= deadline:
            alerts.append(deadline)
            deadline = t + interval
        elif deadline is None:
            if prev is None or temp > prev:
                deadline = t + interval
        elif temp < prev:
            deadline = None
    return alerts, deadline


def _fold_groups(interval: int):
    import pandas as pd

    def fold(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values("seq")
        d_in = pdf["_d_in"].iloc[0]
        d_in = None if pd.isna(d_in) else int(d_in)
        prevs = [None if pd.isna(p) else float(p) for p in pdf["_prev_temperature"]]
        alerts, d_out = rise_fold(pdf["timestamp"].astype("int64").tolist(),
                                  pdf["temperature"].astype("float64").tolist(),
                                  prevs, d_in, interval)
        key, chunk = pdf["id"].iloc[0], int(pdf[O.CHUNK].iloc[0])
        rows = [("summary", key, chunk, d_in, d_out, None)]
        rows += [("alert", key, chunk, d_in, None, a) for a in alerts]
        return pd.DataFrame(rows, columns=[f.name for f in _FOLD_OUT.fields]).astype(
            {"_chunk": "int64", "d_in": "Int64", "d_out": "Int64", "alert": "Int64"})

    return fold


def sustained_rise_alert(readings: DataFrame, interval_s: int = 10,
                         chunk_rows: int = FOLD_ROWS) -> DataFrame:
    """Alert when a sensor's temperature has not fallen for `interval_s`
    seconds after a rise; pending deadlines fire at the end of the input."""
    fired, pending = sustained_rises(readings, interval_s, chunk_rows)
    return rise_messages(fired.unionByName(pending), interval_s)


def rise_messages(deadlines: DataFrame, interval_s: int = 10) -> DataFrame:
    """Alerts for passed deadlines (id, deadline in seconds)."""
    message = F.concat(F.lit("sensor"), F.col("id"), F.lit(f" temperature {int(interval_s)} increase."))
    return deadlines.select("id", F.timestamp_seconds("deadline").alias("alert_time"), message.alias("message"))


def sustained_rises(readings: DataFrame, interval_s: int = 10,
                    chunk_rows: int = FOLD_ROWS) -> tuple[DataFrame, DataFrame]:
    """(id, deadline) of the deadlines that a later reading of the sensor reached,
    and of those still pending after its last reading.

    The rule is a fold whose only hidden state is the pending deadline. Each
    (sensor, chunk) is folded on its own, first assuming no deadline enters
    it. A chunk whose entering deadline (the previous chunk's leaving one)
    differs from the assumption is folded again with it, until none differ;
    the earliest wrong chunk of each sensor is always fixed, so this ends, and
    in practice after one extra pass. Results are checkpointed between passes.
    """
    df = readings.select("seq", "id", "timestamp", "temperature").where(
        valid_temperature() & F.col("timestamp").isNotNull())
    df = with_previous(_chunked(df, chunk_rows), "temperature")
    df = df.select("seq", "id", "timestamp", "temperature", "_prev_temperature", O.CHUNK)
    interval = int(interval_s)
    fold = _fold_groups(interval)
    ship_package(readings.sparkSession)

    def run(rows: DataFrame, entering: DataFrame | None) -> DataFrame:
        if entering is None:
            rows = rows.withColumn("_d_in", F.lit(None).cast("long"))
        else:
            rows = rows.join(F.broadcast(entering), [*KEY, O.CHUNK])
        return rows.groupBy(*KEY, O.CHUNK).applyInPandas(fold, _FOLD_OUT)

    results = run(df, None).checkpoint()
    while True:
        summary = results.where(F.col("kind") == "summary")
        wanted = summary.select(*KEY, O.CHUNK, "d_in",
                                F.lag("d_out").over(O.over_chunks(KEY)).alias("_want"))
        changed = wanted.where(~F.col("d_in").eqNullSafe(F.col("_want"))).select(
            *KEY, O.CHUNK, F.col("_want").alias("_d_in")).checkpoint()
        if changed.isEmpty():
            break
        # Only chunks of sensors that were cut can change: at most one for each chunk_rows readings.
        redo = run(df, changed)
        kept = results.join(F.broadcast(changed.select(*KEY, O.CHUNK)), [*KEY, O.CHUNK], "left_anti")
        results = kept.unionByName(redo).checkpoint()

    summary = results.where(F.col("kind") == "summary")
    last = summary.select(*KEY, "d_out", F.lead(O.CHUNK).over(O.over_chunks(KEY)).alias("_next"))
    pending = last.where(F.col("_next").isNull() & F.col("d_out").isNotNull()).select(*KEY, F.col("d_out").alias("deadline"))
    return results.where(F.col("kind") == "alert").select(*KEY, F.col("alert").alias("deadline")), pending
