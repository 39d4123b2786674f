"""Per-sensor and per-window results kept up to date from micro-batches.

Each micro-batch runs the batch operators on its new readings, together with
the few earlier ones that their results depend on. Nothing is gathered per
sensor outside of Spark's own joins and aggregates, readings may land in any
order, and copies count once. All outputs are batch logs (see `runner`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators import watermarks as WM
from sensorium.operators.readings import valid_temperature
from sensorium.operators.windows import numbered_valid, window_cols
from sensorium.streaming.runner import attempt_path, earlier_log, finished_attempts, read_attempts, read_log, read_version, run_stream, unseen, write_version

READING = ["seq", "id", "timestamp", "temperature"]


def last_valid() -> list[Column]:
    return [F.max_by(F.struct(*READING), F.when(valid_temperature(), F.col("seq")))]


def hottest() -> list[Column]:
    order = F.struct("temperature", -F.col("seq"))
    return [F.max_by(F.struct(*READING), F.when(valid_temperature(), order))]


def first_and_hottest() -> list[Column]:
    return [F.min_by(F.struct(*READING), F.when(valid_temperature(), F.col("seq"))), *hottest()]


def last_timed() -> list[Column]:
    return [F.max_by(F.struct(*READING), F.when(F.col("timestamp").isNotNull(), F.col("seq")))]


def last_counted(size: int, slide: int) -> Callable[[DataFrame], DataFrame]:
    """Carries on what windows over each sensor's last `size` valid readings need:
    at least `size - 1` of them, and as many more as keep their number, divided by
    `slide`, at the remainder that all readings have."""

    def carried(rows: DataFrame) -> DataFrame:
        numbered = numbered_valid(rows, *READING)
        last = numbered.groupBy("id").agg(F.max("_k").alias("_n"))
        surplus = F.pmod(F.col("_n") - (size - 1), F.lit(slide))
        kept = numbered.join(last, "id").where(F.col("_k") > F.col("_n") - (size - 1) - surplus)
        return kept.groupBy("id").agg(F.collect_list(F.struct(*READING)).alias("carried"))

    return carried


def _summary(rows: DataFrame, carried: list[Column] | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per sensor: how many readings, the last one's seq, and those to carry on."""
    if callable(carried):
        none = F.array().cast("array<struct<seq:bigint,id:string,timestamp:bigint,temperature:double>>")
        return _summary(rows, []).drop("carried").join(carried(rows), "id", "left").withColumn("carried", F.coalesce("carried", none))
    kept = F.array_distinct(F.array_compact(F.array(*carried))) if carried else F.array()
    kept = kept.cast("array<struct<seq:bigint,id:string,timestamp:bigint,temperature:double>>")
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq"), kept.alias("carried"))


def keyed_stream(readings: DataFrame, out_dir: str, checkpoint: str, operator: Callable[[DataFrame], DataFrame],
                 carried: Callable[[], list[Column] | Callable[[DataFrame], DataFrame]], revises: bool = False, trigger: dict | None = None):
    """Results of a per-sensor operator (rows with seq and id) over all readings so
    far, whatever the batches they came in.

    Between batches, a versioned table keeps per sensor a count and the readings
    in `carried`, which stand for all earlier ones. When a reading turns up that
    is older than its sensor's last one, that sensor's results are worked out
    anew from there on, with the readings from the log of arrivals. `revises`
    says that a new reading also changes the result of the one before it. A
    column `count` of the results goes on from the sensor's earlier readings;
    such operators carry none.
    """
    spark = readings.sparkSession
    folders = {name: f"{out_dir}/{name}" for name in ("arrivals", "summary", "rows")}

    def write(df: DataFrame, batch_id: int) -> None:
        log = earlier_log(spark, folders["arrivals"], batch_id, "seq")
        fresh = unseen(df.select(*READING), log, ["seq"]).persist()
        try:
            fresh.write.parquet(attempt_path(folders["arrivals"], batch_id))
            before = read_version(spark, folders["summary"], batch_id - 1)
            if before is None:
                before = _summary(fresh.limit(0), carried())
            starts = (fresh.groupBy("id").agg(F.min("seq").alias("low")).join(before, "id", "left")
                      .withColumn("late", F.coalesce(F.col("low") < F.col("last_seq"), F.lit(False))))
            late = starts.where("late").select("id", "low")
            rows, again = fresh, fresh.limit(0)
            known = starts.where("not late").select("id", "low", "n", "carried")
            if log is not None and not late.isEmpty():
                older = log.join(late, "id")
                again = older.where("seq > low").select(*READING)
                rows = rows.unionByName(again)
                earlier = _summary(older.where("seq < low").select(*READING), carried())
                known = known.unionByName(late.join(earlier, "id", "left").select("id", "low", "n", "carried"))
            known = known.withColumn("n", F.coalesce("n", F.lit(0)))
            context = known.select(F.explode("carried").alias("r")).select("r.*")
            if revises:
                again = again.unionByName(context)
                known = known.withColumn("low", F.least("low", F.array_min(F.transform("carried", lambda r: r["seq"]))))
            work = rows.unionByName(context)
            results = operator(work)
            columns = results.columns
            results = results.join(known.select("id", "low", F.col("n").alias("_before")), "id").where("seq >= low")
            if "count" in results.columns:
                results = results.withColumn("count", F.col("count") + F.col("_before"))
            results = results.select(*columns, F.lit(True).alias("_holds"))
            # A reading judged again that has no result now withdraws its earlier one.
            gone = again.select("id", "seq").join(results, ["id", "seq"], "left_anti").withColumn("_holds", F.lit(False))
            results.unionByName(gone, allowMissingColumns=True).write.parquet(attempt_path(folders["rows"], batch_id))
            added = rows.groupBy("id").agg(F.count(F.lit(1)).alias("added")).join(known.select("id", "n"), "id")
            now = (_summary(work, carried()).drop("n").join(added, "id")
                   .select("id", (F.col("n") + F.col("added")).alias("n"), "last_seq", "carried"))
            write_version(before.join(now, "id", "left_anti").unionByName(now), folders["summary"], batch_id)
        finally:
            fresh.unpersist()

    def result() -> DataFrame:
        log = read_attempts(spark, folders["rows"], finished_attempts(spark, folders["rows"]))
        columns = [c for c in log.columns if c not in ("batch", "_holds")]
        newest = log.groupBy("seq").agg(F.max_by(F.struct(*columns, "_holds"), "batch").alias("r"))
        return newest.where("r._holds").select(*[f"r.{c}" for c in columns])

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, result, trigger)


def keyed_totals(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """(id, count): distinct readings per sensor so far, in any order of arrival."""
    spark = readings.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(df.select("id", "seq"), earlier_log(spark, f"{out_dir}/arrivals", batch_id, "seq"), ["seq"]).persist()
        try:
            fresh.write.parquet(attempt_path(f"{out_dir}/arrivals", batch_id))
            counts = fresh.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
            before = read_version(spark, f"{out_dir}/totals", batch_id - 1)
            both = counts if before is None else counts.unionByName(before)
            write_version(both.groupBy("id").agg(F.sum("count").alias("count")), f"{out_dir}/totals", batch_id)
        finally:
            fresh.unpersist()

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, lambda: read_version(spark, f"{out_dir}/totals"), trigger)


def windowed_stream(readings: DataFrame, out_dir: str, checkpoint: str, partial: dict[str, Column], merge: dict[str, Column],
                    size_s: int = 15, bound_ms: int = 1000, allowance_ms: int = 0, valid_only: bool = True, trigger: dict | None = None):
    """Per sensor and event-time window, aggregates of the readings that came in
    time, for windows that the watermark has closed.

    Lateness is judged as in batch, by the readings that arrived before (see
    `watermarks.classify_lateness`): each batch starts from the largest event time
    so far. Late readings go to `<out_dir>/late`. A batch adds its own `partial`
    aggregates to a log, and `merge` puts a window's together, so allowed late
    readings update it.
    """
    spark = readings.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(df.select(*READING), earlier_log(spark, f"{out_dir}/arrivals", batch_id, "seq"), ["seq"]).persist()
        try:
            fresh.write.parquet(attempt_path(f"{out_dir}/arrivals", batch_id))
            before = read_version(spark, f"{out_dir}/progress", batch_id - 1)
            top = before.first().top if before is not None else None
            low, newest = fresh.agg(F.min("seq"), F.max("timestamp")).first()
            work = fresh
            if top is not None and low is not None:
                # Stands for all earlier arrivals.
                work = fresh.unionByName(spark.createDataFrame([(low - 1, None, top, None)], fresh.schema))
            classified = WM.classify_lateness(work, size_s, bound_ms, allowance_ms).where(F.lit(low is not None) & (F.col("seq") >= F.lit(low)))
            in_time = (F.col("lateness") != WM.LATE) if allowance_ms else (F.col("lateness") == WM.ON_TIME)
            counted = classified.where(in_time & valid_temperature() if valid_only else in_time)
            counted.groupBy("id", "_ws").agg(*[c.alias(n) for n, c in partial.items()]).write.parquet(attempt_path(f"{out_dir}/windows", batch_id))
            classified.where(~in_time).select(*READING, F.timestamp_seconds("_ws").alias("window_start")).write.parquet(
                attempt_path(f"{out_dir}/late", batch_id))
            tops = [t for t in (top, newest) if t is not None]
            write_version(spark.createDataFrame([(max(tops) if tops else None,)], "top long"), f"{out_dir}/progress", batch_id)
        finally:
            fresh.unpersist()

    def result() -> DataFrame:
        top = read_version(spark, f"{out_dir}/progress").first().top
        merged = read_log(spark, f"{out_dir}/windows").groupBy("id", "_ws").agg(*[c.alias(n) for n, c in merge.items()])
        closed = (F.col("_ws") + size_s) * 1000 <= F.lit(top).cast("long") * 1000 - bound_ms
        return merged.where(closed).select("id", *window_cols(size_s), *merge)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, result, trigger)


def counted_stream(readings: DataFrame, out_dir: str, checkpoint: str, count: Callable[[DataFrame], DataFrame],
                   merge: Callable[[DataFrame], DataFrame], end: str, delay_s: int, trigger: dict | None = None):
    """Results that can be put together from counts of parts of the readings.

    Each batch adds the counts of its own new readings to a log, in whatever order they
    land. `merge` makes results of all counts so far; those whose column `end` is at
    least `delay_s` before the newest event time are returned. A reading that lands
    after that still counts, so later results take it in.
    """
    spark = readings.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(df.select("seq", "id", "timestamp"), earlier_log(spark, f"{out_dir}/arrivals", batch_id, "seq"), ["seq"]).persist()
        try:
            fresh.write.parquet(attempt_path(f"{out_dir}/arrivals", batch_id))
            count(fresh).write.parquet(attempt_path(f"{out_dir}/counts", batch_id))
        finally:
            fresh.unpersist()

    def result() -> DataFrame:
        newest = read_log(spark, f"{out_dir}/arrivals").agg(F.max("timestamp")).first()[0]
        closed = F.col(end) <= F.timestamp_seconds(F.lit(newest).cast("long") - delay_s)
        return merge(read_log(spark, f"{out_dir}/counts")).where(closed)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, result, trigger)
