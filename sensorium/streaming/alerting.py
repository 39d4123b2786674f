"""Alerts from micro-batches: the sustained-rise rule with its state in a table,
and the alert service that reads one topic and publishes to another.

The state of a sensor is its last temperature and the deadline that a rise has
set. It enters the next batch as one or two made-up readings that lead the batch
rule into the same state, so streams and batches share one rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators import alerts
from sensorium.operators.readings import valid_temperature
from sensorium.streaming.incremental import READING
from sensorium.streaming.jobs import decode_records, new_records
from sensorium.streaming.runner import (BATCH, attempt_path, earlier_log, finished_attempts, read_attempts, read_log, read_version, run_stream,
                                        unseen, write_version)

STATE = "id string, last_seq long, last_temp double, deadline long"


def entering(state: DataFrame, interval_s: int) -> DataFrame:
    """Readings just before each sensor's next one that stand for all its earlier
    ones: a first reading sets a deadline, which a fall at the same time clears."""
    pending = F.col("deadline").isNotNull()
    since = F.when(pending, F.col("deadline") - interval_s).otherwise(F.lit(0)).cast("long")

    def reading(back: int, temperature: Column) -> Column:
        return F.struct((F.col("last_seq") - back).alias("seq"), "id", since.alias("timestamp"), temperature.alias("temperature"))

    last = reading(0, F.col("last_temp"))
    made_up = F.when(pending, F.array(last)).otherwise(F.array(reading(1, F.lit(float("inf"))), last))
    return state.select(F.explode(made_up).alias("r")).select("r.*")


def rises(readings: DataFrame, state: DataFrame, interval_s: int) -> tuple[DataFrame, DataFrame]:
    """Deadlines (id, deadline) that `readings`, all later than those behind `state`,
    have reached, and the state after them."""
    own = state.join(readings.select("id").distinct(), "id", "left_semi")
    fired, pending = alerts.sustained_rises(readings.unionByName(entering(own, interval_s)), interval_s)
    used = readings.where(valid_temperature() & F.col("timestamp").isNotNull())
    last = used.groupBy("id").agg(F.max("seq").alias("last_seq"), F.max_by("temperature", "seq").alias("last_temp"))
    now = last.join(pending, "id", "left").select("id", "last_seq", "last_temp", "deadline")
    return fired, state.join(now, "id", "left_anti").unionByName(now)


def sustained_rise_stream(readings: DataFrame, out_dir: str, checkpoint: str, interval_s: int = 10,
                          delay_s: int = 10, trigger: dict | None = None):
    """Sustained-rise alerts from a stream, in whatever order its readings land.

    A deadline fires when the sensor's next reading reaches it, or when the newest
    event time of all sensors is `delay_s` past it. A sensor with a reading older
    than its last one is worked out anew from the log of arrivals, which replaces
    its earlier alerts.
    """
    spark = readings.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        log = earlier_log(spark, f"{out_dir}/arrivals", batch_id, "seq")
        fresh = unseen(df.select(*READING), log, ["seq"]).persist()
        try:
            fresh.write.parquet(attempt_path(f"{out_dir}/arrivals", batch_id))
            state = read_version(spark, f"{out_dir}/state", batch_id - 1)
            state = spark.createDataFrame([], STATE) if state is None else state
            late = (fresh.groupBy("id").agg(F.min("seq").alias("low")).join(state, "id")
                    .where("low < last_seq").select("id").persist())
            rows = fresh
            if not late.isEmpty():
                rows = rows.unionByName(log.join(late, "id", "left_semi").select(*READING))
            fired, now = rises(rows, state.join(late, "id", "left_anti"), interval_s)
            late.write.parquet(attempt_path(f"{out_dir}/anew", batch_id))
            fired.write.parquet(attempt_path(f"{out_dir}/fired", batch_id))
            write_version(now, f"{out_dir}/state", batch_id)
            late.unpersist()
        finally:
            fresh.unpersist()

    def result() -> DataFrame:
        fired, anew = (read_attempts(spark, f"{out_dir}/{name}", finished_attempts(spark, f"{out_dir}/{name}"))
                       for name in ("fired", "anew"))
        since = anew.groupBy("id").agg(F.max(BATCH).alias("since"))
        holds = fired.join(since, "id", "left").where(F.col("since").isNull() | (F.col(BATCH) >= F.col("since")))
        newest = read_log(spark, f"{out_dir}/arrivals").agg(F.max("timestamp")).first()[0]
        passed = read_version(spark, f"{out_dir}/state").where(F.col("deadline") + delay_s <= F.lit(newest))
        return alerts.rise_messages(holds.select("id", "deadline").unionByName(passed.select("id", "deadline")), interval_s)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, result, trigger)


def in_record_order(records: DataFrame, after: int) -> DataFrame:
    """Readings of decoded topic records with a `seq` above `after` that rises with
    message time, partition and offset over all partitions. The numbers hold once
    the result is written."""
    ordered = records.repartitionByRange("timestamp", "partition", "offset").sortWithinPartitions("timestamp", "partition", "offset")
    return ordered.select((F.monotonically_increasing_id() + after + 1).alias("seq"), "_p.id", "_p.timestamp", "_p.temperature")


def topic_alert_feed(messages: DataFrame, out_dir: str, checkpoint: str, threshold: float = 10.0, interval_s: int = 10,
                     kafka_servers: str | None = None, topic: str = "alerts", trigger: dict | None = None):
    """The alert service: jump and sustained-rise alerts (kind, id, alert_time) of a
    topic's readings, each published once.

    The partitions of a batch are merged by message time, partition and offset, and
    go on from each sensor's state, so the alerts don't depend on how records were
    split into batches. A rise alerts once a later reading of its sensor reaches the
    deadline; until then the deadline is kept in the state, also over a restart.
    Records that can't be decoded or parsed go to `<out_dir>/rejected`. Alerts are
    written to `<out_dir>/alerts`, an outbox that holds each once. With `kafka_servers`
    they are also sent to `topic`, as JSON under their sensor's id; after a failure
    Kafka may see a batch twice.
    """
    spark = messages.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, out_dir, batch_id)
        try:
            decoded = decode_records(fresh)
            decoded.where("NOT _p.ok").drop("_p").write.parquet(attempt_path(f"{out_dir}/rejected", batch_id))
            state = read_version(spark, f"{out_dir}/state", batch_id - 1)
            state = spark.createDataFrame([], STATE) if state is None else state
            last = state.agg(F.max("last_seq")).first()[0] or 0
            path = attempt_path(f"{out_dir}/readings", batch_id)
            in_record_order(decoded.where("_p.ok"), last).write.parquet(path)
            readings = spark.read.parquet(path)
            before = state.join(readings.select("id").distinct(), "id", "left_semi")
            jumps = alerts.jump_alert(readings.unionByName(entering(before, interval_s)), threshold, with_timestamp=True)
            fired, now = rises(readings, state, interval_s)
            jumps = jumps.where(F.col("seq") > last).select(F.lit("jump").alias("kind"), "id", F.timestamp_seconds("timestamp").alias("alert_time"))
            found = jumps.unionByName(fired.select(F.lit("rise").alias("kind"), "id", F.timestamp_seconds("deadline").alias("alert_time")))
            alerts_path = attempt_path(f"{out_dir}/alerts", batch_id)
            found.write.parquet(alerts_path)
            if kafka_servers:
                message = F.to_json(F.struct("kind", "id", "alert_time"))
                (spark.read.parquet(alerts_path).select(F.col("id").alias("key"), message.alias("value"))
                 .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
            write_version(now, f"{out_dir}/state", batch_id)
        finally:
            fresh.unpersist()

    return run_stream(messages.writeStream.foreachBatch(write), checkpoint, lambda: read_log(spark, f"{out_dir}/alerts"), trigger)
