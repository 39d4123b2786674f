"""Streaming jobs. Each takes a streaming DataFrame, an output folder and a
checkpoint folder, runs over the input available now, and can be run again
with the same folders to resume: progress, state and outputs stay consistent
across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.parsing import parse_reading_fields
from sensorium.functions.text import record_text
from sensorium.operators import alerts, ordered, rolling, windows, words
from sensorium.operators.words import tokenize
from sensorium.streaming import incremental as I
from sensorium.streaming.runner import (attempt_path, batch_log_writer, earlier_log, latest_by_key, read_log, read_version, run_stream,
                                        unseen, write_version)


# --- keyed counts and totals --------------------------------------------------------

def keyed_count_stream(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Readings per sensor, each counted once across restarts and in whatever
    order they land."""
    return I.keyed_totals(readings, out_dir, checkpoint, trigger)


def word_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Word totals kept up to date from a stream of lines, in a result table."""
    totals = tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_stream(totals.writeStream.outputMode("update").foreachBatch(batch_log_writer(out_dir)), checkpoint, lambda: latest_by_key(lines.sparkSession, out_dir, ["word"]), trigger)


def running_word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """One row per word occurrence with the word's running count. Input must
    arrive in line_id order across micro-batches.

    Each micro-batch is numbered with the batch operator (parallel even for a
    very frequent word) and offset by the word totals before the batch. The
    totals are a versioned table: batch N reads version N-1 and writes version
    N, and its rows go to `rows/batch=N`, so a replayed batch writes another
    attempt of exactly its own output (see `runner.attempt_path`). The table has one row per
    distinct word.
    """
    spark = lines.sparkSession
    totals_dir = f"{out_dir}/totals"

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.persist()
        try:
            if batch_id > 0:
                before = read_version(spark, totals_dir, batch_id - 1)
            else:
                before = spark.createDataFrame([], "word string, count long")
            running = words.running_word_count(batch)
            rows = running.join(before.withColumnRenamed("count", "_before"), "word", "left").select(
                "line_id", "position", "word", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count"))
            rows.write.parquet(attempt_path(f"{out_dir}/rows", batch_id))
            added = running.groupBy("word").agg(F.max("count").alias("_added"))
            totals = before.join(added, "word", "full_outer").select(
                "word", (F.coalesce("count", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("count"))
            write_version(totals, totals_dir, batch_id)
        finally:
            batch.unpersist()

    return run_stream(lines.writeStream.foreachBatch(write), checkpoint, lambda: read_log(spark, f"{out_dir}/rows"), trigger)


# --- per-sensor state ---------------------------------------------------------------

def jump_alert_stream(readings: DataFrame, out_dir: str, checkpoint: str, threshold: float = 10.0,
                      trigger: dict | None = None):
    """Jump alerts from a stream, with each sensor's last valid reading carried on."""
    return I.keyed_stream(readings, out_dir, checkpoint, lambda df: alerts.jump_alert(df, threshold), I.last_valid, trigger=trigger)


def rolling_max_by_stream(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """One result per reading: the sensor's hottest record so far."""
    return I.keyed_stream(readings, out_dir, checkpoint, rolling.rolling_max_by, I.hottest, trigger=trigger)


# --- event-time windows -------------------------------------------------------------

def tumbling_count_stream(readings: DataFrame, out_dir: str, checkpoint: str, size_s: int = 15, bound_ms: int = 1000,
                          trigger: dict | None = None):
    """Per-sensor counts of closed windows; rows behind the watermark go to the
    late output."""
    return I.windowed_stream(readings, out_dir, checkpoint, {"count": F.count(F.lit(1))}, {"count": F.sum("count")},
                             size_s, bound_ms, valid_only=False, trigger=trigger)


def coldest_reading_stream(readings: DataFrame, out_dir: str, checkpoint: str, size_s: int = 15, bound_ms: int = 1000,
                           trigger: dict | None = None):
    """The coldest reading per sensor and closed window; rows behind the watermark
    go to the late output."""
    coldest = F.min_by(F.struct("seq", "timestamp", "temperature"), F.struct("temperature", "seq"))
    out = I.windowed_stream(readings, out_dir, checkpoint, {"r": coldest}, {"r": F.min_by("r", F.struct("r.temperature", "r.seq"))},
                            size_s, bound_ms, trigger=trigger)
    return out if trigger else out.select("id", "window_start", "window_end", "r.seq", "r.timestamp", "r.temperature")


def window_sum_with_lateness_stream(readings: DataFrame, out_dir: str, checkpoint: str, size_s: int = 15, bound_ms: int = 1000,
                                    allowance_ms: int = 60_000, trigger: dict | None = None):
    """Temperature sums of closed windows, updated by readings that are late by no
    more than the allowance; later ones go to the late output."""
    return I.windowed_stream(readings, out_dir, checkpoint,
                             {"count": F.count(F.lit(1)), "temp_sum": ordered.exact_sum("temperature")},
                             {"count": F.sum("count"), "temp_sum": ordered.exact_sum("temp_sum")},
                             size_s, bound_ms, allowance_ms, trigger=trigger)


# --- landing files and topic records ------------------------------------------------

def land_lines_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Land new text lines as typed readings and quarantine rejects, per batch:
    `landed/batch=<id>` and `rejected/batch=<id>`, one attempt folder per try."""

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = df.withColumn("_p", parse_reading_fields("value")).persist()
        try:
            (parsed.where("_p.ok")
             .select("line_id", "file_name", "line_no", "_p.id", "_p.timestamp", "_p.temperature")
             .write.parquet(attempt_path(f"{out_dir}/landed", batch_id)))
            (parsed.where("NOT _p.ok").select("line_id", "file_name", "line_no", "value")
             .write.parquet(attempt_path(f"{out_dir}/rejected", batch_id)))
        finally:
            parsed.unpersist()

    return run_stream(lines.writeStream.foreachBatch(write), checkpoint, lambda: read_log(lines.sparkSession, f"{out_dir}/landed"), trigger)


def land_growing_files_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Land the lines of growing files (see `sources.growing`) as typed readings with
    their line numbers, and quarantine rejects with file name and line number.

    A table with one row per file and version keeps how many lines each file has had, so
    numbers go on from there. Within a batch, lines are numbered by the counts of the
    ranges that tasks read; a file of any size never has to pass through one task."""
    spark = lines.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        # Parsed once, by the tasks that read the lines.
        batch = df.withColumn("_p", parse_reading_fields("value")).persist()
        try:
            before = read_version(spark, f"{out_dir}/files", batch_id - 1)
            if before is None:
                before = spark.createDataFrame([], "file_name string, lines long")
            earlier = Window.partitionBy("file_name").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
            ranges = (batch.groupBy("file_name", "range_start").agg(F.count(F.lit(1)).alias("_n")).join(before, "file_name", "left")
                      .withColumn("_before", F.coalesce("lines", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
            parsed = (batch.join(ranges.select("file_name", "range_start", "_before"), ["file_name", "range_start"])
                      .select("file_name", (F.col("_before") + F.col("at") + 1).alias("line_no"), "value", "_p"))
            (parsed.where("_p.ok").select("file_name", "line_no", "_p.id", "_p.timestamp", "_p.temperature")
             .write.parquet(attempt_path(f"{out_dir}/landed", batch_id)))
            parsed.where("NOT _p.ok").select("file_name", "line_no", "value").write.parquet(attempt_path(f"{out_dir}/rejected", batch_id))
            now = ranges.groupBy("file_name").agg(F.max(F.col("_before") + F.col("_n")).alias("lines"))
            write_version(before.join(now, "file_name", "left_anti").unionByName(now), f"{out_dir}/files", batch_id)
        finally:
            batch.unpersist()

    return run_stream(lines.writeStream.foreachBatch(write), checkpoint, lambda: read_log(spark, f"{out_dir}/landed"), trigger)


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode topic records: UTF-8 payload text parsed as `id,timestamp,temperature`
    (the temperature trimmed of spaces only). Adds `_p` (ok, id, timestamp,
    temperature); undecodable payloads are rejected."""
    text = F.col("value").cast("string")
    decodable = F.col("value").isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False))
    parsed = parse_reading_fields(F.when(decodable, text), trim=" ")
    return messages.withColumn("_p", parsed)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: copies share topic, partition and offset."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def new_records(df: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """A batch's records that no earlier batch had, entered in a log of positions;
    records may be redelivered at any time and in any order."""
    keys = ["topic", "partition", "offset"]
    fresh = unseen(df, earlier_log(df.sparkSession, f"{out_dir}_positions", batch_id, "offset"), keys).persist()
    fresh.select(*keys).write.parquet(attempt_path(f"{out_dir}_positions", batch_id))
    return fresh


def landed_records(decoded: DataFrame) -> DataFrame:
    return decoded.where("_p.ok").select(
        "partition", "offset", "_p.id", "_p.timestamp", "_p.temperature", F.col("timestamp").alias("msg_time"))


def topic_ingest_stream(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Land each valid topic record once as a typed reading; quarantine the rest."""
    spark = messages.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, out_dir, batch_id)
        try:
            decoded = decode_records(fresh)
            landed_records(decoded).write.parquet(attempt_path(f"{out_dir}/landed", batch_id))
            decoded.where("NOT _p.ok").drop("_p").write.parquet(attempt_path(f"{out_dir}/rejected", batch_id))
        finally:
            fresh.unpersist()

    return run_stream(messages.writeStream.foreachBatch(write), checkpoint, lambda: read_log(spark, f"{out_dir}/landed"), trigger)


def export_records(messages: DataFrame) -> DataFrame:
    """Valid records as output messages: source position and record text."""
    decoded = decode_records(messages).where("_p.ok")
    return decoded.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                          record_text("_p.id", "_p.timestamp", "_p.temperature").alias("value"))


def topic_export_stream(messages: DataFrame, out_dir: str, checkpoint: str, kafka_servers: str | None = None,
                        topic: str = "sinktest", trigger: dict | None = None):
    """Publish each valid record's text to an output topic without keys. Messages go
    to an outbox, a batch log in Parquet, and with `kafka_servers` also to Kafka,
    which may see a batch twice after a failure. Returns the outbox contents."""
    spark = messages.sparkSession

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, out_dir, batch_id)
        try:
            out = export_records(fresh)
            out.write.parquet(attempt_path(out_dir, batch_id))
            if kafka_servers:
                out.select("value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        finally:
            fresh.unpersist()

    return run_stream(messages.writeStream.foreachBatch(write), checkpoint, lambda: read_log(spark, out_dir), trigger)


def latest_valid_records(decoded: DataFrame) -> DataFrame:
    """Per id, the valid record with the largest (timestamp, partition, offset)."""
    order = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    return decoded.where("_p.ok").groupBy(F.col("_p.id").alias("id")).agg(
        F.max_by(F.struct(F.col("_p.temperature").alias("temp"), order.alias("_order")), order).alias("_r")
    ).select("id", "_r.temp", "_r._order")


ORDER_TYPE = "struct<timestamp:timestamp,partition:int,offset:bigint>"


def topic_upsert_stream(messages: DataFrame, table: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Upsert each sensor's latest temperature from the topic into a keyed
    table. Batch N writes a full new version `v=N` merged from version N-1
    (version -1 is the table before the job). A key keeps the value of the
    newest record seen, ordered by (timestamp, partition, offset), so the
    result does not depend on batch boundaries, and a replayed batch writes
    another attempt of its own version. Undecodable or unparsable records are quarantined in
    `<out_dir>_rejected/batch=<id>`."""
    spark = messages.sparkSession
    quarantine = f"{out_dir}_rejected"
    base = table.select("id", "temp", F.lit(None).cast(ORDER_TYPE).alias("_order"))
    write_version(base, out_dir, -1)

    def write(df: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, out_dir, batch_id - 1)
        decoded = decode_records(df)
        (decoded.where("NOT _p.ok").drop("_p")
         .write.parquet(attempt_path(quarantine, batch_id)))
        incoming = latest_valid_records(decoded)
        both = previous.unionByName(incoming)
        # Records beat the initial rows (which have no order), then newer records win.
        rank = F.struct(F.col("_order").isNotNull().alias("has"), F.col("_order").alias("o"))
        newest = both.groupBy("id").agg(F.max_by(F.struct("temp", "_order"), rank).alias("_r"))
        write_version(newest.select("id", "_r.temp", "_r._order"), out_dir, batch_id)

    # Copies of a record carry the same order key and value, so the newest-wins
    # merge needs no de-duplication.
    return run_stream(messages.writeStream.foreachBatch(write), checkpoint, lambda: read_version(spark, out_dir).select("id", "temp"), trigger)


def session_count_stream(readings: DataFrame, out_dir: str, checkpoint: str, gap_s: int = 1, delay_s: int = 10,
                         trigger: dict | None = None):
    """Event-time sessions per sensor that have closed. A reading that lands late joins
    its session, or makes one session of two."""
    return I.counted_stream(readings, out_dir, checkpoint, lambda df: windows.sessions(df, "timestamp", gap_s).drop("_session"),
                            lambda parts: windows.event_sessions(windows.merged_sessions(parts, gap_s), gap_s), "session_end", delay_s, trigger)


def sliding_count_stream(readings: DataFrame, out_dir: str, checkpoint: str, size_s: int = 15, slide_s: int = 1, delay_s: int = 1,
                         trigger: dict | None = None):
    """Per-sensor counts in overlapping windows that have closed. Batches only count
    readings per step; the windows are added up from the steps."""
    return I.counted_stream(readings, out_dir, checkpoint, lambda df: windows.step_counts(df, slide_s),
                            lambda steps: windows.windows_of_steps(steps, size_s, slide_s), "window_end", delay_s, trigger)


def silence_alert_stream(readings: DataFrame, out_dir: str, checkpoint: str, interval_s: int = 10, trigger: dict | None = None):
    """Silence alerts whose deadline some later event time has reached. A sensor's
    next reading takes back the alert of the one before it if it came in time."""
    out = I.keyed_stream(readings, out_dir, checkpoint, lambda df: alerts.silence_alert(df, interval_s), I.last_timed, revises=True, trigger=trigger)
    if trigger:
        return out
    newest = read_log(readings.sparkSession, f"{out_dir}/arrivals").agg(F.max("timestamp")).first()[0]
    return out.where(F.col("alert_time") <= F.timestamp_seconds(F.lit(newest)))


def count_window_stream(readings: DataFrame, out_dir: str, checkpoint: str, size: int = 10,
                        slide: int = 2, trigger: dict | None = None):
    """Sliding count-window means per sensor, in whatever order its readings land."""
    return I.keyed_stream(readings, out_dir, checkpoint, lambda df: windows.count_window_sliding(df, size, slide),
                          lambda: I.last_counted(size, slide), trigger=trigger)


def keyed_counter_stream(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Each sensor's readings numbered 1, 2, 3, ... in arrival order."""
    return I.keyed_stream(readings, out_dir, checkpoint, rolling.keyed_counter, list, trigger=trigger)


def running_max_stream(readings: DataFrame, out_dir: str, checkpoint: str, keep: str = "first", trigger: dict | None = None):
    """Running maximum temperature per sensor. The timestamp is the sensor's first
    reading's (`keep="first"`) or the reading's own (`keep="own"`)."""
    operator, carried = {"first": (rolling.rolling_max, I.first_and_hottest), "own": (rolling.rolling_reduce_max, I.hottest)}[keep]
    return I.keyed_stream(readings, out_dir, checkpoint, operator, carried, trigger=trigger)


# --- sinks fed by streams -----------------------------------------------------------

def hash_sink_stream(readings: DataFrame, checkpoint: str, client_factory, name: str = "sensor_tmp", trigger: dict | None = None):
    """Keep hash `name` at each sensor's last-arrived temperature: every
    micro-batch reduces to one field per sensor and sets those fields. A
    replayed batch sets the same values again. Input arrives in seq order."""
    from sensorium.sinks.hash import latest_temperature_fields, write_hash

    def write(df: DataFrame, batch_id: int) -> None:
        write_hash(latest_temperature_fields(df), client_factory, name)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, lambda: None, trigger)


def documents_stream(readings: DataFrame, checkpoint: str, send, trigger: dict | None = None):
    """Index every new reading as a document; ids come from (id, seq), so a
    replayed batch replaces documents instead of adding them."""
    from sensorium.sinks.documents import reading_documents, write_documents

    def write(df: DataFrame, batch_id: int) -> None:
        write_documents(reading_documents(df), send)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, lambda: None, trigger)


def jdbc_upsert_stream(readings: DataFrame, checkpoint: str, url: str, table: str, execute,
                       properties: dict | None = None, trigger: dict | None = None):
    """Merge each micro-batch's latest temperature per sensor into a keyed
    database table with one MERGE per batch; see `sinks.upsert.jdbc_upsert`."""
    from sensorium.sinks.upsert import jdbc_upsert, latest_temperatures

    def write(df: DataFrame, batch_id: int) -> None:
        jdbc_upsert(latest_temperatures(df), url, table, execute, properties)

    return run_stream(readings.writeStream.foreachBatch(write), checkpoint, lambda: None, trigger)
