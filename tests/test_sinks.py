"""Sinks write once per key or document, and writing again changes nothing."""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from sensorium.operators.partitioning import partition_by_key, partition_round_robin
from sensorium.operators.lifecycle import PartitionResource, tag_partition_index
from sensorium.sinks.documents import reading_documents, write_documents
from sensorium.sinks.hash import latest_temperature_fields, write_hash
from sensorium.sinks.text import write_labelled_text
from sensorium.sinks.upsert import latest_temperatures, merge_latest
from tests.data import SAMPLE, readings


class FileHashClient:
    """A stand-in for a key-value server, made up for the test: each hset call
    appends its mapping as one JSON line to a file in a shared folder."""

    folder = None

    def hset(self, name, mapping):
        with open(os.path.join(self.folder, f"{time.time_ns():020}-{os.getpid()}.jsonl"), "a") as fh:
            fh.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def _replay(folder):
    state = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as fh:
            for line in fh:
                rec = json.loads(line)
                state.setdefault(rec["name"], {}).update(rec["mapping"])
    return state


def test_hash_sink_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="sensorium-hash-")
    rows = SAMPLE + [(7, "sensor_1", 5, None), (8, "sensor_9", 5, float("nan"))]
    fields = latest_temperature_fields(readings(spark, rows))

    def factory():
        client = FileHashClient()
        client.folder = folder
        return client

    write_hash(fields, factory)
    first = _replay(folder)
    write_hash(fields, factory)
    assert _replay(folder) == first == {"sensor_tmp": {"sensor_1": "11.2", "sensor_2": "22.3",
                                                       "sensor_6": "66.4", "sensor_9": "NaN"}}


def test_documents_have_stable_ids(spark):
    folder = tempfile.mkdtemp(prefix="sensorium-docs-")
    df = readings(spark, SAMPLE + [SAMPLE[0]])
    docs = reading_documents(df)
    assert docs.count() == 6 and docs.select("doc_id").distinct().count() == 6

    def send(body):
        with open(os.path.join(folder, f"{os.getpid()}-{abs(hash(body))}.ndjson"), "w") as fh:
            fh.write(body)

    write_documents(docs, send)
    write_documents(docs, send)
    index = {}
    for name in os.listdir(folder):
        lines = open(os.path.join(folder, name)).read().splitlines()
        for action, doc in zip(lines[::2], lines[1::2]):
            index[json.loads(action)["index"]["_id"]] = json.loads(doc)
    assert len(index) == 6
    assert index["sensor_1:1"] == {"id": "sensor_1", "temp": "11.1", "ts": "12345678"}


def test_upsert_updates_inserts_and_keeps(spark):
    table = spark.createDataFrame([("sensor_1", 1.0), ("sensor_x", None), ("sensor_y", 3.0)], "id string, temp double")
    latest = latest_temperatures(readings(spark, SAMPLE))
    once = merge_latest(table, latest)
    twice = merge_latest(once, latest)
    want = {("sensor_1", 11.2), ("sensor_2", 22.3), ("sensor_6", 66.4), ("sensor_x", None), ("sensor_y", 3.0)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_labelled_text_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sensorium-text-"), "lines")
    write_labelled_text(readings(spark, SAMPLE[:1]), out, "data")
    assert [r.value for r in spark.read.text(out).collect()] == [
        "data> SensorReading{id='sensor_1', timestamp=12345678, temperature=11.1}"]


def test_partitioning_laws(spark):
    df = readings(spark, SAMPLE * 20).repartition(5)
    by_key = partition_by_key(df, ["id"], 4)
    spread = by_key.groupBy("id").agg(F.count_distinct("partition").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert by_key.count() == df.count()
    rr = partition_round_robin(df, 4).groupBy("partition").count().collect()
    sizes = [r["count"] for r in rr]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 5


class MarkerResource(PartitionResource):
    """Writes open and close markers to a folder; made up for the test."""

    folder = None

    def open(self, partition_id):
        super().open(partition_id)
        self.rows = 0
        open(os.path.join(self.folder, f"open-{partition_id}"), "w").close()

    def close(self):
        open(os.path.join(self.folder, f"close-{self.partition_id}"), "w").close()


def test_partition_lifecycle_runs_once_per_partition(spark):
    folder = tempfile.mkdtemp(prefix="sensorium-life-")

    def make():
        res = MarkerResource()
        res.folder = folder
        return res

    df = readings(spark, SAMPLE).repartition(8)
    tagged = tag_partition_index(df.select("seq", "id"), make)
    got = tagged.collect()
    assert len(got) == 6 and all(0 <= r.subtask < 8 for r in got)
    names = sorted(os.listdir(folder))
    assert names == sorted([f"open-{i}" for i in range(8)] + [f"close-{i}" for i in range(8)])


def test_hash_sink_stream_keeps_latest_per_sensor(spark):
    from sensorium.sources.tables import stream_files
    from sensorium.streaming.jobs import hash_sink_stream

    root = tempfile.mkdtemp(prefix="sensorium-hash-stream-")
    folder, landing = os.path.join(root, "hash"), os.path.join(root, "in")
    os.makedirs(folder)
    os.makedirs(landing)

    def factory():
        client = FileHashClient()
        client.folder = folder
        return client

    schema = "seq long, id string, timestamp long, temperature double"
    batches = [SAMPLE[:3], SAMPLE[3:] + [(7, "sensor_1", 9, None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        source = stream_files(spark, os.path.join(landing, "*"), readings(spark, SAMPLE).schema)
        hash_sink_stream(source, os.path.join(root, "ck"), factory)
    assert _replay(folder) == {"sensor_tmp": {"sensor_1": "11.2", "sensor_2": "22.3", "sensor_6": "66.4"}}


def test_each_output_has_its_own_columns(spark):
    from sensorium.plans.routing import split_select

    out = tempfile.mkdtemp(prefix="sensorium-outputs-") + "/out"
    counts = {r.output: r.rows for r in split_select(readings(spark, SAMPLE), out).collect()}
    columns = {"high": ["seq", "id", "timestamp", "temperature"], "status": ["seq", "id", "temperature", "status"],
               "union": ["seq", "id", "timestamp", "temperature", "source"]}
    for name, want in columns.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == want and written.count() == counts[name]
    assert counts["high"] + counts["low"] == counts["all"] == 6 and counts["union"] == 12
