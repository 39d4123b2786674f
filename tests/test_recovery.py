"""Readings found again in rejected texts, against a plain version of the rule. The
broken texts are made up for the tests."""

import json
import math
import os
import re

import pytest

from sensorium.operators.recovery import recover_readings
from sensorium.plans import quality

TEXTS = [
    " a b , 5 ,\t1.5\r", "a,5,1.5", "a, 5,x", "a,5", "a,5,1.5, ,", ",5,1", "\t,\r5,1", "a,5\n,1", "", " ", None, "a," + " " * 50_000 + "5,1", "a,5," + " " * 50_000 + "x",
    '{"id":"a","timestamp":1,"temperature":2.5}', ' {"temperature":-1e2,"x":[1],"timestamp":-1,"id":" A "}\r', '{"id":"a","timestamp":1,"temperature":2,"x":1,"x":2}',
    '{"id":"a","timestamp":1,"temperature":2.5} x', '{"id":"a","timestamp":1,"temperature":2.5}{}', '{"id":"a","timestamp":1,"temperature":2.5}]', '{"id":"a","timestamp":1,"temperature":2.5}}',
    '{"id":"a","id":"b","timestamp":1,"temperature":2}', '{"id":"a","timestamp":1.0,"temperature":2}', '{"id":"a","timestamp":1e3,"temperature":2}', '{"id":"a","timestamp":1,"temperature":1e999}',
    '{"id":5,"timestamp":1,"temperature":2}', '{"id":"a","timestamp":99999999999999999999,"temperature":3}', '{"id":"a","timestamp":1,"temperature":"3"}', '{"id":"a","timestamp":1,"temperature":NaN}',
    '[{"id":"a","timestamp":1,"temperature":2.5}]', '{"id":"a","timestamp":1,"temperature":2', "{'id':'a','timestamp':1,'temperature':2}", '{"id":null,"timestamp":1,"temperature":2}', '{"ID":"a","timestamp":1,"temperature":2}',
    '{"id":"a","timestamp":true,"temperature":2}', "{}", "null", "7",
]


def plain_recovery(text):
    """(id, timestamp, temperature) or None."""
    if text is None:
        return None
    fields = [f.strip(" \t\r") for f in text.split(",")]
    if len(fields) >= 3 and re.fullmatch("-?[0-9]+", fields[1]) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", fields[2]):
        if abs(int(fields[1])) < 1 << 63 and math.isfinite(float(fields[2])):
            return fields[0], int(fields[1]), float(fields[2])
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return None
    if not isinstance(pairs, tuple):
        return None
    found = [[v for k, v in pairs[1] if k == name] for name in ("id", "timestamp", "temperature")]
    if [len(f) for f in found] != [1, 1, 1]:
        return None
    name, time, temp = [f[0] for f in found]
    fits = type(name) is str and type(time) is int and abs(time) < 1 << 63 and type(temp) in (int, float) and math.isfinite(temp)
    return (name, time, float(temp)) if fits else None


def test_recovery_of_odd_texts(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string")
    recovered, remaining = recover_readings(df)
    expected = {k: plain_recovery(t) for k, t in enumerate(TEXTS)}
    assert {r.k: tuple(r)[1:] for r in recovered.collect()} == {k: v for k, v in expected.items() if v}
    assert {r.k for r in remaining.collect()} == {k for k, v in expected.items() if not v}
    assert recover_readings(remaining)[0].isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recovery_of_quarantined_tables(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = {(r.source, r.partition, r.position): (r.id, r.timestamp, r.temperature) for r in quality.quarantine_recovery(spark, folder).collect()}
    landed = {("file", None, r.line_id) for r in quality.ingest_lines(spark.read.parquet(f"{folder}/reading_lines.parquet"), quality.work_dir(spark, "t")).collect()}
    expected = {("file", None, r.line_id): plain_recovery(r.value) for r in spark.read.parquet(f"{folder}/reading_lines.parquet").collect()}
    assert {k: v for k, v in found.items() if k[0] == "file"} == {k: v for k, v in expected.items() if v and k not in landed}
    for r in quality.decode_records(spark.read.parquet(f"{folder}/sensor_messages.parquet")).collect():
        try:
            text = None if r.value is None else bytes(r.value).decode()
        except UnicodeDecodeError:
            text = None
        assert found.get(("topic", r.partition, r.offset)) == (None if r._p.ok else plain_recovery(text))
