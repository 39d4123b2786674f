"""Column functions: splitting, number text, record text, line parsing."""

import pytest
from pyspark.sql import functions as F

from sensorium.functions.parsing import parse_reading_fields
from sensorium.functions.text import double_text, java_split, record_text
from sensorium.functions.time import day_of, event_time, tumbling_start


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("hello world", ["hello", "world"]),
    ("a\tb \r", ["a\tb", "\r"]),
])
def test_split_at_spaces_drops_trailing_empty_pieces(spark, text, expected):
    assert _one(spark, java_split("v", " "), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("s,1,2.0,x", ["s", "1", "2.0", "x"]),
    (",,,", []),
    ("a,,b,,", ["a", "", "b"]),
    ("x,,\r", ["x", "", "\r"]),
])
def test_split_at_commas(spark, text, expected):
    assert _one(spark, java_split("v", ","), text) == expected


@pytest.mark.parametrize("value,expected", [
    (35.8, "35.8"), (60.0, "60.0"), (float("nan"), "NaN"), (9999.0, "9999.0"),
    (1e7, "10000000.0"), (0.0001, "0.0001"), (-0.0, "-0.0"), (-12.5, "-12.5"), (123.456, "123.456"),
])
def test_double_text_is_shortest_plain_decimal(spark, value, expected):
    assert _one(spark, double_text("v"), value, "v double") == expected


def test_record_text_shows_nulls(spark):
    df = spark.createDataFrame([("sensor_1", 12345678, 11.1), ("x", None, None)],
                               "id string, timestamp long, temperature double")
    got = [r.t for r in df.select(record_text().alias("t")).collect()]
    assert got == ["SensorReading{id='sensor_1', timestamp=12345678, temperature=11.1}",
                   "SensorReading{id='x', timestamp=null, temperature=null}"]


@pytest.mark.parametrize("line,ok,fields", [
    ("s,1,2.0,x", True, ("s", 1, 2.0)),
    ("s,1", False, None),
    ("s,x,2.0", False, None),
    ("s,123\r,35.5", False, None),
    ("s,123\n,35.5", False, None),
    ("sensor_1,1709251200, 35.8\r", True, ("sensor_1", 1709251200, 35.8)),
    ("sensor_1, 1709251200,35.8", False, None),
    ("sensor_1,1709251200,4.6900E+01", True, ("sensor_1", 1709251200, 46.9)),
    ("sensor_1,1709251200,NaN", False, None),
    ("sensor_1,1709251200,1e999", False, None),
    ("sensor_1,99999999999999999999,1.0", False, None),
    ("id,timestamp,temperature", False, None),
    ("", False, None),
    (" sensor_1 ,-5,+1.5", True, (" sensor_1 ", -5, 1.5)),
])
def test_parse_reading_fields(spark, line, ok, fields):
    r = _one(spark, parse_reading_fields("v"), line)
    assert r.ok is ok
    if ok:
        assert (r.id, r.timestamp, r.temperature) == fields
    else:
        assert (r.id, r.timestamp, r.temperature) == (None, None, None)


@pytest.mark.parametrize("line", ["s,123,35.5\r", "s,123,35.5\n", "s,123,\t35.5"])
def test_only_spaces_are_trimmed_from_topic_records(spark, line):
    assert not _one(spark, parse_reading_fields("v", trim=" "), line).ok


def test_time_helpers(spark):
    df = spark.createDataFrame([(14,), (15,), (-1,), (86399,), (86400,)], "t long")
    got = df.select(tumbling_start("t", 15).alias("w"), day_of("t").cast("string").alias("d"),
                    F.unix_millis(event_time("t", "seconds")).alias("ms")).collect()
    assert [r.w for r in got] == [0, 15, -15, 86385, 86400]
    assert [r.d for r in got] == ["1970-01-01", "1970-01-01", "1969-12-31", "1970-01-01", "1970-01-02"]
    assert [r.ms for r in got] == [14000, 15000, -1000, 86399000, 86400000]
