"""Text splitting and line parsing against plain-Python statements of the rules,
on generated strings; exact sums against Python decimals."""

import math
import random
import re
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorium.functions.parsing import parse_reading_fields
from sensorium.functions.text import double_text, java_split
from sensorium.operators.ordered import exact_sum

ALPHABET = st.sampled_from(list("ab ,\t\r1-.eE+x_") + ["é", "​"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def split_rule(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse_rule(line: str):
    fields = split_rule(line, ",")
    if len(fields) < 3 or not re.fullmatch(r"-?[0-9]+", fields[1]):
        return None
    ts = int(fields[1])
    if not -(2 ** 63) <= ts < 2 ** 63:
        return None
    f3 = fields[2].strip(" \t\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", f3):
        return None
    temp = float(f3)
    if math.isinf(temp) or math.isnan(temp):
        return None
    return fields[0], ts, temp


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_and_parse_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.select("i", java_split("v", " ").alias("s"), java_split("v", ",").alias("c"),
                    parse_reading_fields("v").alias("p")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row.s == split_rule(text, " ")
        assert row.c == split_rule(text, ",")
        want = parse_rule(text)
        assert row.p.ok is (want is not None)
        if want is not None:
            assert (row.p.id, row.p.timestamp, row.p.temperature) == want


def test_exact_sum_is_order_free_and_falls_back(spark):
    values = [0.1, 0.2, 0.3, 35.8, -12.25, 9999.0] * 50
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, t double")
    one = df.agg(exact_sum("t").alias("s")).first().s
    spread = df.repartition(13).agg(exact_sum("t").alias("s")).first().s
    assert one == spread == float(sum(Decimal(repr(v)) for v in values))
    huge = spark.createDataFrame([(1e30,), (1.0,)], "t double").agg(exact_sum("t").alias("s")).first().s
    assert huge == 1e30 + 1.0


def test_double_text_extremes(spark):
    df = spark.createDataFrame([(1e20,), (1e-20,), (float("inf"),), (-1.5e7,)], "x double")
    got = [r.t for r in df.select(double_text("x").alias("t")).collect()]
    assert got == ["100000000000000000000.0", "0.00000000000000000001", "Infinity", "-15000000.0"]
    assert all(float(t) == v for t, v in zip(got, [1e20, 1e-20, float("inf"), -1.5e7]))
    assert spark.range(1).select(double_text(F.lit(None).cast("double")).alias("t")).first().t is None


def test_double_text_reads_back(spark):
    rng = random.Random(5)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-30, 30) for _ in range(3000)] + [0.00012345678901234567, 5e-324, 1.7976931348623157e308]
    values = [v for v in values if v == v]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text("x").alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t and "." in r.t for r in rows if abs(r.x) != float("inf"))


def test_sums_keep_small_and_large_values(spark):
    for values in ([1e-12, 2e-12], [1e30, 2.0], [0.1, 0.2, 1e-15]):
        total = spark.createDataFrame([(v,) for v in values], "t double").agg(exact_sum("t").alias("s")).first().s
        assert total == pytest.approx(sum(values), rel=1e-12)


def test_sliding_means_and_firings_keep_large_values(spark):
    from sensorium.operators import watermarks, windows
    rows = spark.createDataFrame([(1, "a", 10, 1e30), (2, "a", 11, 2.0), (3, "a", 30, 1e-12), (4, "a", 12, 3e-12)],
                                 "seq long, id string, timestamp long, temperature double")
    assert [r.avg_temp for r in windows.count_window_sliding(rows, 2, 1).orderBy("seq").collect()] == [1e30, 5e29, (2.0 + 1e-12) / 2, 2e-12]
    fired = watermarks.allowed_lateness_firings(watermarks.classify_lateness(rows, 15, 1000, 60_000))
    assert sorted(r.temp_sum for r in fired.collect()) == [1e-12, 1e30, 1e30]


def test_sums_beyond_decimals_stay_doubles(spark):
    rows = spark.createDataFrame([("s", 9e27), ("s", 9e27), ("t", 0.1), ("t", 0.2)], "id string, t double")
    assert {r.id: r.s for r in rows.groupBy("id").agg(exact_sum("t").alias("s")).collect()} == {"s": 1.8e28, "t": 0.3}
