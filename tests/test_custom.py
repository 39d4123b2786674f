"""User-function helpers and shard numbering."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorium.operators.custom import Aggregate, DecayingMean, aggregate_by_key, window_process
from sensorium.operators.rolling import number_by_shard
from sensorium.sources.topic import as_topic_layout
from tests.data import SAMPLE, readings


class Longest(Aggregate):
    """The longest and the first of some texts, for the test."""

    state = output = "longest string, first string, tasks long"

    def start(self):
        return "", "~", 0

    def add(self, state, rows):
        return self.merge(state, (max(rows["text"], key=len), rows["text"].min(), int(state[2] == 0)))

    def merge(self, left, right):
        return max(left[0], right[0], key=len), min(left[1], right[1]), left[2] + right[2]

    def result(self, state):
        return state


def test_user_aggregate_is_merged_from_every_task(spark):
    rows = [("hot" if i % 10 else None, "x" * i) for i in range(1, 200)] + [("one", "y")]
    df = spark.createDataFrame(rows, "key string, text string").repartition(7)
    got = {r.key: (len(r.longest), r.first, r.tasks) for r in aggregate_by_key(df, "key", Longest()).collect()}
    assert got == {"hot": (199, "x", 7), None: (190, "x" * 10, got[None][2]), "one": (1, "y", 1)}
    assert aggregate_by_key(df.limit(0), "key", Longest()).count() == 0


def test_decaying_mean_does_not_depend_on_parts():
    rows = pd.DataFrame({"timestamp": [0, 3600, 3600, 7200], "temperature": [8.0, 4.0, 6.0, 1.0]})
    mean = DecayingMean(3600)
    whole = mean.result(mean.add(mean.start(), rows))
    assert whole[:2] == (4, 7200) and whole[2] == pytest.approx((8 / 4 + 4 / 2 + 6 / 2 + 1) / (1 / 4 + 1 + 1))
    for cut in range(1, 4):
        parts = [mean.add(mean.start(), part) for part in (rows[cut:], rows[:cut])]
        assert mean.result(mean.merge(*parts)) == pytest.approx(whole)
    assert mean.result(mean.add(mean.start(), rows[:1])) == (1, 0, 8.0)


def test_window_process_sees_whole_windows(spark):
    df = readings(spark, [(1, "s", 0, 1.0), (2, "s", 14, 2.0), (3, "s", 15, 4.0), (4, "t", 3, 8.0)])

    def summarise(key, start, end, rows):
        return pd.DataFrame({"id": [key[0]], "start": [start], "end": [end], "n": [len(rows)],
                             "first_seq": [int(rows["seq"].iloc[0])]})

    got = window_process(df, ["id"], "timestamp", 15, summarise,
                         "id string, start long, end long, n long, first_seq long")
    assert sorted(tuple(r) for r in got.collect()) == [("s", 0, 15, 2, 1), ("s", 15, 30, 1, 3), ("t", 0, 15, 1, 4)]


def test_number_by_shard(spark):
    df = readings(spark, SAMPLE + [SAMPLE[0]]).withColumn("shard", F.col("seq") % 2)
    got = {(r.shard, r.seq): r["count"] for r in number_by_shard(df, "shard", chunk_rows=2).collect()}
    assert got == {(1, 1): 1, (1, 3): 2, (1, 5): 3, (0, 2): 1, (0, 4): 2, (0, 6): 3}


def test_topic_layout(spark):
    records = spark.createDataFrame([("sensor", 0, 5, None, b"s,1,2.0", None, 0)],
                                    "topic string, partition int, offset long, key binary, value binary, "
                                    "timestamp timestamp, timestampType int")
    assert as_topic_layout(records).columns == ["topic", "partition", "offset", "key", "value", "timestamp",
                                                "timestamp_type"]
