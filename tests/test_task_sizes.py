"""What one task has to hold stays the same when the input grows."""

import inspect
import random

import pytest
from pyspark.sql import functions as F

from sensorium.operators import alerts, partitioning, quality, series, windows
from sensorium.sources import growing
from tests.data import one_key, readings


@pytest.fixture
def small_tasks(monkeypatch):
    """Tasks of about 50 rows; the returned list gets the largest task of each deal."""
    largest = []
    deal = partitioning.in_small_parts

    def watched(df, keys, rows):
        dealt = deal(df, keys, rows, task_rows=50)
        largest.append(max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()))
        return dealt

    for module in (windows, series, quality):
        monkeypatch.setattr(module, "in_small_parts", watched)
    return largest


def _many(spark, n=3000):
    # Each reading comes twice.
    rows = [(i, f"s{i % 7}", i * 20, float(i % 90)) for i in range(n)]
    return readings(spark, rows + rows)


def test_tumbling_windows_deal_readings_in_small_parts(spark, small_tasks):
    found = windows.window_mean(_many(spark), 15)
    assert len(small_tasks) == 1 and small_tasks[0] < 150
    assert found.agg(F.count("*"), F.sum("n")).first() == (3000, 3000)


def test_hourly_statistics_deal_readings_in_small_parts(spark, small_tasks):
    found = windows.window_stats(_many(spark), 60)
    assert len(small_tasks) == 1 and small_tasks[0] < 150
    assert found.agg(F.sum("n")).first()[0] == 3000


def test_quality_report_deals_readings_in_small_parts(spark, small_tasks):
    found = quality.reading_quality(_many(spark))
    assert len(small_tasks) == 2 and max(small_tasks) < 150
    assert found.agg(F.sum("rows"), F.sum("readings"), F.sum("copies"), F.sum("replays")).first() == (6000, 3000, 3000, 0)


def test_context_of_moments_deals_readings_in_small_parts(spark, small_tasks):
    moments = spark.range(3000).selectExpr("concat('s', id % 7) AS id", "timestamp_seconds(id * 20) AS alert_time")
    found = series.around_moments(moments, _many(spark), around_s=0, block_s=60)
    assert len(small_tasks) == 2 and max(small_tasks) < 200
    assert found.agg(F.count("*"), F.sum("count")).first() == (3000, 3000)


@pytest.mark.parametrize("size, slide", [(15, 1), (12, 4), (5, 5)])
def test_sliding_windows_across_blocks(spark, monkeypatch, size, slide):
    monkeypatch.setattr(windows, "BLOCK_STEPS", 4)
    dice = random.Random(size)
    times = [dice.randrange(-60, 200) for _ in range(80)]
    found = {r.window_start: r["count"] for r in windows.sliding_count(one_key(spark, [(t, 1) for t in times]), size, slide)
             .withColumn("window_start", F.unix_seconds("window_start")).collect()}
    starts = range(-60 // slide * slide - size, 200, slide)
    expected = {s: sum(s <= t < s + size for t in times) for s in range(starts[0] // slide * slide, 200, slide)}
    assert found == {s: n for s, n in expected.items() if n}


def test_sliding_windows_are_not_grouped(spark):
    """Windows outnumber readings by size over slide, so no aggregate may hold them."""
    steps = spark.createDataFrame([("s", 10, 2), ("s", 12, 1)], "id string, _step long, _n long")
    plan = windows.windows_of_steps(steps, 15, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_rises_are_folded_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(alerts.O, "with_key_chunks", lambda df, keys, col, rows, cut=alerts.O.with_key_chunks: sizes.append(rows) or cut(df, keys, col, rows))
    sizes = []
    assert alerts.sustained_rise_alert(one_key(spark, [(0, 1), (5, 2), (20, 3)])).count() == 2
    assert sizes and max(sizes) <= 100_000


def test_large_growth_is_read_by_many_tasks():
    usual = inspect.signature(growing.follow_text_files).parameters["range_bytes"].default
    reader = growing.GrowingTextSource({"path": "file:///none", "rangebytes": str(usual)}).streamReader(None)
    assert len(reader.partitions({}, {"f": 50 << 20})) == 50
    assert len(reader.partitions({"f": 1 << 20}, {"f": 1 << 40})) <= growing.MOST_TASKS + 1
