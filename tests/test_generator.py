"""Generated readings are reproducible, complete and a unit-step random walk."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorium.sources.generator import generate_readings
from sensorium.sources.ranges import sequence_range


def test_generator_is_layout_independent(spark):
    sensors = spark.createDataFrame([(f"sensor_{i}",) for i in range(20)], "id string")
    a = generate_readings(sensors, 500, seed=7, ticks_per_block=37)
    b = generate_readings(sensors.repartition(7), 500, seed=7, ticks_per_block=37)
    c = generate_readings(sensors, 500, seed=7, ticks_per_block=100_000)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == 20 * 500
    assert rows_a == sorted(tuple(r) for r in b.collect())
    rows_c = sorted(tuple(r) for r in c.collect())
    assert [r[:3] for r in rows_a] == [r[:3] for r in rows_c]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(rows_a, rows_c))
    steps = a.select((F.col("temperature") - F.lag("temperature").over(
        Window.partitionBy("id").orderBy("tick"))).alias("d")).where("d IS NOT NULL")
    stats = steps.agg(F.avg("d").alias("m"), F.stddev("d").alias("s")).first()
    assert abs(stats.m) < 0.05 and abs(stats.s - 1) < 0.05
    assert a.agg(F.min("timestamp"), F.max("timestamp")).first() == (1709251200000, 1709251200000 + 499_000)


def test_ranges(spark):
    values = [r.value for r in sequence_range(spark, 1, 100).collect()]
    assert values == list(range(1, 101))
