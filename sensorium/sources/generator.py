"""Synthetic random-walk readings, generated in parallel and reproducibly.

Every sensor starts at `60 + 20 * z0` and adds a standard normal step `z_i`
per tick. Each draw is a function of (seed, sensor id, tick) alone: two
64-bit hashes give two uniforms and the Box-Muller transform gives a normal.
Results therefore do not depend on partitioning. Ticks are produced in
blocks, so a sensor with many ticks is spread over many tasks; running sums
are taken per block and offset by the sums of earlier blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_START_MS = 1709251200000
TICKS_PER_BLOCK = 100_000
TWO_POW_53 = float(1 << 53)


def _uniform(seed: int, salt: int, *cols: Column) -> Column:
    """A uniform in (0, 1) from 53 bits of a hash of the seed, salt and columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)


def normal_draw(seed: int, id_col: Column, tick: Column) -> Column:
    """A standard normal draw determined by (seed, id, tick)."""
    u1, u2 = _uniform(seed, 1, id_col, tick), _uniform(seed, 2, id_col, tick)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_readings(sensors: DataFrame, ticks: int, seed: int = 0,
                      start_ms: int = DEFAULT_START_MS,
                      ticks_per_block: int = TICKS_PER_BLOCK) -> DataFrame:
    """One row per sensor id of `sensors` and tick 1..ticks: id, tick,
    timestamp (ms, one second apart) and temperature."""
    blocks = max(1, math.ceil(ticks / ticks_per_block))
    per_block = sensors.select(F.col("id"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_b"))
    per_block = per_block.repartition(max(1, sensors.sparkSession.sparkContext.defaultParallelism),
                                      "id", "_b")
    lo = F.col("_b") * F.lit(ticks_per_block) + F.lit(1)
    hi = F.least(lo + F.lit(ticks_per_block - 1), F.lit(ticks))
    rows = per_block.select("id", "_b", F.explode(F.sequence(lo, hi)).alias("tick"))
    rows = rows.withColumn("tick", F.col("tick").cast("long"))
    rows = rows.withColumn("_z", normal_draw(seed, F.col("id"), F.col("tick")))
    w = Window.partitionBy("id", "_b").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run", F.sum("_z").over(w))
    # The block total is the last running sum, so it is added in tick order.
    sums = rows.groupBy("id", "_b").agg(F.max_by("_run", "tick").alias("_bs"))
    sums = sums.select("id", "_b", F.coalesce(F.sum("_bs").over(
        Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        .alias("_before"))
    start = F.lit(60.0) + F.lit(20.0) * normal_draw(seed, F.col("id"), F.lit(0).cast("long"))
    out = rows.join(sums, ["id", "_b"])
    return out.select("id", "tick",
                      (F.lit(start_ms) + (F.col("tick") - F.lit(1)) * F.lit(1000)).alias("timestamp"),
                      (start + F.col("_before") + F.col("_run")).alias("temperature"))
