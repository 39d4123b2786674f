"""Ordered scans per key that stay parallel when one key holds a large share of rows.

Running results (counters, running maxima, previous or next reading) follow the
order of a column such as `seq`. A plain `Window.partitionBy(key).orderBy(seq)`
sends every row of a key to one task, so a key holding a third of the data
would run in a single task. Instead, keys with more than `chunk_rows` rows are
cut into equal-width ranges of the order column ("chunks") of about
`chunk_rows` rows each; other keys form one chunk. Work runs per (key, chunk);
a small table of per-chunk summaries is combined with a prefix over chunks and
joined back. Only that summary table, one row per non-empty (key, chunk), is
ordered per key. Scans without keys cut the whole order column into ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
POS = "_pos"
# Rows per chunk across all keys; a key's share of a chunk is at most this.
DEFAULT_CHUNK_ROWS = 2_000_000


def chunk_bounds(df: DataFrame, col: str, chunk_rows: int, min_chunks: int = 1) -> tuple[int, int]:
    """(lowest value, chunk width) for `col`, read with one small aggregate."""
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats.lo is None:
        return 0, 1 << 62
    chunks = max(1, math.ceil(stats.n / max(1, chunk_rows)), min(min_chunks, stats.n))
    return int(stats.lo), (int(stats.hi) - int(stats.lo)) // chunks + 1


def with_range_chunks(df: DataFrame, col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      min_chunks: int = 1) -> DataFrame:
    """Add `_chunk`, a monotone function of `col` cutting its range into about
    `rows / chunk_rows` equal-width pieces (at least `min_chunks`). Keyed scans
    get their parallelism from the keys; scans without keys ask for enough
    chunks to occupy every core (`spread_chunks`)."""
    lo, width = chunk_bounds(df, col, chunk_rows, min_chunks)
    if width < (1 << 62) // max(1, DEFAULT_CHUNK_ROWS):
        return df.withColumn(CHUNK, F.expr(f"(`{col}` - {lo}) div {width}"))
    # Wide value ranges (such as 64-bit hashes) are offset in decimal arithmetic.
    return df.withColumn(CHUNK, F.expr(f"CAST((CAST(`{col}` AS DECIMAL(20,0)) - {lo}) div {width} AS BIGINT)"))


def with_key_chunks(df: DataFrame, keys: list[str], col: str,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add `_chunk`: 0 for keys with at most `chunk_rows` rows; keys with more
    are cut into equal-width ranges of `col` holding about `chunk_rows` rows.

    Per-key bounds come from an aggregate computed inside the same plan. The
    table of split keys has at most rows / chunk_rows entries, a bound that
    holds by construction, so it is broadcast.
    """
    stats = df.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"),
                                  F.count(F.lit(1)).alias("_n"))
    pieces = F.ceil(F.col("_n") / F.lit(max(1, chunk_rows)))
    split = stats.where(F.col("_n") > F.lit(chunk_rows)).select(
        *keys, "_lo", (F.expr("(_hi - _lo)") / pieces).cast("long").alias("_w0"))
    split = split.select(*keys, "_lo", (F.col("_w0") + F.lit(1)).alias("_w"))
    chunked = df.join(F.broadcast(split), keys, "left")
    chunk = F.when(F.col("_w").isNull(), F.lit(0).cast("long")).otherwise(
        F.expr(f"(`{col}` - _lo) div _w"))
    return chunked.withColumn(CHUNK, chunk).drop("_lo", "_w")


def spread_chunks(df: DataFrame) -> int:
    """A chunk count that keeps every core busy for a scan without keys."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def distinct_in_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row of each group of copies (rows equal in `order` within a key)
    and add `_pos`, the 1-based position of the row within its key and chunk."""
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_rk", F.rank().over(w))
              .withColumn(POS, F.dense_rank().over(w))
              .where(F.col("_rn") == F.col("_rk"))
              .drop("_rn", "_rk"))


def in_chunk(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def running(keys: list[str], order: list[str]) -> Window:
    """Rows from the start of the chunk up to the current row."""
    return in_chunk(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def over_chunks(keys: list[str]) -> Window:
    """Chunk summaries of one key, in chunk order."""
    return Window.partitionBy(*keys).orderBy(CHUNK)


def before_chunk(keys: list[str]) -> Window:
    """All earlier chunks of the same key."""
    return over_chunks(keys).rowsBetween(Window.unboundedPreceding, -1)


def join_summary(df: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join per-chunk results back to the rows. The summary has one row per
    non-empty (key, chunk); it is broadcast only when keyless (its row count is
    then the chunk count, which is bounded by construction)."""
    on = [*keys, CHUNK]
    if not keys:
        summary = F.broadcast(summary)
    return df.join(summary, on, how)


def prefix_counts(raw: DataFrame, keys: list[str], distinct: str | None = "seq") -> DataFrame:
    """Per (key, chunk): `_off`, the number of rows in earlier chunks of the key,
    counted from the chunked rows before de-duplication (distinct values of
    `distinct`, or all rows when None) with hash aggregates."""
    n = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    counts = raw.groupBy(*keys, CHUNK).agg(n.alias("_n"))
    return counts.select(*keys, CHUNK,
                         F.coalesce(F.sum("_n").over(before_chunk(keys)), F.lit(0)).cast("long")
                         .alias("_off"))


def ordinal(df: DataFrame, raw: DataFrame, keys: list[str], distinct: str | None = "seq") -> DataFrame:
    """Add `_k`, the 1-based position of each row within its key over all
    chunks. `df` comes from `distinct_in_order` over the chunked rows `raw`."""
    return (join_summary(df, prefix_counts(raw, keys, distinct), keys)
            .withColumn("_k", F.col("_off") + F.col(POS)).drop("_off"))


def exact_decimal(col: Column | str) -> Column:
    """A double as decimal(38, 10), so sums do not depend on addition order; null
    for values that a decimal of this kind cannot hold exactly."""
    c = F.col(col) if isinstance(col, str) else col
    decimal = c.try_cast("decimal(38,10)")
    return F.when(decimal.cast("double") == c, decimal)


def exact_sum(col: Column | str, over: Window | None = None) -> Column:
    """Sum of doubles that is the same for every partitioning: the values are
    added as decimals and rounded once. Falls back to a double sum when some
    value has no exact decimal or the sum has none. With `over`, the sum over a window frame."""
    c = F.col(col) if isinstance(col, str) else col
    parts = [F.count_if(c.isNotNull() & exact_decimal(c).isNull()), F.sum(c), F.try_sum(exact_decimal(c))]
    misfits, plain, exact = [p.over(over) if over else p for p in parts]
    return F.when((misfits > 0) | exact.isNull(), plain).otherwise(exact.cast("double"))


def exact_avg(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)
