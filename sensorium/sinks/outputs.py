"""Jobs with several outputs, each with its own columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_outputs(source: DataFrame, outputs: Callable[[DataFrame], dict[str, DataFrame]], out_dir: str) -> DataFrame:
    """Write each of the outputs made from `source` to `<out_dir>/<name>` and return
    (output, rows), counted while writing. The source is read once and kept on the
    executors, on disk where memory is short."""
    counts, kept = [], source.persist()
    try:
        for name, df in outputs(kept).items():
            seen = Observation(f"rows of {name}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_dir}/{name}")
            counts.append((name, seen.get["rows"]))
    finally:
        kept.unpersist()
    return source.sparkSession.createDataFrame(counts, "output string, rows long")
