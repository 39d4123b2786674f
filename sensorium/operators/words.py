"""Word counts over text lines split at single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.text import java_split
from sensorium.operators import ordered as O


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: line_id, 0-based position, word. Words are
    split at every single space, trailing empty pieces dropped, kept exactly."""
    return lines.select("line_id", F.posexplode(java_split("value", " ")).alias("position", "word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct word. Counts are combined per partition before
    the shuffle, so a very frequent word costs one row per partition."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, chunk_rows: int = O.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per word occurrence, the word's running count in arrival order
    (line_id, then position). Occurrences are numbered per (word, line range)
    and offset by the word's counts in earlier ranges."""
    raw = O.with_key_chunks(tokenize(lines), ["word"], "line_id", chunk_rows)
    order = ["line_id", "position"]
    words = raw.withColumn(O.POS, F.row_number().over(O.in_chunk(["word"], order)))
    numbered = O.ordinal(words, raw, ["word"], distinct=None)
    return numbered.select("line_id", "position", "word", F.col("_k").alias("count"))
