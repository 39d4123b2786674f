"""Word-count jobs over free text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import words
from sensorium.plans.lines import TRAILING_SPLIT_SQL
from sensorium.session import write_and_read
from sensorium.sources.tables import read_table

TOKENS_SQL = """
WITH f AS (SELECT line_id, """ + TRAILING_SPLIT_SQL.format(v="value", s=" ") + """ AS ws FROM word_lines),
tokens AS (SELECT line_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word FROM f)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each line with their positions."""
    return words.tokenize(_lines(spark, tables_dir))


TOKENIZE_LINES_SQL = TOKENS_SQL + "SELECT line_id, position, word FROM tokens"


def word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines, written as the job's output."""
    return write_and_read(words.word_count(_lines(spark, tables_dir)), spark, "word_count_batch")


WORD_COUNT_BATCH_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM tokens GROUP BY word"


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each word at every occurrence, in arrival order."""
    return words.running_word_count(_lines(spark, tables_dir))


WORD_COUNT_RUNNING_SQL = TOKENS_SQL + """
SELECT line_id, position, word, row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM tokens
"""
