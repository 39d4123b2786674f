"""Jobs routing readings by temperature, projecting and formatting them, and
redistributing them over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import partitioning as P
from sensorium.operators import routing as R
from sensorium.operators import rows
from sensorium.operators.lifecycle import tag_partition_index
from sensorium.session import work_dir
from sensorium.sinks.outputs import write_outputs
from sensorium.sources.tables import read_table

VALID = "temperature IS NOT NULL AND NOT isnan(temperature)"
TAGGED = f"""(SELECT seq, id, "timestamp", temperature,
             CASE WHEN temperature > 30.0 THEN ['high'] ELSE ['low'] END AS tags
             FROM readings WHERE {VALID})"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def route_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each reading high (above 30 degrees) or low."""
    return R.route_tags(_readings(spark, tables_dir), 30.0)


ROUTE_HIGH_LOW_SQL = f"SELECT * FROM {TAGGED}"


def select_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings tagged high."""
    return R.select_tags(R.route_tags(_readings(spark, tables_dir), 30.0), ["high"])


SELECT_BY_TAG_SQL = f"""SELECT seq, id, "timestamp", temperature FROM {TAGGED} WHERE list_contains(tags, 'high')"""


def side_output_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above 30 degrees routed to the main output, the rest to "low";
    both outputs are written, partitioned by route, in one pass."""
    out = work_dir(spark, "side_output_low")
    R.side_output(_readings(spark, tables_dir), 30.0).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "id", "timestamp", "temperature", "route")


SIDE_OUTPUT_LOW_SQL = f"""
SELECT seq, id, "timestamp", temperature, CASE WHEN temperature > 30.0 THEN 'main' ELSE 'low' END AS route
FROM readings WHERE {VALID}
"""


def connect_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and low readings merged with a warning or normal status."""
    return R.connect_status(R.route_tags(_readings(spark, tables_dir), 30.0))


CONNECT_STATUS_SQL = f"""
SELECT seq, id, temperature, CASE WHEN temperature > 30.0 THEN 'warning message!' ELSE 'normal' END AS status
FROM readings WHERE {VALID}
"""


def union_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the high, low and all-readings streams."""
    return R.union_streams(R.route_tags(_readings(spark, tables_dir), 30.0))


UNION_READINGS_SQL = f"""
SELECT seq, id, "timestamp", temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS source
FROM readings WHERE {VALID}
UNION ALL
SELECT seq, id, "timestamp", temperature, 'all' FROM readings WHERE {VALID}
"""


def split_select(readings: DataFrame, out_dir: str, threshold: float = 30.0) -> DataFrame:
    """The whole split-and-select job: the high, low and all streams, the status
    stream and the union, each written with its own columns. Returns the row count
    of each output."""
    return write_outputs(R.route_tags(readings, threshold), lambda tagged: {
        "high": R.select_tags(tagged, [R.HIGH]),
        "low": R.select_tags(tagged, [R.LOW]),
        "all": R.select_tags(tagged, [R.HIGH, R.LOW]),
        "status": R.connect_status(tagged),
        "union": R.union_streams(tagged),
    }, out_dir)


def split_select_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route readings and write the high, low, all, status and union outputs."""
    return split_select(_readings(spark, tables_dir), work_dir(spark, "split_select_job"))


SPLIT_SELECT_JOB_SQL = f"""
WITH t AS (SELECT temperature > 30.0 AS hi FROM readings WHERE {VALID})
SELECT 'high' AS output, count(*) FILTER (WHERE hi) AS rows FROM t
UNION ALL SELECT 'low', count(*) FILTER (WHERE NOT hi) FROM t
UNION ALL SELECT 'all', count(*) FROM t
UNION ALL SELECT 'status', count(*) FROM t
UNION ALL SELECT 'union', 2 * count(*) FROM t
"""


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reduced to seq, id and temperature."""
    return rows.project_readings(_readings(spark, tables_dir))


PROJECT_READINGS_SQL = "SELECT seq, id, temperature FROM readings"


def format_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as its one-line record text."""
    return rows.format_readings(_readings(spark, tables_dir))


# DuckDB renders doubles in shortest form but spells NaN as nan; the record
# text uses NaN and keeps a ".0" on whole numbers.
DOUBLE_TEXT_SQL = """CASE WHEN isnan({x}) THEN 'NaN'
     WHEN CAST({x} AS VARCHAR) SIMILAR TO '-?[0-9]+' THEN CAST({x} AS VARCHAR) || '.0'
     ELSE CAST({x} AS VARCHAR) END"""
RECORD_TEXT_SQL = ("'SensorReading{id=''' || coalesce(id, 'null') || ''', timestamp=' || "
                   "coalesce(CAST(\"timestamp\" AS VARCHAR), 'null') || ', temperature=' || "
                   "coalesce(" + DOUBLE_TEXT_SQL.format(x="temperature") + ", 'null') || '}'")

FORMAT_READINGS_SQL = "SELECT seq, " + RECORD_TEXT_SQL + " AS text FROM readings"


def repartition_round_robin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings spread evenly over partitions, with each row's partition."""
    return P.partition_round_robin(_readings(spark, tables_dir),
                                   spark.sparkContext.defaultParallelism)


def subtask_index_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the index of the partition task that handled it."""
    return tag_partition_index(_readings(spark, tables_dir).select("seq", "id"))
