"""Reading the project's tables, as batches or as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of files. The path may be a single file
    or a folder of files landing over time."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_files(spark, path, schema, max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A file stream over `path`. A path naming one file is turned into a glob,
    since a file stream watches folders."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not any(ch in path for ch in "*?[") and path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)
