"""Running streaming queries to the end of the available input, and outputs
that stay correct when a micro-batch is replayed after a failure."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch"
ATTEMPT = "attempt"
VERSION = "v"
# How many folders of a batch log are merged into one.
MERGE = 16


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new stateful query: `sensorium.statePartitions` when set,
    else the session's shuffle partitions. A checkpoint keeps the count chosen at
    its first run, so it should suit the cluster that the query grows into."""
    return int(spark.conf.get("sensorium.statePartitions", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def run_stream(writer: DataStreamWriter, checkpoint: str, result: Callable[[], DataFrame | None],
               trigger: dict | None = None) -> DataFrame | StreamingQuery | None:
    """Run a streaming job with its progress and state in `checkpoint`, so a later
    run resumes where this one ended.

    Without a trigger, everything available now is processed, however long that
    takes, and the job's result is returned. With one, such as
    `{"processingTime": "10 seconds"}`, the job keeps running, and its query is
    returned for the caller to watch and stop.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    # The query keeps its own copy of the settings it starts with.
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(key, previous)
    if trigger:
        return query
    query.awaitTermination()
    return result()


def attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch `batch_id`. A batch
    replayed after a failure writes a second attempt instead of deleting the
    first; readers keep one complete attempt per batch."""
    return f"{root}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}"


def _finished(spark: SparkSession, folders: str) -> list[str]:
    """Attempts in `folders`, a path or pattern, whose job has committed and left a
    _SUCCESS file; what a lost driver left half-written is never read."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folders}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def finished_attempts(spark: SparkSession, root: str) -> list[str]:
    """Folders of one finished attempt per batch or version, in order."""
    chosen: dict[int, str] = {}
    for path in _finished(spark, f"{root}/*"):
        chosen.setdefault(int(path.split("/")[-2].split("=")[1]), path)
    return [chosen[n] for n in sorted(chosen)]


def read_attempts(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    return spark.read.option("basePath", root).parquet(*paths).drop(ATTEMPT)


def batch_log_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing each micro-batch to a new attempt
    folder under `<path>/batch=<id>`; see `attempt_path`."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df) if prepare else df
        out.write.parquet(attempt_path(path, batch_id))

    return write


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read a batch log of keyed updates as a table: the newest value per key."""
    log = read_attempts(spark, path, finished_attempts(spark, path))
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of a batch log (append-only outputs), one attempt per batch; None
    while no batch has finished."""
    paths = finished_attempts(spark, path)
    return read_attempts(spark, path, paths).drop(BATCH) if paths else None


def _merged(spark: SparkSession, root: str, level: int, index: int, order: str) -> str | None:
    """The folder with the rows of MERGE ** level finished batches, the `index`-th of
    that many. It is written when first asked for, in the order of a column, so that
    readers can skip most of it."""
    if level == 0:
        return next(iter(_finished(spark, f"{root}/{BATCH}={index}")), None)
    folder = f"{root}_merged/level={level}/from={index * MERGE ** level}"
    found = _finished(spark, folder)
    if found:
        return found[0]
    parts = [_merged(spark, root, level - 1, index * MERGE + i, order) for i in range(MERGE)]
    parts = [part for part in parts if part]
    if not parts:
        return None
    path = f"{folder}/{ATTEMPT}={uuid.uuid4().hex}"
    spark.read.parquet(*parts).repartitionByRange(order).sortWithinPartitions(order).write.parquet(path)
    return path


def earlier_log(spark: SparkSession, root: str, batch_id: int, order: str) -> DataFrame | None:
    """All rows that batches before `batch_id` wrote to a batch log; None without any.

    For jobs that look into their log in every batch. Every MERGE batches are merged
    into one folder under `<root>_merged`, every MERGE of those into a larger one, and
    so on, so the folders listed and read stay few however long the job has run: under
    MERGE for each level. A row is written once more per level. Folders that went into
    a larger one stay; nothing reads them here any more.
    """
    paths, level, left = [], 0, batch_id
    while left:
        left, rest = divmod(left, MERGE)
        paths += [_merged(spark, root, level, left * MERGE + i, order) for i in range(rest)]
        level += 1
    paths = [path for path in paths if path]
    return spark.read.parquet(*paths) if paths else None


def unseen(rows: DataFrame, log: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows whose keys are not in the log yet, each once. Only the part of the log
    between the smallest and the largest new value of the last key is read."""
    rows = rows.dropDuplicates(keys)
    if log is None:
        return rows
    low, high = rows.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    return rows if low is None else rows.join(log.where(F.col(keys[-1]).between(low, high)).select(*keys), keys, "left_anti")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write version `version` of a table kept as `<root>/v=<n>` folders."""
    df.write.parquet(f"{root}/{VERSION}={version}/{ATTEMPT}={uuid.uuid4().hex}")


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """One version of a versioned table (the newest when `version` is None); None
    if it was never written."""
    if version is None:
        chosen = finished_attempts(spark, root)[-1:]
    else:
        chosen = _finished(spark, f"{root}/{VERSION}={version}")[:1]
    return read_attempts(spark, root, chosen).drop(VERSION) if chosen else None
