"""Upserting each sensor's latest temperature into a keyed table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators.rolling import latest_per_key


def merge_latest(table: DataFrame, latest: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """The keyed table after an upsert: keys in `latest` take its value
    (inserted if new, replaced if present); other rows keep theirs. Both
    sides have one row per key, so the join has no hot key."""
    incoming = latest.select(F.col(key), F.col(value).alias("_new"))
    merged = table.join(incoming, key, "full_outer")
    # Incoming values are never null, so a null `_new` means "no update".
    return merged.select(key, F.coalesce(F.col("_new"), F.col(value)).alias(value))


def latest_temperatures(readings: DataFrame) -> DataFrame:
    """(id, temp): the temperature of each sensor's last-arrived reading."""
    return latest_per_key(readings, "temperature").withColumnRenamed("temperature", "temp")


MERGE_STATEMENT = """MERGE INTO {table} t USING {staging} s ON t.id = s.id
WHEN MATCHED THEN UPDATE SET temp = s.temp
WHEN NOT MATCHED THEN INSERT (id, temp) VALUES (s.id, s.temp)"""


def jdbc_upsert(latest: DataFrame, url: str, table: str, execute: Callable[[str], None],
                properties: dict | None = None) -> None:
    """Write one row per key to a new staging table over JDBC, then merge it
    into `table` with one MERGE statement, so the target never holds two rows
    for a key and a rerun leaves it unchanged. The staging table is created by
    this call and dropped after the merge. `execute(sql)` runs a statement on
    the database (for example through a DB-API connection)."""
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    latest.select("id", "temp").write.jdbc(url, staging, mode="errorifexists", properties=properties or {})
    try:
        execute(MERGE_STATEMENT.format(table=table, staging=staging))
    finally:
        execute(f"DROP TABLE {staging}")
