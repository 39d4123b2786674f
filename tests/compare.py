"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["readings", "reading_lines", "sensor_messages", "word_lines", "sensor_temp"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def _spark_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    ready = _spark_ready(df)
    return ready.columns, [tuple(norm(v) for v in row) for row in ready.collect()]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000) if v.microsecond == 0 else (
            int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def diff(df: DataFrame, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when equal as bags with the same column names; else a description."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, tables_dir)
    if s_names != d_names:
        return f"columns differ: spark {s_names} duckdb {d_names}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"rows spark={len(s_rows)} duckdb={len(d_rows)}; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")
