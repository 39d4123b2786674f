"""The latest temperature per sensor kept in a key-value hash (HSET semantics)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.text import double_text
from sensorium.operators.rolling import latest_per_key

HASH_NAME = "sensor_tmp"


def latest_temperature_fields(readings: DataFrame) -> DataFrame:
    """One (field, value) pair per sensor: the id, and the temperature of its
    last-arrived reading as text. Null temperatures are skipped; NaN is kept."""
    latest = latest_per_key(readings, "temperature")
    return latest.select(F.col("id").alias("field"), double_text("temperature").alias("value"))


def write_hash(fields: DataFrame, client_factory: Callable[[], object], name: str = HASH_NAME,
               batch_size: int = 1000) -> None:
    """Write (field, value) rows into hash `name`, one client per partition and
    one pipelined `hset` call per batch of fields. Setting a field to the same
    value again leaves the hash unchanged, so reruns and replays are safe.

    `client_factory()` returns an object with `hset(name, mapping=...)` and an
    optional `close()`, such as `redis.Redis(...)`.
    """

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for row in rows:
                batch[row["field"]] = row["value"]
                if len(batch) >= batch_size:
                    client.hset(name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.foreachPartition(write_partition)


def redis_client_factory(url: str) -> Callable[[], object]:
    """A factory of Redis clients for `write_hash`; needs the `redis` package."""

    def make():
        import redis
        return redis.Redis.from_url(url)

    return make
