"""Readings indexed as search documents with deterministic ids."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.text import double_text

INDEX = "sensor"


def reading_documents(readings: DataFrame) -> DataFrame:
    """One document per distinct reading: doc_id derived from (id, seq) only,
    so a replay overwrites instead of duplicating; id, temp and ts as text."""
    df = readings.dropDuplicates(["seq"])
    return df.select(
        F.concat_ws(":", F.col("id"), F.col("seq").cast("string")).alias("doc_id"),
        "id",
        double_text("temperature").alias("temp"),
        F.col("timestamp").cast("string").alias("ts"))


def bulk_lines(doc_id: str, doc: dict, index: str = INDEX) -> str:
    """The two NDJSON lines of one bulk `index` action."""
    action = json.dumps({"index": {"_index": index, "_id": doc_id}})
    return action + "\n" + json.dumps(doc) + "\n"


def write_documents(docs: DataFrame, send: Callable[[str], None], index: str = INDEX,
                    batch_size: int = 500) -> None:
    """Send documents as bulk index requests, one request per batch of a
    partition. `send(body)` posts an NDJSON body to the cluster's `_bulk`
    endpoint; documents with an existing id are replaced."""

    def write_partition(rows) -> None:
        parts: list[str] = []
        for row in rows:
            parts.append(bulk_lines(row["doc_id"], {"id": row["id"], "temp": row["temp"], "ts": row["ts"]},
                                    index))
            if len(parts) >= batch_size:
                send("".join(parts))
                parts = []
        if parts:
            send("".join(parts))

    docs.foreachPartition(write_partition)


def http_bulk_sender(base_url: str, timeout_s: float = 30.0) -> Callable[[str], None]:
    """A `send` function posting to `<base_url>/_bulk` with the standard library."""

    def send(body: str) -> None:
        import urllib.request
        req = urllib.request.Request(f"{base_url.rstrip('/')}/_bulk", data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"}, method="POST")
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            payload = json.loads(resp.read() or b"{}")
        if payload.get("errors"):
            raise RuntimeError("bulk request reported errors")

    return send
