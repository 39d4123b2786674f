"""Jobs writing readings to sinks: labelled text, a latest-value hash, search
documents and a keyed database table. Transports to external systems are in
`sensorium.sinks`; the jobs for those write an outbox that the transports take
up, and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.plans.routing import DOUBLE_TEXT_SQL, RECORD_TEXT_SQL
from sensorium.session import work_dir, write_and_read
from sensorium.sinks import documents, upsert
from sensorium.sinks import hash as hash_sink
from sensorium.sinks.text import write_labelled_text
from sensorium.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def labelled_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written as "data> <record text>" lines to a text folder."""
    return write_labelled_text(_readings(spark, tables_dir), work_dir(spark, "labelled_text_sink"), "data")


LABELLED_TEXT_SINK_SQL = "SELECT seq, 'data> ' || " + RECORD_TEXT_SQL + " AS line FROM readings"


def latest_temperature_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last temperature written to hash sensor_tmp, as an outbox of
    (field, value) pairs that `sinks.hash.write_hash` sets in a key-value store."""
    fields = hash_sink.latest_temperature_fields(_readings(spark, tables_dir))
    return write_and_read(fields, spark, f"hash/{hash_sink.HASH_NAME}")


LATEST_TEMPERATURE_HASH_SQL = ("SELECT id AS field, "
                               + DOUBLE_TEXT_SQL.format(x="arg_max(temperature, seq)")
                               + " AS value FROM readings WHERE temperature IS NOT NULL GROUP BY id")


def reading_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per distinct reading written to index sensor, as an outbox that
    `sinks.documents.write_documents` sends to a search cluster."""
    return write_and_read(documents.reading_documents(_readings(spark, tables_dir)), spark, f"index/{documents.INDEX}")


READING_DOCUMENTS_INDEX_SQL = ("SELECT id || ':' || CAST(seq AS VARCHAR) AS doc_id, id, "
                               + DOUBLE_TEXT_SQL.format(x="temperature")
                               + " AS temp, CAST(\"timestamp\" AS VARCHAR) AS ts "
                               "FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)")


def latest_temperature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table sensor_temp after upserting each sensor's latest
    temperature, merged in one step and written as the table's new version."""
    latest = upsert.latest_temperatures(_readings(spark, tables_dir))
    merged = upsert.merge_latest(read_table(spark, tables_dir, "sensor_temp"), latest)
    return write_and_read(merged, spark, "sensor_temp")


LATEST_TEMPERATURE_UPSERT_SQL = """
WITH l AS (SELECT id, arg_max(temperature, seq) AS t FROM readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT coalesce(s.id, l.id) AS id, coalesce(l.t, s.temp) AS temp
FROM sensor_temp s FULL OUTER JOIN l ON s.id = l.id
"""
