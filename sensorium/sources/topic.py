"""Reading a message topic. Records have the usual consumer layout: topic,
partition, offset, key, value (binary), timestamp, timestampType."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "sensor",
               starting_offsets: str = "latest", group_id: str | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of records from a Kafka topic. Needs the `spark-sql-kafka`
    package on the classpath. Offsets are tracked in the query's checkpoint;
    `starting_offsets` applies only to a query's first run."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_topic_layout(reader.load())


def as_topic_layout(records: DataFrame) -> DataFrame:
    """Normalise a record frame to the column names used by this library
    (`timestampType` becomes `timestamp_type`)."""
    if "timestampType" in records.columns:
        records = records.withColumnRenamed("timestampType", "timestamp_type")
    return records.select("topic", "partition", "offset", "key", "value", "timestamp",
                          F.col("timestamp_type").cast("int").alias("timestamp_type"))
