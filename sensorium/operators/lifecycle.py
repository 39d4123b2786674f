"""Per-partition set-up and tear-down around row processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sensorium.session import ship_package


class PartitionResource:
    """A resource opened once per partition before its first row and closed
    once after its last, even when the partition is empty. Subclass it to hold
    a connection or a client."""

    def open(self, partition_id: int) -> None:
        self.partition_id = partition_id

    def close(self) -> None:
        pass


def map_partitions_with(df: DataFrame, schema: T.StructType | str,
                        process: Callable, resource: Callable[[], PartitionResource] = PartitionResource
                        ) -> DataFrame:
    """Run `process(resource, batch)` over Arrow batches of each partition,
    with `resource()` opened before and closed after, in a `try/finally`."""

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext
        res = resource()
        res.open(TaskContext.get().partitionId())
        try:
            for batch in batches:
                yield process(res, batch)
        finally:
            res.close()

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def tag_partition_index(df: DataFrame, resource: Callable[[], PartitionResource] = PartitionResource
                        ) -> DataFrame:
    """Each row with `subtask`, the index of the partition whose task handled it."""
    schema = T.StructType([*df.schema.fields, T.StructField("subtask", T.IntegerType())])

    def process(res: PartitionResource, batch):
        return batch.assign(subtask=res.partition_id).astype({"subtask": "int32"})

    return map_partitions_with(df, schema, process, resource)
