"""A stream of the complete lines of text files that others keep appending to.

A position in the stream is every file's length. What a micro-batch reads are the
bytes added since the last one, cut into ranges for many tasks. A line belongs to
the range that holds its line feed, and its task looks back for the line's start,
so neither ranges nor appends have to end where lines end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sensorium.session import ship_package

READ_BYTES = 1 << 20
# After a very large growth, tasks read longer ranges instead of becoming more than this.
MOST_TASKS = 2000
LOOK_BACK_BYTES = 1 << 16
SCHEMA = "file_name string, range_start bigint, at bigint, value binary"


class Ranges(InputPartition):
    """Byte ranges (file name, start, end) that one task reads."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


def cut_ranges(start: dict[str, int], end: dict[str, int], size: int) -> list[Ranges]:
    """The bytes between two positions, in parts of at most about `size` bytes: large
    growth is cut up, and small growth of many files is read together."""
    parts, part, room = [], [], size
    for name in sorted(end):
        low, high = start.get(name, 0), end[name]
        while low < high:
            stop = min(high, low + size)
            if part and stop - low > room:
                parts.append(Ranges(part))
                part, room = [], size
            part.append((name, low, stop))
            room -= stop - low
            low = stop
    return [*parts, Ranges(part)] if part else parts


def _begun_before(file, start: int) -> bytes:
    """What the line that is open at `start` holds before it."""
    pieces = []
    while start > 0:
        size = min(LOOK_BACK_BYTES, start)
        start -= size
        block = file.read_at(size, start)
        feed = block.rfind(b"\n")
        pieces.append(block[feed + 1:])
        if feed >= 0:
            break
    return b"".join(reversed(pieces))


def complete_lines(file, start: int, end: int) -> Iterator[list[bytes]]:
    """Lines whose line feed lies in [start, end), in order, some at a time."""
    begun, first, at = [], True, start
    while at < end:
        block = file.read_at(min(READ_BYTES, end - at), at)
        if not block:
            raise EOFError(f"file ends at byte {at}, before its known length {end}")
        at += len(block)
        *lines, rest = block.split(b"\n")
        if lines:
            # Only now: a range inside one very long line never looks back.
            lines[0] = b"".join([_begun_before(file, start) if first else b"", *begun, lines[0]])
            begun, first = [], False
            yield lines
        begun.append(rest)


class GrowingTextReader(DataSourceStreamReader):
    def __init__(self, folder: str, range_bytes: int):
        self.folder, self.range_bytes = folder, range_bytes

    def _open(self) -> tuple[fs.FileSystem, str]:
        system, path = fs.FileSystem.from_uri(self.folder)
        return system, path.rstrip("/")

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        system, root = self._open()
        found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {f.path[len(root) + 1:]: f.size for f in found if f.is_file}

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        shrunk = [name for name, size in start.items() if end.get(name, size) < size]
        if shrunk:
            raise ValueError(f"files were cut or replaced after they had been read: {shrunk[:10]}")
        growth = sum(size - start.get(name, 0) for name, size in end.items())
        return cut_ranges(start, end, max(self.range_bytes, growth // MOST_TASKS))

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        system, root = self._open()
        names = ["file_name", "range_start", "at", "value"]
        for name, start, end in partition.ranges:
            at = 0
            with system.open_input_file(f"{root}/{name}") as file:
                for lines in complete_lines(file, start, end):
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * n, pa.string()), pa.array([start] * n, pa.int64()),
                        pa.array(range(at, at + n), pa.int64()), pa.array(lines, pa.binary())], names=names)
                    at += n


class GrowingTextSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingTextReader:
        return GrowingTextReader(self.options["path"], int(self.options["rangebytes"]))


def follow_text_files(spark: SparkSession, folder: str, range_bytes: int = 1 << 20) -> DataFrame:
    """Complete lines of all files in `folder` and its subfolders, as they are written.

    file_name is the path within the folder. `at` counts a line's place from 0 among
    the lines that end in the range of bytes from `range_start`; adding the lines of
    earlier ranges gives its number in the file. One task reads about `range_bytes`. Only line feeds end a line.
    Files may only grow: one that became shorter stops the stream with an error. The
    folder is a path or URI that pyarrow can open. Each position in the checkpoint has
    one number per file, so finished files are best moved away once they have landed;
    their names must not be used again.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingTextSource)
    lines = spark.readStream.format("growing_text").option("rangeBytes", str(range_bytes)).load(folder)
    return lines.withColumn("value", F.col("value").cast("string"))
