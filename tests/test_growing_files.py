"""Files that grow while they are followed: every complete line lands once, with
its number, however appends, byte ranges and restarts cut the text."""

import io
import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from sensorium.sources.growing import complete_lines, cut_ranges, follow_text_files
from sensorium.streaming import jobs

# Made up for the test: valid readings, junk, empty lines, a carriage return inside
# and at the end of a line, two-byte characters and one line longer than the ranges.
TEXT = ("sensor_1,10,20.5\n\nsensor_ü,11,21\r\nid,timestamp,temperature\nsensor_1,10,20.5\n"
        "a\rb,5,-1e1\n" + "x" * 300 + ",7,1.5\nsensor_2,N/A,3\nstill open,1,").encode()


class _File(io.BytesIO):
    def read_at(self, size, at):
        self.seek(at)
        return self.read(size)


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_ranges_of_any_size_give_each_line_once(monkeypatch, size):
    monkeypatch.setattr("sensorium.sources.growing.READ_BYTES", 5)
    monkeypatch.setattr("sensorium.sources.growing.LOOK_BACK_BYTES", 3)
    cuts = sorted(random.Random(size).sample(range(len(TEXT)), 5))
    lines = []
    for low, high in zip([0, *cuts], [*cuts, len(TEXT)]):
        for part in cut_ranges({"f": low}, {"f": high}, size):
            for _, start, end in part.ranges:
                lines += [line for some in complete_lines(_File(TEXT), start, end) for line in some]
    assert lines == TEXT.split(b"\n")[:-1]


def test_small_growth_of_many_files_is_read_together():
    parts = cut_ranges({"a": 5}, {"a": 25, "b": 3, "c": 4, "d": 0}, 10)
    assert [p.ranges for p in parts] == [[("a", 5, 15)], [("a", 15, 25)], [("b", 0, 3), ("c", 0, 4)]]


def test_growing_files_land_each_line_once(spark):
    scratch = tempfile.mkdtemp(prefix="sensorium-growing-test-")
    folder, out, ck = (os.path.join(scratch, n) for n in ("files", "out", "ck"))
    texts = {"day 1/a+b.txt": TEXT, "c.txt": TEXT[::-1] + b"\n", "empty.txt": b""}
    appended = dict.fromkeys(texts, 0)
    # Cut inside the two-byte character, then inside the long line; one file comes later.
    for step, cut in enumerate([TEXT.index("ü".encode()) + 1, 250, len(TEXT) + 1]):
        for name, text in texts.items():
            if step or name != "c.txt":
                path = os.path.join(folder, name)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(path, "ab") as f:
                    f.write(text[appended[name]:cut])
                appended[name] = cut
        landed = jobs.land_growing_files_stream(follow_text_files(spark, folder, range_bytes=40), out, ck)
    rows = sorted((r.file_name, r.line_no, r.id, r.timestamp, r.temperature) for r in landed.collect())
    assert rows == [("day 1/a+b.txt", 1, "sensor_1", 10, 20.5), ("day 1/a+b.txt", 3, "sensor_ü", 11, 21.0),
                    ("day 1/a+b.txt", 5, "sensor_1", 10, 20.5), ("day 1/a+b.txt", 6, "a\rb", 5, -10.0),
                    ("day 1/a+b.txt", 7, "x" * 300, 7, 1.5)]
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() + len(rows) == sum(text.count(b"\n") for text in texts.values())
    assert {(r.line_no, r.value) for r in rejected.where("file_name = 'day 1/a+b.txt'").collect()} == {
        (2, ""), (4, "id,timestamp,temperature"), (8, "sensor_2,N/A,3")}
    again = jobs.land_growing_files_stream(follow_text_files(spark, folder), out, ck)
    assert again.count() == len(rows)

    with open(os.path.join(folder, "c.txt"), "wb") as f:
        f.write(b"short\n")
    with pytest.raises(StreamingQueryException, match="cut or replaced"):
        jobs.land_growing_files_stream(follow_text_files(spark, folder), out, ck)
