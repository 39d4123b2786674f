"""Logs that a streaming job looks into in every batch stay cheap to read."""

import os
import tempfile

from sensorium.streaming import runner


def test_folders_read_stay_few(spark, monkeypatch):
    monkeypatch.setattr(runner, "MERGE", 3)
    root = os.path.join(tempfile.mkdtemp(prefix="sensorium-log-test-"), "log")
    assert runner.earlier_log(spark, root, 0, "seq") is None
    for batch in range(30):
        if batch != 13:  # a batch that wrote nothing
            rows = spark.range(batch * 2, batch * 2 + 2, 1, 1).withColumnRenamed("id", "seq")
            rows.write.parquet(runner.attempt_path(root, batch))
        if batch == 10:  # the same batch again, and an attempt without an end
            rows.write.parquet(runner.attempt_path(root, batch))
            rows.write.parquet(os.path.join(root, "batch=10", "attempt=0"))
            os.remove(os.path.join(root, "batch=10", "attempt=0", "_SUCCESS"))
        if batch in (8, 9, 11, 20, 26, 29):
            log = runner.earlier_log(spark, root, batch + 1, "seq")
            want = [n for n in range(batch * 2 + 2) if n // 2 != 13]
            assert sorted(r.seq for r in log.collect()) == want
            folders = {os.path.dirname(f) for f in log.inputFiles()}
            digits, left = 0, batch + 1
            while left:
                left, rest = divmod(left, 3)
                digits += rest
            assert len(folders) <= digits <= 6
    # A batch that is run again sees what it saw the first time.
    assert runner.earlier_log(spark, root, 9, "seq").count() == 18
