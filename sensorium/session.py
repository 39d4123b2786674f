"""Session set-up and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on or benefits from. They are applied by
# `build_session`; jobs that receive an existing session set only what they need.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to a shared file system. In local mode, when
    it is unset, a fresh local folder is used so that tests and examples run.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="sensorium-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sensorium/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs with Python steps (grouped pandas folds, partition lifecycles) refer
    to functions of this package; when it is not installed on the executors
    it is zipped on the driver and distributed with `addPyFile`. Deployments
    that install the package on every node set `sensorium.shipPackage=false`.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("sensorium.shipPackage", "true") == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="sensorium-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "sensorium"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="sensorium")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def write_and_read(df, spark: SparkSession, name: str, fmt: str = "parquet"):
    """Write a job's output to a new folder under the checkpoint root and
    return it as read back, so callers see exactly what was written."""
    out = work_dir(spark, name)
    df.write.format(fmt).save(out)
    return spark.read.format(fmt).load(out)
