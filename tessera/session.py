"""Session construction and the shared storage root used by jobs that store tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "tessera.store.root"

# Settings for large clusters: many shuffle partitions that adaptive execution coalesces to
# about 256 MB each, input splits of 256 MB, skewed join partitions split at run time, and
# Arrow batches small enough for the Python workers that run model and NumPy steps.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
    "spark.task.maxFailures": "8",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings every job here assumes: UTC session zone, AQE with skew handling,
    Arrow transfer for pandas UDFs, and no web UI. Pass ``settings=CLUSTER_SETTINGS`` (or your
    own) for a large cluster."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in (settings or {}).items():
        builder = builder.config(k, v)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables when the caller names none.

    ``tessera.store.root`` wins; otherwise a ``store`` folder inside the session's shared
    checkpoint folder.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/store"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s application (once per
    application): the package is zipped and added with ``addPyFile``, which Spark distributes to
    every executor. Called by each operator that runs Python code in tasks."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-code-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


MOST_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Sends this package to the workers and bounds the session's Arrow batches by ``MOST_BYTES``.

    Both sides of a task hold several copies of a batch, and Spark's own bound of 64 MB suits numbers
    better than texts. Any other bound that the session was given stays."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES) == "67108864b":
        spark.conf.set(_BATCH_BYTES, str(MOST_BYTES))
