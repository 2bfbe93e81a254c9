"""Spark session defaults for the shop jobs.

The defaults favour large inputs: adaptive execution with skew-join
splitting and partition coalescing, UTC session time, no web UI, and
streaming state in RocksDB (on local disk, checkpointed as changelogs)
rather than on the executor heap, because the order stream keeps every
order and line.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "retailspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    ``conf`` entries win over the defaults.  ``master`` is only set when
    given, so cluster submissions keep their own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write their outputs
    without an explicit path use it.  On a cluster the setting must be
    present (a machine-local folder would not survive the loss of an
    executor); only a local-mode session without it gets a fresh scratch
    folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="retailspark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where a job writes when the caller names no folder: below the
    checkpoint folder, which is shared storage on a cluster."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_dir(spark)}/retailspark-output"


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads.

    Each task is a zero-argument callable that triggers its own job(s);
    Spark schedules the jobs side by side, so small jobs fill idle cores
    instead of waiting for each other.  Results keep the task order; the
    first exception is raised after all tasks finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
