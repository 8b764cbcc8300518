"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the cluster
names in ``spark.checkpoint.dir``; on a cluster that is a shared file system, so a lost
executor never takes a written table with it. Only a local session without that setting
gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the jobs are tuned for; a caller's own session keeps what it already sets.
RECOMMENDED_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "monutally",
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    In local mode the driver's JVM runs every task, so ``driver_memory`` (for example
    '8g') is the heap that all of them share; it takes effect only when this call starts
    the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (a Spark Connect client)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def _is_local(spark: SparkSession) -> bool:
    context = _context(spark)
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set here only for local sessions."""
    context = _context(spark)
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or (context.getCheckpointDir() if context else None)
    if configured:
        return configured.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running jobs on a cluster")
    path = tempfile.mkdtemp(prefix="monutally-")
    if context is not None:
        context.setCheckpointDir(path)
        return context.getCheckpointDir().removeprefix("file:")
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work folder (not yet created)."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new table in the shared work folder and read it back.

    The table outlives lost executors, and a join that reads it shuffles it afresh, so that
    adaptive execution can split hot keys on either side.
    """
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
