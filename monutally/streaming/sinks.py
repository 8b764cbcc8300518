"""Micro-batch sinks for ``foreachBatch``.

Spark may deliver a micro-batch twice: when a run fails after the sink wrote but before
the batch was committed, the restarted query replays it with the same batch id. Both
sinks here make that harmless:

- ``AppendOnce`` writes each batch into its own ``run_id=R/batch_id=N`` partition with
  dynamic partition overwrite, so a replay replaces the partition instead of adding rows.
  The run id lives in the checkpoint: another stream that appends to the same table has
  another one, although its batch ids start at 0 as well.
- ``ReplaceSnapshot`` writes each result beside the table and then puts it in the table's
  place, so a write that breaks off leaves the table as it was.

Both tables can be read before they have rows; ``AppendOnce`` keeps its columns in ``_columns`` for that.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN_COLUMN = "run_id"
BATCH_COLUMN = "batch_id"
# Spark's readers skip names that start with an underscore.
COLUMNS_TABLE = "_columns"


def _keep_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{COLUMNS_TABLE}")


def _read_partitioned(spark: SparkSession, path: str, partitions: str) -> DataFrame:
    """The table in ``path`` with its partition columns, also while it has no rows."""
    schema = spark.read.parquet(f"{path}/{COLUMNS_TABLE}").schema
    return spark.read.schema(StructType(schema.fields + StructType.fromDDL(partitions).fields)).parquet(path)


def _write_partition(rows: DataFrame, path: str, partition: dict[str, Column]) -> None:
    (
        rows.withColumns(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def _preview(rows: DataFrame, n: int) -> None:
    if n > 0:
        rows.show(n, truncate=False)


@contextmanager
def _used_twice(batch: DataFrame, twice: bool):
    """Keep a micro-batch in memory while it is both previewed and written, so that the
    stateful plan behind it runs once; a lost executor's part is simply recomputed."""
    if not twice:
        yield
        return
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class AppendOnce:
    """Append each micro-batch to a Parquet table exactly once, keyed by run and batch id.

    ``run_id`` is taken from the streaming query that delivers the batch, unless it is given.
    ``shape`` turns the batch into what is written (for example the first ranks of
    each window). ``preview_rows`` prints that many rows of each batch on the console,
    first by ``order``; the batch itself is written unsorted, which saves a sort per
    micro-batch, unless ``sort_output`` is set.
    """

    def __init__(
        self,
        path: str,
        order: list[Column] | None = None,
        preview_rows: int = 0,
        shape: Callable[[DataFrame], DataFrame] | None = None,
        sort_output: bool = False,
        run_id: str | None = None,
    ):
        self.path = path
        self.order = order
        self.preview_rows = preview_rows
        self.shape = shape
        self.sort_output = sort_output
        self.run_id = run_id

    def prepare(self, stream: DataFrame) -> None:
        """Make the table readable before the first batch of ``stream`` arrives."""
        rows = stream.sparkSession.createDataFrame([], stream.schema)
        _keep_columns(stream.sparkSession, self.path, (self.shape(rows) if self.shape else rows).schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.run_id = self.run_id or _query_id(batch.sparkSession) or "direct"
        # A shaped batch may be read more than once by its own plan.
        with _used_twice(batch, self.preview_rows > 0 or self.shape is not None):
            rows = self.shape(batch) if self.shape else batch
            ordered = rows.orderBy(*self.order) if self.order else rows
            _preview(ordered, self.preview_rows)
            if self.sort_output:
                rows = ordered
            _keep_columns(batch.sparkSession, self.path, rows.schema)
            _write_partition(
                rows, self.path, {RUN_COLUMN: F.lit(self.run_id), BATCH_COLUMN: F.lit(batch_id).cast("long")}
            )


class AppendParts:
    """Append parts of each micro-batch to tables of their own, each exactly once.

    ``parts`` gives for each table's path what it takes of a batch. The batch is read once for all of them.
    """

    def __init__(self, parts: dict[str, Callable[[DataFrame], DataFrame]]):
        self.parts = [(AppendOnce(path), part) for path, part in parts.items()]

    def prepare(self, stream: DataFrame) -> None:
        """Make the tables readable before the first batch of ``stream`` arrives."""
        for sink, part in self.parts:
            sink.prepare(part(stream))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _used_twice(batch, True):
            for sink, part in self.parts:
                sink(part(batch), batch_id)


def _query_id(spark: SparkSession) -> str | None:
    """Id of the streaming query whose batch is being handled; it stays the same for a checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``AppendOnce`` sinks, without the run and batch ids; empty if no batch had any."""
    partitions = f"{RUN_COLUMN} string, {BATCH_COLUMN} long"
    return _read_partitioned(spark, path, partitions).drop(RUN_COLUMN, BATCH_COLUMN)


class ReplaceSnapshot:
    """Replace a table with each micro-batch's full result.

    The folder holds the files of one complete result and nothing else, so any Parquet reader can use it. A new result
    is written beside it, in a folder whose name starts with an underscore, and takes its place by renaming once it is
    complete. A write that breaks off therefore leaves the table as it was. ``shape`` turns the batch into what is
    written, for example its first n rows; ``preview_rows`` prints that many rows on the console. The sink removes the
    results that it wrote itself once they are replaced, and leaves any other folder it finds in place beside the table.
    """

    def __init__(self, path: str, shape: Callable[[DataFrame], DataFrame] | None = None, preview_rows: int = 0):
        self.path = path.rstrip("/")
        self.shape = shape
        self.preview_rows = preview_rows
        self.wrote_current = False

    def prepare(self, stream: DataFrame) -> None:
        """Make the table readable before the first batch of ``stream`` arrives.

        If an earlier run was lost while it put a new result in place, the newest complete one is put there now.
        """
        folders = _Folders(stream.sparkSession)
        if folders.exists(self.path):
            return
        complete = [name for name in folders.names(self._beside()) if folders.exists(f"{self._beside(name)}/_SUCCESS")]
        if complete:
            folders.rename(self._beside(max(complete)), self.path)
            return
        rows = stream.sparkSession.createDataFrame([], stream.schema)
        (self.shape(rows) if self.shape else rows).write.parquet(self.path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Results are named by time, so that the newest is the last by name under any checkpoint.
        new = self._beside(f"{time.time_ns()}")
        with _used_twice(batch, self.preview_rows > 0 or self.shape is not None):
            rows = self.shape(batch) if self.shape else batch
            _preview(rows, self.preview_rows)
            rows.write.parquet(new)
        folders = _Folders(batch.sparkSession)
        old = f"{new}-replaced"
        replaces = folders.exists(self.path)
        if replaces:
            folders.rename(self.path, old)
        folders.rename(new, self.path)
        if replaces and self.wrote_current:
            folders.remove(old)
        self.wrote_current = True

    def _beside(self, name: str = "") -> str:
        """Where results are kept that are not, or no longer, the table's."""
        parent, slash, table = self.path.rpartition("/")
        return f"{parent}{slash}_{table}-results/{name}".rstrip("/")


class _Folders:
    """The folders of whatever file system a path names."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext

    def _at(self, path: str):
        folder = self._context._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self._context._jsc.hadoopConfiguration()), folder

    def exists(self, path: str) -> bool:
        system, folder = self._at(path)
        return system.exists(folder)

    def names(self, path: str) -> list[str]:
        system, folder = self._at(path)
        return [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []

    def rename(self, path: str, to: str) -> None:
        system, folder = self._at(path)
        target = self._at(to)[1]
        system.mkdirs(target.getParent())
        if not system.rename(folder, target):
            raise OSError(f"could not rename {path} to {to}")

    def remove(self, path: str) -> None:
        system, folder = self._at(path)
        system.delete(folder, True)


def read_snapshot(spark: SparkSession, path: str, order: list[Column] | None = None) -> DataFrame:
    """A ``ReplaceSnapshot`` table, sorted by ``order`` if given."""
    rows = spark.read.parquet(path)
    return rows.orderBy(*order) if order else rows
