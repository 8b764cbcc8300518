"""A stored windowed leaderboard that late uploads can still correct.

Beside the leaderboard, the store keeps the distinct monuments behind every count. Late uploads are merged with these, so
a correction reads and rewrites the windows that the late uploads fall in and nothing else. The store is a folder with
three tables: ``monuments`` and ``leaderboard``, both partitioned by the start of the window, and ``closed``, the time up
to which windows are closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.operators.leaderboards import DEFAULT_DELAY, DEFAULT_WINDOW
from monutally.operators.uploads import upload_events
from monutally.session import materialize

START = "window_start"
GROUP = ["window", "author", "region"]


def _counted(uploads: DataFrame, window: str) -> DataFrame:
    """Each monument once per window, author and region."""
    events = upload_events(uploads).where(F.col("upload_date_ts").isNotNull())
    return events.select(F.window("upload_date_ts", window).alias("window"), "author", "region", "monument").distinct()


def _replace_windows(rows: DataFrame, path: str) -> None:
    """Write the windows that occur in ``rows`` anew and leave the others alone."""
    start = F.unix_seconds("window.start")
    (
        rows.withColumn(START, start)
        .repartition(START, F.pmod(F.xxhash64("author"), F.lit(8)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(START)
        .parquet(path)
    )


def _read_windows(spark: SparkSession, path: str, like: DataFrame, starts: DataFrame) -> DataFrame:
    """The stored rows of the windows in ``starts``; only their partitions are read."""
    table = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in like.schema)}, {START} long").parquet(path)
    return table.join(starts, START, "left_semi").drop(START)


def _totals(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("monuments_pictured"))


def store_leaderboard(
    spark: SparkSession, uploads: DataFrame, store: str, window: str = DEFAULT_WINDOW, delay: str = DEFAULT_DELAY
) -> None:
    """Write the exact counts of all windows that end by the latest upload time less ``delay`` to a new store."""
    latest = upload_events(uploads).select((F.max("upload_date_ts") - F.expr(f"INTERVAL {delay}")).alias("until"))
    latest.write.parquet(f"{store}/closed")
    until = spark.read.parquet(f"{store}/closed").first()["until"]
    counted = materialize(_counted(uploads, window).where(F.col("window.end") <= F.lit(until)), "counted-monuments")
    _replace_windows(counted, f"{store}/monuments")
    _replace_windows(_totals(counted), f"{store}/leaderboard")


def read_leaderboard(spark: SparkSession, store: str) -> DataFrame:
    """The stored leaderboard: window, author, region and monuments_pictured."""
    return spark.read.parquet(f"{store}/leaderboard").drop(START)


def correct_leaderboard(spark: SparkSession, late_uploads: DataFrame, store: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Count late uploads in the windows that are already closed, and return the rows this changed.

    Columns: window, author, region, monuments_before (0 for a new row) and monuments_after. Late uploads close no
    further windows. Running the job again with the same uploads changes nothing, and if a run breaks off, the next one
    completes it: the monuments are stored first, and the counts of all windows concerned are compared with them. One
    correction runs at a time.
    """
    until = spark.read.parquet(f"{store}/closed").first()["until"]
    late = materialize(_counted(late_uploads, window).where(F.col("window.end") <= F.lit(until)), "late-monuments")
    starts = late.select(F.unix_seconds("window.start").alias(START)).distinct()
    known = _read_windows(spark, f"{store}/monuments", late, starts)
    counted = materialize(known.union(late).distinct(), "counted-monuments")
    after = _totals(counted)
    before = _read_windows(spark, f"{store}/leaderboard", after, starts)
    same_row = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in GROUP]
    compared = after.alias("a").join(before.alias("b"), same_row, "left")
    changes = compared.select(
        *(f"a.{c}" for c in GROUP),
        F.coalesce("b.monuments_pictured", F.lit(0)).alias("monuments_before"),
        F.col("a.monuments_pictured").alias("monuments_after"),
    ).where("monuments_before != monuments_after")
    changes = materialize(changes, "corrections")
    _replace_windows(counted, f"{store}/monuments")
    _replace_windows(after, f"{store}/leaderboard")
    return changes
