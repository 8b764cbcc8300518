"""A history of the catalogue over successive exports.

The history is a Parquet table partitioned by ``valid_to``. Each row is a catalogue entry, with all columns of the
exports, and an unbroken run of exports that list it: ``valid_from`` is the date of the first of them and ``valid_to``
that of the first export without the entry, or null if the latest one lists it. Ended runs are never read again, so
the work of an export grows with the catalogue and not with its past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.session import materialize

OPEN_RUNS = "valid_to=__HIVE_DEFAULT_PARTITION__"  # the name that Spark gives the partition of a null


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All runs: the columns of the exports, valid_from and valid_to."""
    return spark.read.parquet(path).withColumn("valid_to", F.col("valid_to").cast("date"))


def catalogue_at(history: DataFrame, date: dt.date) -> DataFrame:
    """The distinct entries that the catalogue had on ``date``."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return history.where(valid).drop("valid_from", "valid_to")


def _listed_before(spark: SparkSession, path: str, export: DataFrame, date: dt.date) -> DataFrame:
    """Runs that were open just before ``date``; none if there is no history yet."""
    try:
        history = read_history(spark, path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return export.limit(0).withColumn("valid_from", F.lit(date))
    if not history.where(F.greatest("valid_from", "valid_to") > F.lit(date)).isEmpty():
        raise ValueError(f"the history already holds a later export than that of {date}")
    still_open = F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(date))
    return history.where(still_open & (F.col("valid_from") < F.lit(date))).select(*export.columns, "valid_from")


def apply_export(spark: SparkSession, path: str, export: DataFrame, date: dt.date) -> None:
    """Add the catalogue export of ``date`` to the history in ``path``, which is made if it does not exist.

    Entries are compared over all columns, null equal to null, and repeated rows count once. Exports are applied one at
    a time in the order of their dates. The latest one can be applied again: this changes nothing, takes over
    corrections of it, or completes a run that broke off.
    """
    entry = export.columns
    before = _listed_before(spark, path, export, date).withColumn("listed", F.lit(False))
    now = export.withColumns({"valid_from": F.lit(None).cast("date"), "listed": F.lit(True)})
    runs = before.unionByName(now).groupBy(*entry).agg(F.max("valid_from").alias("valid_from"), F.max("listed").alias("listed"))
    runs = materialize(runs, "catalogue-runs")
    # Ended runs come first: until the open ones are replaced as well, nothing is lost.
    runs.where(~F.col("listed")).drop("listed").write.mode("overwrite").parquet(f"{path}/valid_to={date.isoformat()}")
    still_listed = runs.where("listed").drop("listed").withColumn("valid_from", F.coalesce("valid_from", F.lit(date)))
    still_listed.write.mode("overwrite").parquet(f"{path}/{OPEN_RUNS}")
