"""Normalising the upload feed into upload events.

One feed row lists zero or more monument ids separated by ';'. An event is one
(file, listed id) pair with the author, the id as written, its region code and the
parsed upload time. The same functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.functions import parse_upload_time, region_of
from monutally.schemas import UPLOAD_COLUMNS

EVENT_COLUMNS = ("author", "monument", "region", "upload_date_ts")


def listed_ids(monument_id: Column | str) -> Column:
    """Array of the non-empty ';'-separated pieces, untrimmed, repeats kept; null for null."""
    c = F.col(monument_id) if isinstance(monument_id, str) else monument_id
    return F.filter(F.split(c, ";", -1), lambda piece: piece != "")


def upload_events(uploads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per uploads row and listed monument id.

    Columns: ``keep`` (extra feed columns carried along), author, monument, region,
    upload_date_ts. A null or empty id list gives no row; an unreadable date gives a null
    time and the row is kept.
    """
    # The time is parsed once per feed row, before the row fans out into its events.
    parsed = uploads.select(*keep, "author", "monument_id", parse_upload_time("upload_date").alias("upload_date_ts"))
    return parsed.select(
        *keep, "author", F.explode(listed_ids("monument_id")).alias("monument"), "upload_date_ts"
    ).select(*keep, "author", "monument", region_of("monument").alias("region"), "upload_date_ts")


def feed_rows_with_events(uploads: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Each feed row once per event, or once with a null monument if it has no event.

    Used by reports that count files and monuments from the same rows in one pass.
    """
    return uploads.select(
        *keep,
        F.explode_outer(listed_ids("monument_id")).alias("monument"),
    ).withColumn("region", F.when(F.col("monument").isNotNull(), region_of("monument")))


def distinct_feed_rows(uploads: DataFrame) -> DataFrame:
    """The feed with repeated rows kept once.

    A repeated delivery carries the same file page id, and equal page ids are copies, so
    rows are keyed by page_id; the shuffle carries one narrow key instead of 15 columns.
    """
    return uploads.dropDuplicates(["page_id"]).select(*UPLOAD_COLUMNS)


def deduplicated_upload_events(uploads: DataFrame) -> DataFrame:
    """Upload events of the feed with repeated rows kept once, with their page_id."""
    return upload_events(distinct_feed_rows(uploads), keep=("page_id",))
