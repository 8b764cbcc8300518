"""What the upload feed already held when a catalogue entry was edited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monutally.functions import parse_upload_time, utc_date
from monutally.operators.uploads import upload_events


def pictures_known_at_edit(monuments: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per catalogue row: the pictures of its id that were uploaded by the time in ``changed``.

    Columns: id, changed, pictures (distinct files), latest_page_id, latest_upload_ts and overlooked, which marks entries
    without an image although a picture was there. Of several files at the latest time, the smallest page id counts. A
    row with a null id or an unreadable edit time knows no pictures.

    Pictures and edits of an id are first reduced to one row per moment. Running totals then go day by day, and within
    each day by moment, so a task holds a day of an id's moments however many files it has.
    """
    files = (
        upload_events(uploads, keep=("page_id",))
        .where(F.col("upload_date_ts").isNotNull())
        .groupBy("monument", "page_id")
        .agg(F.min("upload_date_ts").alias("at"))
    )
    entries = monuments.select("id", "changed", "image", parse_upload_time("changed").alias("edited"))
    edits = entries.where(F.col("id").isNotNull() & F.col("edited").isNotNull())
    moments = (
        files.select(F.col("monument").alias("of"), "at", "page_id")
        .union(edits.select("id", "edited", F.lit(None).cast("string")))
        .groupBy("of", "at")
        .agg(F.count("page_id").alias("pictures"), F.min("page_id").alias("page_id"))
        .select("of", "at", utc_date("at").alias("day"), "pictures", F.when(F.col("page_id").isNotNull(), F.struct("at", "page_id")).alias("latest"))
    )
    earlier_days = Window.partitionBy("of").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("of", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (
        moments.groupBy("of", "day")
        .agg(F.sum("pictures").alias("pictures"), F.max("latest").alias("latest"))
        .select("of", "day", F.sum("pictures").over(earlier_days).alias("pictures_before"), F.max("latest").over(earlier_days).alias("latest_before"))
    )
    known = (
        moments.select("of", "day", "at", F.sum("pictures").over(so_far).alias("pictures_that_day"), F.max("latest").over(so_far).alias("latest_that_day"))
        .join(before, ["of", "day"])
        .select(
            "of",
            "at",
            (F.col("pictures_that_day") + F.coalesce("pictures_before", F.lit(0))).alias("pictures"),
            F.coalesce("latest_that_day", "latest_before").alias("latest"),
        )
    )
    pictures = F.coalesce("pictures", F.lit(0))
    return entries.join(known, (F.col("id") == F.col("of")) & (F.col("edited") == F.col("at")), "left").select(
        "id",
        "changed",
        pictures.alias("pictures"),
        F.col("latest.page_id").alias("latest_page_id"),
        F.col("latest.at").alias("latest_upload_ts"),
        (F.col("image").isNull() & (pictures > 0)).alias("overlooked"),
    )
