"""Photo tours: runs of one author's uploads without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.functions import region_of

DEFAULT_PAUSE = "6 hours"


def photo_tours(events: DataFrame, pause: str = DEFAULT_PAUSE, delay: str = "1 day") -> DataFrame:
    """Split each author's upload events wherever more than ``pause`` lies between one and the next.

    Columns: author, started, ended, monuments and regions (distinct ones; an id without a region adds none). Events
    without a time are left out. Those without an author form tours with a null author, which a caller drops from the
    result: dropped earlier, they would not move the watermark of a stream. For these no monuments are remembered. The
    state of any other tour holds its distinct monuments, so it cannot outgrow the monuments there are.
    """
    monument = F.when(F.col("author").isNotNull(), F.col("monument"))
    tours = (
        events.withWatermark("upload_date_ts", delay)
        .groupBy("author", F.session_window("upload_date_ts", pause).alias("tour"))
        .agg(F.collect_set(monument).alias("seen"))
    )
    regions = F.array_distinct(F.filter(F.transform("seen", region_of), lambda region: region != ""))
    return tours.select(
        "author",
        F.col("tour.start").alias("started"),
        (F.col("tour.end") - F.expr(f"INTERVAL {pause}")).alias("ended"),
        F.size("seen").cast("long").alias("monuments"),
        F.size(regions).cast("long").alias("regions"),
    )
