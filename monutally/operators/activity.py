"""Reports on contest activity from the upload feed: years, days, authors, monuments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monutally.functions import (
    adm1_from_id,
    estimated_count_distinct,
    legacy_prefix,
    parse_upload_time,
    region_of,
    utc_date,
    utc_year,
)
from monutally.operators.audits import catalogue_ids
from monutally.operators.leaderboards import RELATIVE_SD
from monutally.operators.uploads import feed_rows_with_events, upload_events
from monutally.scheme import DEFAULT_SCHEME, CodeScheme


def first_upload_per_monument(uploads: DataFrame) -> DataFrame:
    """Per monument string: first upload time and its author, events and distinct authors.

    Among authors at the first time the smallest wins, with null only if all are null:
    one ``min`` over (time, author is null, author) gives both in the same pass.
    """
    events = upload_events(uploads).where(F.col("upload_date_ts").isNotNull())
    first = F.min(F.struct("upload_date_ts", F.col("author").isNull().alias("no_author"), "author")).alias("first")
    return events.groupBy("monument").agg(
        first, F.count(F.lit(1)).alias("uploads"), F.count_distinct("author").alias("authors")
    ).select(
        "monument",
        F.col("first.upload_date_ts").alias("first_upload_ts"),
        F.col("first.author").alias("first_author"),
        "uploads",
        "authors",
    )


def newly_pictured_by_year(uploads: DataFrame, monuments: DataFrame) -> DataFrame:
    """Per UTC year of first upload and region code: catalogue monuments first pictured."""
    firsts = first_upload_per_monument(uploads).join(
        catalogue_ids(monuments), F.col("monument") == F.col("catalogue_id"), "left_semi"
    )
    return firsts.groupBy(
        utc_year("first_upload_ts").alias("year"), region_of("monument").alias("region")
    ).agg(F.count(F.lit(1)).alias("new_monuments"))


def contest_year_summary(uploads: DataFrame) -> DataFrame:
    """Per UTC year of upload: distinct files, distinct authors, distinct monuments."""
    rows = uploads.withColumn("upload_date_ts", parse_upload_time("upload_date")).where(
        F.col("upload_date_ts").isNotNull()
    )
    expanded = feed_rows_with_events(rows, keep=("page_id", "author", "upload_date_ts"))
    return expanded.groupBy(utc_year("upload_date_ts").alias("year")).agg(
        F.count_distinct("page_id").alias("uploads"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct("monument").alias("monuments"),
    )


def new_authors_by_year(uploads: DataFrame) -> DataFrame:
    """Per UTC year: authors whose first readable upload falls in that year."""
    firsts = (
        uploads.where(F.col("author").isNotNull())
        .select("author", parse_upload_time("upload_date").alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("author")
        .agg(F.min("ts").alias("first"))
    )
    return firsts.groupBy(utc_year("first").alias("year")).agg(F.count(F.lit(1)).alias("new_authors"))


def author_region_breadth(uploads: DataFrame) -> DataFrame:
    """Per non-null author: distinct files, distinct monuments, distinct non-empty regions."""
    expanded = feed_rows_with_events(uploads.where(F.col("author").isNotNull()), keep=("author", "page_id"))
    return expanded.groupBy("author").agg(
        F.count_distinct("page_id").alias("files"),
        F.count_distinct("monument").alias("monuments"),
        F.count_distinct(F.nullif(F.col("region"), F.lit(""))).alias("regions"),
    )


def special_nomination_summary(uploads: DataFrame) -> DataFrame:
    """Per special nomination: distinct files, authors and monuments entered."""
    rows = uploads.where(F.col("special_nominations").isNotNull())
    expanded = feed_rows_with_events(rows, keep=(F.col("special_nominations").alias("nomination"), "page_id", "author"))
    return expanded.groupBy("nomination").agg(
        F.count_distinct("page_id").alias("files"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct("monument").alias("monuments"),
    )


def daily_uploads_by_region(uploads: DataFrame) -> DataFrame:
    """Per UTC day and region code: events, distinct monuments, distinct authors."""
    events = upload_events(uploads).where(F.col("upload_date_ts").isNotNull())
    return events.groupBy(utc_date("upload_date_ts").alias("day"), "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("monument").alias("monuments"),
        F.count_distinct("author").alias("authors"),
    )


def upload_coverage_by_region(
    uploads: DataFrame, monuments: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Per region unit code: catalogue ids, how many have an upload, and the share."""
    uploaded = upload_events(uploads).select(F.col("monument").alias("uploaded_id")).distinct()
    ids = catalogue_ids(monuments)
    flagged = ids.join(uploaded, F.col("catalogue_id") == F.col("uploaded_id"), "left")
    return (
        flagged.groupBy(adm1_from_id("catalogue_id", scheme).alias("adm1"))
        .agg(F.count(F.lit(1)).alias("monuments"), F.count("uploaded_id").alias("uploaded"))
        .withColumn("share", F.lit(100.0) * F.col("uploaded") / F.col("monuments"))
    )


def region_distinct_authors_approx(uploads: DataFrame) -> DataFrame:
    """Per region code: estimated distinct authors and monuments (fixed-size sketches);
    a region whose events all lack an author has 0 authors."""
    return upload_events(uploads).groupBy("region").agg(
        estimated_count_distinct("author", RELATIVE_SD).alias("authors"),
        estimated_count_distinct("monument", RELATIVE_SD).alias("monuments"),
    )


def district_transitions(resolved_with_legacy: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Resolved rows per (legacy district prefix, current district code)."""
    return resolved_with_legacy.groupBy(
        legacy_prefix("legacy_district", scheme).alias("legacy_prefix"), "adm2"
    ).agg(F.count(F.lit(1)).alias("monuments"))


def pictured_share_by_year(
    uploads: DataFrame, monuments: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Per region unit code and UTC year: catalogue monuments first pictured that year,
    pictured so far, and the share of the region's catalogue pictured so far.

    Years in which a region gained no monument are absent. After the aggregation a
    region has one row per year, so the running-total window holds years, not uploads.
    """
    ids = catalogue_ids(monuments).select("catalogue_id", adm1_from_id("catalogue_id", scheme).alias("adm1"))
    catalogue = ids.groupBy("adm1").agg(F.count(F.lit(1)).alias("catalogue_monuments"))
    firsts = first_upload_per_monument(uploads).join(ids, F.col("monument") == F.col("catalogue_id"), "inner")
    yearly = firsts.groupBy("adm1", utc_year("first_upload_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("new_monuments")
    )
    so_far = Window.partitionBy("adm1").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        yearly.join(catalogue, "adm1", "inner")
        .withColumn("pictured_to_date", F.sum("new_monuments").over(so_far))
        .withColumn("share_to_date", F.lit(100.0) * F.col("pictured_to_date") / F.col("catalogue_monuments"))
        .select("adm1", "year", "new_monuments", "pictured_to_date", "catalogue_monuments", "share_to_date")
    )


def author_retention_by_first_year(uploads: DataFrame) -> DataFrame:
    """Per UTC year of an author's first readable upload: new authors, how many of them
    upload again in a later year, and that share.

    Authors compare exactly; rows without an author or a readable time are left out.
    """
    per_author = (
        uploads.where(F.col("author").isNotNull())
        .select("author", utc_year(parse_upload_time("upload_date")).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("author")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    return (
        per_author.groupBy("first_year")
        .agg(
            F.count(F.lit(1)).alias("new_authors"),
            F.count_if(F.col("last_year") > F.col("first_year")).alias("returning_authors"),
        )
        .withColumn("returning_share", F.lit(100.0) * F.col("returning_authors") / F.col("new_authors"))
    )


# The contest runs through September each year.
CONTEST_MONTH = 9


def contest_month_progress(uploads: DataFrame, monuments: DataFrame) -> DataFrame:
    """Per contest year and each UTC day of the contest month: catalogue monuments first
    uploaded that month on that day, pictured so far in that month, and the share of the
    catalogue pictured so far.

    Only uploads with a readable time in the contest month count, and only monuments that
    are catalogue ids. Every day of the month of a year with such uploads appears, with 0
    on quiet days. Columns: year, day, new_monuments, pictured_so_far,
    catalogue_monuments, share_so_far.
    """
    ids = catalogue_ids(monuments)
    catalogue_size = ids.select(F.count(F.lit(1))).scalar()
    in_month = (
        upload_events(uploads)
        .where(F.col("upload_date_ts").isNotNull())
        .withColumn("day", utc_date("upload_date_ts"))
        .where(F.month("day") == CONTEST_MONTH)
        .join(ids, F.col("monument") == F.col("catalogue_id"), "left_semi")
    )
    firsts = in_month.groupBy(F.year("day").alias("year"), "monument").agg(F.min("day").alias("day"))
    new_per_day = firsts.groupBy("year", "day").agg(F.count(F.lit(1)).alias("new_monuments"))
    calendar = (
        new_per_day.select("year")
        .distinct()
        .select(
            "year",
            F.explode(
                F.sequence(
                    F.make_date("year", F.lit(CONTEST_MONTH), F.lit(1)),
                    F.last_day(F.make_date("year", F.lit(CONTEST_MONTH), F.lit(1))),
                )
            ).alias("day"),
        )
    )
    so_far = Window.partitionBy("year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = (
        calendar.join(new_per_day, ["year", "day"], "left")
        .withColumn("new_monuments", F.coalesce("new_monuments", F.lit(0).cast("long")))
        .withColumn("pictured_so_far", F.sum("new_monuments").over(so_far))
    )
    return (
        daily.withColumn("catalogue_monuments", catalogue_size)
        .withColumn("share_so_far", F.lit(100.0) * F.col("pictured_so_far") / F.col("catalogue_monuments"))
        .select("year", "day", "new_monuments", "pictured_so_far", "catalogue_monuments", "share_so_far")
    )


def settlement_gaps(resolved: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per resolved settlement (code and name): distinct monuments, and how many of them
    have no upload at all in the feed (ids compared exactly). Columns: adm4,
    municipality, monuments, without_upload."""
    uploaded = upload_events(uploads).select(F.col("monument").alias("uploaded_id")).distinct()
    flagged = resolved.select("adm4", "municipality", "id").distinct().join(
        uploaded, F.col("id") == F.col("uploaded_id"), "left"
    )
    return flagged.groupBy("adm4", "municipality").agg(
        F.count(F.lit(1)).alias("monuments"), F.count_if(F.col("uploaded_id").isNull()).alias("without_upload")
    )
