"""Named reports over a folder of the project's tables.

Every function takes (spark, tables_dir): ``tables_dir`` holds the four project tables
as ``places.parquet``, ``code_map.parquet``, ``monuments.parquet`` and
``uploads.parquet``. Each returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.operators import activity, audits, edits, fuzzy, gazetteer, leaderboards, nearby, reports, resolve
from monutally.operators.uploads import deduplicated_upload_events as dedup_events
from monutally.operators.uploads import upload_events as normalise
from monutally.plans import jobs, shared_authors
from monutally.session import new_work_dir
from monutally.sources.tables import (
    read_catalogue,
    read_crosswalk,
    read_gazetteer,
    read_table,
    read_uploads,
    table_path,
)


def monuments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monument catalogue, all text, without the stale district column."""
    return read_catalogue(spark, table_path(tables_dir, "monuments"))


def code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-to-current code crosswalk."""
    return read_crosswalk(spark, table_path(tables_dir, "code_map"))


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer with lower-case column names."""
    return read_gazetteer(spark, table_path(tables_dir, "places"))


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload feed with its 15 text columns."""
    return read_uploads(spark, table_path(tables_dir, "uploads"))


def region_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ADM1 English (code, name) pairs: the labels of the leaderboards."""
    return gazetteer.unit_names(places(spark, tables_dir), "ADM1", "EN")


# Catalogue codes, names and resolution


def derived_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with the region code and legacy district derived from each monument id."""
    return resolve.derive_codes(monuments(spark, tables_dir))


def clean_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw place name with the cleaned text that is matched against crosswalk names."""
    return resolve.clean_place_names(monuments(spark, tables_dir))


def cleaned_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with derived codes and cleaned place names, ready for matching."""
    return resolve.clean_catalogue(monuments(spark, tables_dir))


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows per (legacy district prefix, name), with a deterministic representative row."""
    return resolve.key_profile(code_map(spark, tables_dir))


def unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk keys listed exactly once: the only keys used to resolve place names."""
    return resolve.unique_keys(code_map(spark, tables_dir))


def ambiguous_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk keys listed more than once, audited because they are never used."""
    return resolve.ambiguous_keys(code_map(spark, tables_dir))


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose legacy district code is missing from the crosswalk."""
    return resolve.unmapped_codes(monuments(spark, tables_dir), code_map(spark, tables_dir))


def name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows matched to an unambiguous key of their district by exact cleaned name."""
    return resolve.name_matches(monuments(spark, tables_dir), code_map(spark, tables_dir))


def resolved_catalogue(spark: SparkSession, tables_dir: str, lang: str = "EN") -> DataFrame:
    """Catalogue rows resolved to current settlement, community and district codes,
    with the settlement name in ``lang``."""
    return resolve.resolve_places(
        monuments(spark, tables_dir), code_map(spark, tables_dir), places(spark, tables_dir), lang
    )


def unit_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of administrative units at every level and in both languages."""
    return gazetteer.all_unit_names(places(spark, tables_dir))


def resolution_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region code: catalogue rows, resolved rows and the resolved share."""
    status = resolve.resolution_status(
        monuments(spark, tables_dir), code_map(spark, tables_dir), places(spark, tables_dir)
    )
    return (
        status.where(F.col("id").isNotNull())
        .groupBy("adm1")
        .agg(
            F.count(F.lit(1)).alias("catalogue_rows"),
            F.count_if(F.col("reason").isNull()).alias("resolved_rows"),
        )
        .withColumn("share", F.lit(100.0) * F.col("resolved_rows") / F.col("catalogue_rows"))
    )


def unresolved_monuments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that do not resolve, each with the first reason that applies."""
    status = resolve.resolution_status(
        monuments(spark, tables_dir), code_map(spark, tables_dir), places(spark, tables_dir)
    )
    return status.where(F.col("reason").isNotNull()).select("id", "municipality", "cleaned", "reason")


def catalogue_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue entry with its settlement, by place name or else by its coordinates."""
    return jobs.catalogue_location_job(
        spark,
        monuments(spark, tables_dir),
        code_map(spark, tables_dir),
        places(spark, tables_dir),
        new_work_dir(spark, "located-catalogue"),
    )


def unpictured_monument_groups(spark: SparkSession, tables_dir: str, km: float = 2.0) -> DataFrame:
    """Monuments without a picture, grouped into photo trips with steps of at most ``km``."""
    catalogue = monuments(spark, tables_dir)
    positions = nearby.usable_coordinates(catalogue.select("id", "lat", "lon"))
    groups = nearby.groups_within(positions.join(nearby.unpictured_ids(catalogue), "id", "left_semi"), km)
    return groups.withColumnRenamed("members", "monuments")


def fuzzy_name_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique keys one character edit away from catalogue names that match no key."""
    profile = resolve.key_profile(code_map(spark, tables_dir))
    unknown = resolve.unknown_names(monuments(spark, tables_dir), profile)
    keys = profile.where(F.col("cnt") == 1).select(
        F.col("koatuu_prefix").alias("legacy_prefix"), F.col("name").alias("candidate_name"), "katotth"
    )
    return fuzzy.one_edit_pairs(unknown, keys, "legacy_prefix", "cleaned", "candidate_name").select(
        "legacy_prefix", "cleaned", "candidate_name", "katotth"
    )


def district_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How legacy districts map onto current districts, counted over resolved monuments."""
    resolved = resolve.resolve_with_legacy(
        monuments(spark, tables_dir), code_map(spark, tables_dir), places(spark, tables_dir), "EN"
    )
    return activity.district_transitions(resolved)


def unpictured_monuments(spark: SparkSession, tables_dir: str, lang: str = "UK") -> DataFrame:
    """Resolved monuments without a picture, per settlement: a wanted list for participants."""
    resolved = resolved_catalogue(spark, tables_dir, lang)
    return resolved.where(F.col("image").isNull()).select("adm4", "municipality", "id", "name").distinct()


# Reports per unit


def catalogue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows per region, before resolution, with English region names."""
    codes = derived_codes(spark, tables_dir).withColumn("image", F.lit(None).cast("string"))
    return reports.count_by_unit(codes, places(spark, tables_dir), "ADM1", "EN")


def monuments_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved monuments per region with English names, most first."""
    return reports.count_by_unit(resolved_catalogue(spark, tables_dir), places(spark, tables_dir), "ADM1", "EN")


def pictured_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved monuments with a picture per region with English names, most first."""
    return reports.count_by_unit(
        resolved_catalogue(spark, tables_dir), places(spark, tables_dir), "ADM1", "EN", pictured_only=True
    )


def coverage_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved monuments with a picture per region in English: the main report."""
    return reports.coverage_by_unit(resolved_catalogue(spark, tables_dir), places(spark, tables_dir), "ADM1", "EN")


def coverage_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picture coverage at every level and in both languages, in one table."""
    matches = resolve.name_matches(monuments(spark, tables_dir), code_map(spark, tables_dir))
    return reports.coverage_all_units(matches, places(spark, tables_dir))


def coverage_by_settlement_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picture coverage per region and settlement type (city, town, village, ...)."""
    matches = resolve.name_matches(monuments(spark, tables_dir), code_map(spark, tables_dir))
    return reports.coverage_by_settlement_type(matches, places(spark, tables_dir))


def coverage_top_regions(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` rows of the regional coverage report in a fixed order."""
    return reports.coverage_top_regions(coverage_by_region(spark, tables_dir), n)


# Batch jobs that write tables under the session's shared work folder


def coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve, write the resolved catalogue under the shared work folder, and report coverage from it."""
    return jobs.coverage_job(
        spark,
        monuments(spark, tables_dir),
        code_map(spark, tables_dir),
        places(spark, tables_dir),
        resolved_path=new_work_dir(spark, "resolved_catalogue"),
    )


def catalogue_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned catalogue under the shared work folder and return the written table."""
    return jobs.catalogue_ingest(spark, monuments(spark, tables_dir), new_work_dir(spark, "cleaned_catalogue"))


def catalogue_picture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing catalogue pictures from the feed, write the updated catalogue under the shared work folder
    and return it."""
    return jobs.catalogue_picture_job(
        spark, monuments(spark, tables_dir), uploads(spark, tables_dir), new_work_dir(spark, "pictured_catalogue")
    )


def picture_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the media categories of the monuments shown to each uploaded file, write the updated file list under the
    shared work folder and return its page ids and categories."""
    files = jobs.picture_category_job(
        spark, monuments(spark, tables_dir), uploads(spark, tables_dir), new_work_dir(spark, "categorised_files")
    )
    return files.select("page_id", "categories", "added")


def crosswalk_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unambiguous keys and the ambiguous-key audit; return the unambiguous keys."""
    return jobs.crosswalk_keys_job(
        spark,
        code_map(spark, tables_dir),
        unique_path=new_work_dir(spark, "unique_keys"),
        ambiguous_path=new_work_dir(spark, "ambiguous_keys"),
    )


# Audits


def repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies."""
    return audits.repeated_uploads(uploads(spark, tables_dir))


def catalogue_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monument ids listed more than once, with how many of those rows differ."""
    return audits.catalogue_duplicate_ids(read_catalogue_all_columns(spark, tables_dir))


def read_catalogue_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with every column, the stale district text included."""
    return read_table(spark, table_path(tables_dir, "monuments"))


def malformed_monument_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose id is missing or not of the form RR-DDD-NNNN."""
    return audits.malformed_monument_ids(monuments(spark, tables_dir))


def crosswalk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement-level crosswalk rows whose settlement is missing from the gazetteer."""
    return audits.crosswalk_orphans(code_map(spark, tables_dir), places(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement names shared by several settlements of one district: a source of ambiguity."""
    return audits.name_collisions(places(spark, tables_dir))


def author_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names that differ from another only by case or surrounding spaces."""
    return audits.author_name_variants(uploads(spark, tables_dir))


def unparsed_upload_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose upload date is present but cannot be read as a time."""
    return audits.unparsed_upload_dates(uploads(spark, tables_dir))


def unknown_monument_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monument ids cited by uploads that are not in the catalogue."""
    return audits.unknown_monument_uploads(uploads(spark, tables_dir), monuments(spark, tables_dir))


# Upload events and leaderboards


def upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per uploaded file and listed monument id, with region code and parsed time."""
    return normalise(uploads(spark, tables_dir))


def deduplicated_upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload events with each repeated feed row counted once."""
    return dedup_events(uploads(spark, tables_dir))


def cumulative_leaderboard(spark: SparkSession, tables_dir: str, exact: bool = True) -> DataFrame:
    """Distinct monuments per author and region over the whole feed, most first."""
    return leaderboards.cumulative(upload_events(spark, tables_dir), region_names(spark, tables_dir), exact=exact)


def cumulative_leaderboard_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative leaderboard with estimated distinct counts."""
    return cumulative_leaderboard(spark, tables_dir, exact=False)


def windowed_leaderboard(
    spark: SparkSession, tables_dir: str, window: str = leaderboards.DEFAULT_WINDOW, exact: bool = True
) -> DataFrame:
    """Distinct monuments per author and region in each tumbling event-time window."""
    return leaderboards.windowed(
        upload_events(spark, tables_dir), region_names(spark, tables_dir), window=window, exact=exact
    )


def windowed_leaderboard_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed leaderboard with estimated distinct counts."""
    return windowed_leaderboard(spark, tables_dir, exact=False)


def windowed_leaderboard_closed(
    spark: SparkSession,
    tables_dir: str,
    window: str = leaderboards.DEFAULT_WINDOW,
    delay: str = leaderboards.DEFAULT_DELAY,
) -> DataFrame:
    """Windowed leaderboard rows of windows closed by the watermark at the end of the feed."""
    board = windowed_leaderboard(spark, tables_dir, window=window)
    return leaderboards.closed_windows(board, upload_events(spark, tables_dir), delay)


def short_window_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows with 10-minute windows and a 2-minute watermark delay."""
    return windowed_leaderboard_closed(spark, tables_dir, window="10 minutes", delay="2 minutes")


def leaderboard_top_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the cumulative leaderboard in a fixed order."""
    return leaderboards.leaderboard_top_n(cumulative_leaderboard(spark, tables_dir), n)


def top_authors_per_region(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per region code, the authors with the most distinct monuments, ties sharing a rank."""
    return leaderboards.top_authors_per_region(upload_events(spark, tables_dir), k)


def top_monuments_per_region(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per region code, the monuments pictured by the most distinct authors."""
    return leaderboards.top_monuments_per_region(upload_events(spark, tables_dir), k)


# Activity


def first_upload_per_monument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monument id in the feed: first upload time and author, uploads and authors."""
    return activity.first_upload_per_monument(uploads(spark, tables_dir))


def newly_pictured_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and region code: catalogue monuments first uploaded that year."""
    return activity.newly_pictured_by_year(uploads(spark, tables_dir), monuments(spark, tables_dir))


def contest_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: files uploaded, active authors and distinct monuments."""
    return activity.contest_year_summary(uploads(spark, tables_dir))


def new_authors_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: authors whose first upload falls in it."""
    return activity.new_authors_by_year(uploads(spark, tables_dir))


def author_region_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: files, distinct monuments and distinct regions."""
    return activity.author_region_breadth(uploads(spark, tables_dir))


def special_nomination_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per special nomination: files, authors and monuments entered."""
    return activity.special_nomination_summary(uploads(spark, tables_dir))


def daily_uploads_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and region code: events, distinct monuments and distinct authors."""
    return activity.daily_uploads_by_region(uploads(spark, tables_dir))


def upload_coverage_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region code: catalogue monuments and how many have at least one upload."""
    return activity.upload_coverage_by_region(uploads(spark, tables_dir), monuments(spark, tables_dir))


def pictured_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and year: monuments first pictured, pictured so far, share so far."""
    return activity.pictured_share_by_year(uploads(spark, tables_dir), monuments(spark, tables_dir))


def author_retention_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first contest year: new authors and how many came back in a later year."""
    return activity.author_retention_by_first_year(uploads(spark, tables_dir))


def contest_month_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest year and day of September: monuments pictured so far and the share."""
    return activity.contest_month_progress(uploads(spark, tables_dir), monuments(spark, tables_dir))


def settlement_gaps(spark: SparkSession, tables_dir: str, lang: str = "UK") -> DataFrame:
    """Per resolved settlement: monuments, and those with no upload at all in the feed."""
    return activity.settlement_gaps(resolved_catalogue(spark, tables_dir, lang), uploads(spark, tables_dir))


def pictures_known_at_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue row: the pictures its monument had when the row was last edited, and whether the edit missed them."""
    return edits.pictures_known_at_edit(monuments(spark, tables_dir), uploads(spark, tables_dir))


def region_author_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily author summaries under the shared work folder, and estimate from them the authors that each two
    regions have in common per year."""
    path = new_work_dir(spark, "daily-authors")
    shared_authors.store_daily_authors(uploads(spark, tables_dir), places(spark, tables_dir), path)
    return shared_authors.region_author_overlap(shared_authors.read_daily_authors(spark, path))


def region_distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region code: estimated distinct authors and monuments."""
    return activity.region_distinct_authors_approx(uploads(spark, tables_dir))
