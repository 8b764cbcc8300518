"""Data-quality audits of the catalogue, the crosswalk, the gazetteer and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monutally.functions import fold_name, parse_upload_time, settlement_code, valid_monument_id
from monutally.operators.uploads import upload_events
from monutally.scheme import DEFAULT_SCHEME, CodeScheme


def repeated_uploads(uploads: DataFrame) -> DataFrame:
    """Feed rows delivered more than once: page_id, title, copies.

    A repeated delivery carries the same file page id and equal page ids are copies, so
    a group of identical rows is a group of one page id.
    """
    return (
        uploads.groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("title").alias("title"))
        .where(F.col("copies") > 1)
        .select("page_id", "title", "copies")
    )


def catalogue_duplicate_ids(monuments: DataFrame) -> DataFrame:
    """Monument ids listed more than once: id, rows, distinct_rows (null equals null).

    Repeated ids are found by shuffling the id alone; whole rows, whose names can run to
    kilobytes, are compared only for those ids.
    """
    repeated = (
        monuments.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    whole_row = F.struct(*[F.col(c) for c in monuments.columns])
    distinct_rows = (
        monuments.join(repeated.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.count_distinct(whole_row).alias("distinct_rows"))
    )
    return repeated.join(distinct_rows, "id", "inner").select("id", "rows", "distinct_rows")


def malformed_monument_ids(monuments: DataFrame) -> DataFrame:
    """Catalogue rows whose id is null or not exactly RR-DDD-NNNN: id, name."""
    return monuments.where(F.col("id").isNull() | ~valid_monument_id("id")).select("id", "name")


def crosswalk_orphans(code_map: DataFrame, places: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Distinct settlement-level crosswalk rows whose settlement is not in the gazetteer."""
    settlements = places.select(F.col("adm4_pcode").alias("adm4_code")).where(F.col("adm4_code").isNotNull())
    rows = code_map.where(F.col("category").isin(*scheme.settlement_categories)).select(
        "katotth", "koatuu", "category", "name"
    )
    return rows.join(settlements, settlement_code("katotth", scheme) == F.col("adm4_code"), "left_anti").distinct()


def name_collisions(places: DataFrame) -> DataFrame:
    """Settlement names shared by several settlements of one current district."""
    return (
        places.where(F.col("adm4_uk").isNotNull())
        .groupBy("adm2_pcode", "adm4_uk")
        .agg(F.count_distinct("adm4_pcode").alias("settlements"))
        .where(F.col("settlements") > 1)
    )


def author_name_variants(uploads: DataFrame) -> DataFrame:
    """Author names that differ from another only by case or surrounding white space."""
    per_author = (
        uploads.where(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("rows"))
    ).withColumn("folded", fold_name("author"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        per_author.withColumn("variants", variants)
        .where(F.col("variants") > 1)
        .select("folded", "author", "rows")
    )


def unparsed_upload_dates(uploads: DataFrame) -> DataFrame:
    """Feed rows whose upload date is present but not a readable time."""
    return uploads.where(F.col("upload_date").isNotNull() & parse_upload_time("upload_date").isNull()).select(
        "page_id", "author", "upload_date"
    )


def catalogue_ids(monuments: DataFrame) -> DataFrame:
    """Distinct non-null catalogue ids, as column ``catalogue_id``."""
    return monuments.select(F.col("id").alias("catalogue_id")).where(F.col("catalogue_id").isNotNull()).distinct()


def unknown_monument_uploads(uploads: DataFrame, monuments: DataFrame) -> DataFrame:
    """Monument ids cited by uploads that are not catalogue ids (compared exactly).

    Events are totalled per monument string first, so popular monuments reach the
    catalogue lookup as one row each.
    """
    per_monument = upload_events(uploads).groupBy("monument").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("author").alias("authors")
    )
    return per_monument.join(catalogue_ids(monuments), F.col("monument") == F.col("catalogue_id"), "left_anti")
