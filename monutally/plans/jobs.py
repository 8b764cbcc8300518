"""Batch jobs: read the inputs, write result tables, return what was written.

Each job writes Parquet and then reads its own output back, so the returned DataFrame
starts from the written table: the lineage is cut, a lost executor cannot force the
whole resolution to run again, and a report agrees with the table it describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.operators import reports, resolve
from monutally.operators.duplicates import probable_duplicates
from monutally.operators.nearby import nearest, usable_coordinates
from monutally.operators.skew import same_text
from monutally.operators.uploads import distinct_feed_rows, listed_ids, upload_events
from monutally.scheme import DEFAULT_SCHEME, CodeScheme
from monutally.sources import read_catalogue, write_table

VERSION_COLUMN = "version"
UPLOAD_TIMES_COLUMNS = ("monument", "first_upload_ts", "last_upload_ts")


def coverage_job(
    spark: SparkSession,
    monuments: DataFrame,
    code_map: DataFrame,
    places: DataFrame,
    resolved_path: str,
    level: str = "ADM1",
    lang: str = "EN",
    scheme: CodeScheme = DEFAULT_SCHEME,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Resolve the catalogue, write it to ``resolved_path`` (failing if it exists), and
    return picture coverage per unit computed from the written table.

    ``partition_by`` (for example ``("adm1",)``) partitions the written table so that
    later reads of a few units skip the rest.
    """
    resolved = resolve.resolve_places(monuments, code_map, places, lang, scheme)
    write_table(resolved, resolved_path, mode="errorifexists", partition_by=partition_by)
    written = read_resolved(spark, resolved_path)
    return reports.coverage_by_unit(written, places, level, lang, scheme)


def read_resolved(spark: SparkSession, path: str) -> DataFrame:
    """A written resolved catalogue with its columns in their usual order, partitioned or not."""
    return spark.read.parquet(path).select(*resolve.RESOLVED_COLUMNS)


def catalogue_ingest(
    spark: SparkSession, monuments: DataFrame, output_path: str, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Write the cleaned catalogue (derived codes, cleaned place names) and return it."""
    write_table(resolve.clean_catalogue(monuments, scheme), output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def import_catalogue(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    separator: str = ",",
    quote: str = '"',
    line_breaks_in_text: bool = True,
) -> DataFrame:
    """Import the catalogue from header CSV files, write it to ``output_path`` (failing if it exists) and return it.

    Columns bind by their header names and every value is kept as text, character for character; an empty one becomes
    null, and the stale ``adm2`` is dropped. A quote inside quoted text is written twice. Lines end in U+000A. Without
    ``line_breaks_in_text``, large files are read in several tasks.
    """
    options = {
        "sep": separator,
        "quote": quote,
        "escape": quote,
        "multiLine": str(line_breaks_in_text).lower(),
        "lineSep": "\n",
        "maxCharsPerColumn": "-1",
    }
    write_table(read_catalogue(spark, csv_path, fmt="csv", csv_options=options), output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def catalogue_location_job(
    spark: SparkSession,
    monuments: DataFrame,
    code_map: DataFrame,
    places: DataFrame,
    output_path: str,
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Give every catalogue entry a current settlement, write the result to ``output_path`` (failing if it exists) and
    return it.

    ``method`` is 'name' where the place name resolves, 'nearest' where the entry's coordinates lead to the nearest
    settlement, ``distance_km`` away, and 'none' where there is neither.
    """
    status = usable_coordinates(resolve.resolution_status(monuments, code_map, places, scheme, keep=("lat", "lon")))
    settlements = usable_coordinates(places.select("adm4_pcode", "lat", "lon"))
    near = nearest(status.where(F.col("reason").isNotNull()), settlements, "adm4_pcode")
    near = near.withColumnsRenamed({"lat": "at_lat", "lon": "at_lon"})
    unresolved = F.col("reason").isNotNull() & (F.col("lat") == F.col("at_lat")) & (F.col("lon") == F.col("at_lon"))
    located = status.join(near, unresolved, "left").select(
        "id",
        F.coalesce("adm4", "nearest").alias("adm4"),
        F.when(F.col("reason").isNull(), "name").when(F.col("nearest").isNotNull(), "nearest").otherwise("none").alias("method"),
        "distance_km",
    )
    write_table(located, output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def crosswalk_keys_job(
    spark: SparkSession,
    code_map: DataFrame,
    unique_path: str,
    ambiguous_path: str,
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Profile the crosswalk keys once, write the unambiguous keys and the ambiguous-key
    audit as two tables, and return the unambiguous keys.

    The profile is kept in memory and on disk while both are written, so that they come from one aggregation.
    """
    profile = resolve.key_profile(code_map, scheme).persist()
    try:
        write_table(profile.where(F.col("cnt") == 1).drop("cnt"), unique_path, mode="errorifexists")
        write_table(profile.where(F.col("cnt") > 1), ambiguous_path, mode="errorifexists")
    finally:
        profile.unpersist()
    return spark.read.parquet(unique_path)


def largest_pictures(uploads: DataFrame) -> DataFrame:
    """Per monument id in the feed: the file name of its upload with the most pixels.

    Among equals the smallest page id, compared as text, counts. A width or height that is
    not a whole number counts as 0.
    """

    def whole(size: str) -> Column:
        return F.when(F.col(size).rlike("^[0-9]+$"), F.col(size).try_cast("decimal(18,0)"))

    pixels = F.coalesce(whole("width") * whole("height"), F.lit(0))
    files = uploads.select(
        F.explode(listed_ids("monument_id")).alias("monument"),
        F.regexp_replace("title", "^File:", "").alias("file"),
        F.struct((-pixels).alias("pixels"), "page_id").alias("place"),
    )
    return files.groupBy("monument").agg(F.min_by("file", "place").alias("file"))


def catalogue_picture_job(
    spark: SparkSession, monuments: DataFrame, uploads: DataFrame, output_path: str
) -> DataFrame:
    """Give catalogue entries without a picture the largest one uploaded for their id, write
    the updated catalogue to ``output_path`` (failing if it exists) and return it.

    ``image_source`` says where a picture comes from: catalogue, upload or none.
    """
    found = largest_pictures(uploads)
    # An entry with a picture matches nothing and keeps its own.
    wanted = F.col("image").isNull() & same_text(F.col("id"), F.col("monument"))
    updated = monuments.join(found, wanted, "left").select(
        "id",
        "name",
        F.coalesce("image", "file").alias("image"),
        F.when(F.col("image").isNotNull(), "catalogue")
        .when(F.col("monument").isNotNull(), "upload")
        .otherwise("none")
        .alias("image_source"),
    )
    write_table(updated, output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def picture_category_job(spark: SparkSession, monuments: DataFrame, uploads: DataFrame, output_path: str) -> DataFrame:
    """Add to each uploaded file the media categories of the monuments it shows, write the updated file list to
    ``output_path`` (failing if it exists) and return it.

    The list has one row per page id, with the columns of the feed and ``added``, the number of new categories. These
    follow the categories that the file has, in ascending order. Running the job on its own output adds nothing.
    """

    def categories(column: str) -> Column:
        return F.filter(F.split(column, r"\|"), lambda piece: piece != "")

    catalogued = monuments.select("id", F.explode(categories("commonscat")).alias("category")).distinct()
    shown = uploads.select("page_id", F.explode(F.array_distinct(listed_ids("monument_id"))).alias("monument"))
    wanted = (
        shown.join(catalogued, F.col("monument") == F.col("id"))
        .groupBy("page_id")
        .agg(F.array_sort(F.collect_set("category")).alias("wanted"))
    )
    none = F.array().cast("array<string>")
    new = F.array_except(F.coalesce("wanted", none), F.coalesce(categories("categories"), none))
    files = distinct_feed_rows(uploads).join(wanted, "page_id", "left").withColumn("new", new)
    given = F.when(F.col("categories") != "", F.col("categories"))
    extended = F.when(F.size("new") == 0, F.col("categories")).otherwise(F.concat_ws("|", given, "new"))
    updated = files.withColumns({"categories": extended, "added": F.size("new").cast("long")})
    write_table(updated.select(*uploads.columns, "added"), output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def duplicate_monuments_job(
    spark: SparkSession, monuments: DataFrame, output_path: str, km: float = 1.0, least_similarity: float = 0.6
) -> DataFrame:
    """Find monuments that are probably listed under two ids, write the pairs to ``output_path`` (failing if it exists)
    and return them, for the catalogue's editors to merge."""
    write_table(probable_duplicates(monuments, km, least_similarity), output_path, mode="errorifexists")
    return spark.read.parquet(output_path)


def upload_time_bounds(uploads: DataFrame) -> DataFrame:
    """Per monument string: earliest and latest readable upload time of a feed slice."""
    return (
        upload_events(uploads)
        .where(F.col("upload_date_ts").isNotNull())
        .groupBy("monument")
        .agg(F.min("upload_date_ts").alias("first_upload_ts"), F.max("upload_date_ts").alias("last_upload_ts"))
    )


def read_upload_times(spark: SparkSession, table_path: str) -> DataFrame:
    """Current content of a per-monument upload-times table (its latest version)."""
    versions = spark.read.parquet(table_path)
    latest = versions.select(F.max(VERSION_COLUMN)).scalar()
    return versions.where(F.col(VERSION_COLUMN) == latest).select(*UPLOAD_TIMES_COLUMNS)


def merge_upload_times(spark: SparkSession, table_path: str, uploads_slice: DataFrame) -> int:
    """Merge a feed slice into the per-monument table of first and last upload times.

    An existing monument takes the earlier first time and the later last time; a new one
    is inserted. The table is a Parquet folder partitioned by ``version``: a merge
    writes the merged content as the next version and readers take the latest one, so a
    reader never sees a half-written merge, and a merge that fails before it finishes
    can be re-run. Merging the same slice again gives the same content. One merge runs at
    a time per table: two concurrent merges would both write the same next version.
    Returns the version written.
    """
    bounds = upload_time_bounds(uploads_slice)
    try:
        current_version = spark.read.parquet(table_path).select(F.max(VERSION_COLUMN)).first()[0]
    except Exception as err:  # no table yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        current_version = None
    if current_version is None:
        merged = bounds
        version = 1
    else:
        current = read_upload_times(spark, table_path).alias("t")
        incoming = bounds.alias("s")
        merged = current.join(incoming, F.col("t.monument") == F.col("s.monument"), "full_outer").select(
            F.coalesce("t.monument", "s.monument").alias("monument"),
            F.least("t.first_upload_ts", "s.first_upload_ts").alias("first_upload_ts"),
            F.greatest("t.last_upload_ts", "s.last_upload_ts").alias("last_upload_ts"),
        )
        version = int(current_version) + 1
    (
        merged.withColumn(VERSION_COLUMN, F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION_COLUMN)
        .parquet(table_path)
    )
    return version
