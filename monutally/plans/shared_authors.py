"""Daily summaries of each region's authors, and estimates of how many authors regions share.

A summary is a theta sketch: of bounded size, exact while it covers few authors, and open to unions and intersections. So
the authors of any period and any set of regions can be estimated without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.functions import utc_date
from monutally.operators.broadcast import bounded_broadcast
from monutally.operators.uploads import upload_events
from monutally.scheme import DEFAULT_SCHEME, CodeScheme
from monutally.sources import write_table

# A sketch keeps up to 2**12 hashes (32 KB); the standard error of a count is 1.6%.
SKETCH_SIZE = 12


def store_daily_authors(uploads: DataFrame, places: DataFrame, path: str, scheme: CodeScheme = DEFAULT_SCHEME) -> None:
    """Write one summary per UTC day and region of the gazetteer to ``path`` (failing if it exists).

    Columns: day, region, authors (the sketch) and year, by which the table is partitioned. Uploads without an author, a
    readable time or a known region are left out.
    """
    events = upload_events(uploads).where(F.col("author").isNotNull() & F.col("upload_date_ts").isNotNull())
    regions = bounded_broadcast(places.select(F.col("adm1_pcode").alias("code")).distinct())
    known = events.join(regions, F.concat(F.lit(scheme.country), F.col("region")) == F.col("code"), "left_semi")
    # Sketches skip empty text, and an author's name may be empty.
    author = F.concat(F.lit("="), F.col("author"))
    daily = (
        known.groupBy(utc_date("upload_date_ts").alias("day"), "region")
        .agg(F.theta_sketch_agg(author, SKETCH_SIZE).alias("authors"))
        .withColumn("year", F.year("day"))
    )
    write_table(daily, path, mode="errorifexists", partition_by=("year",))


def read_daily_authors(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: day, region, authors and year."""
    return spark.read.schema("day date, region string, authors binary, year int").parquet(path)


def estimated_authors(daily: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct authors behind the given summaries, per value of the columns ``by``."""
    return daily.groupBy(*by).agg(F.theta_sketch_estimate(F.theta_union_agg("authors", SKETCH_SIZE)).alias("authors"))


def region_author_overlap(daily: DataFrame) -> DataFrame:
    """Per year and two regions with uploads in it: estimated authors in either and in both.

    Each region has one merged summary a year, so the pairs are as few as the gazetteer's regions allow.
    """
    yearly = daily.groupBy("year", "region").agg(F.theta_union_agg("authors", SKETCH_SIZE).alias("authors"))
    a, b = yearly.alias("a"), yearly.alias("b")
    pairs = a.join(b, (F.col("a.year") == F.col("b.year")) & (F.col("a.region") < F.col("b.region")))
    either = F.theta_union("a.authors", "b.authors", SKETCH_SIZE)
    return pairs.select(
        "a.year",
        F.col("a.region").alias("region_a"),
        F.col("b.region").alias("region_b"),
        F.theta_sketch_estimate(either).alias("authors_either"),
        F.theta_sketch_estimate(F.theta_intersection("a.authors", "b.authors")).alias("authors_both"),
    )
