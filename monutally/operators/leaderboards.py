"""Contributor leaderboards: distinct monuments pictured per author and region.

The same functions build batch results and streaming queries. Distinct counts are
exact by default here; ``exact=False`` gives an HLL sketch estimate (relative standard
deviation 0.05, exact for small sets) whose state has a fixed size per group, the choice
for unbounded streams. Region labels join after the aggregation, so an unknown region stays
a row of its own with a null name, and the region code itself is not output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monutally.functions import estimated_count_distinct
from monutally.operators.broadcast import bounded_broadcast
from monutally.scheme import DEFAULT_SCHEME, CodeScheme

RELATIVE_SD = 0.05
DEFAULT_WINDOW = "31 days"
DEFAULT_DELAY = "1 day"


def distinct_monuments(exact: bool) -> F.Column:
    """``monuments_pictured``: the exact distinct count of monument strings, or its sketch estimate."""
    if exact:
        return F.count_distinct("monument").alias("monuments_pictured")
    return estimated_count_distinct("monument", RELATIVE_SD).alias("monuments_pictured")


def label_regions(totals: DataFrame, region_names: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Left-join region names on country prefix + region code; drops the code."""
    names = bounded_broadcast(region_names.select(F.col("code").alias("name_code"), F.col("name").alias("region_name")))
    cond = F.concat(F.lit(scheme.country), F.col("region")) == F.col("name_code")
    return totals.join(names, cond, "left").drop("name_code", "region")


def cumulative(
    events: DataFrame, region_names: DataFrame, exact: bool = True, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Distinct monuments per (author, region) over all events, null times included.

    Columns: author, region_name, monuments_pictured; sorted by the count, descending.
    A streaming input gives a query for complete output mode.
    """
    totals = events.groupBy("author", "region").agg(distinct_monuments(exact))
    return (
        label_regions(totals, region_names, scheme)
        .select("author", "region_name", "monuments_pictured")
        .orderBy(F.desc("monuments_pictured"))
    )


def cumulative_exact_stream(
    events: DataFrame, region_names: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Exact cumulative leaderboard for a stream, for complete output mode.

    Streams cannot count distinct values directly, so each (author, region, monument) is
    kept once by streaming deduplication and then counted. State is one entry per
    distinct triple, spread over partitions by its hash, instead of one ever-growing set
    per (author, region) that would sit in a single task for a prolific author.
    """
    firsts = events.dropDuplicates(["author", "region", "monument"])
    totals = firsts.groupBy("author", "region").agg(F.count(F.lit(1)).alias("monuments_pictured"))
    return (
        label_regions(totals, region_names, scheme)
        .select("author", "region_name", "monuments_pictured")
        .orderBy(F.desc("monuments_pictured"))
    )


def windowed(
    events: DataFrame,
    region_names: DataFrame,
    window: str = DEFAULT_WINDOW,
    delay: str | None = None,
    exact: bool = True,
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Distinct monuments per (tumbling event-time window, author, region).

    Windows are half-open and aligned to the Unix epoch; null times fall in no window.
    With ``delay`` the input gets a watermark, so a stream in append mode emits each
    window once, when the watermark passes its end, and drops later rows for it.
    Columns: window, author, region_name, monuments_pictured; unsorted.
    """
    timed = events.where(F.col("upload_date_ts").isNotNull())
    if delay is not None:
        timed = timed.withWatermark("upload_date_ts", delay)
    if exact and events.isStreaming:
        bucketed = timed.withColumn("window", F.window("upload_date_ts", window))
        firsts = bucketed.dropDuplicates(["window", "author", "region", "monument"])
        totals = firsts.groupBy("window", "author", "region").agg(F.count(F.lit(1)).alias("monuments_pictured"))
    else:
        totals = timed.groupBy(F.window("upload_date_ts", window).alias("window"), "author", "region").agg(
            distinct_monuments(exact)
        )
    return label_regions(totals, region_names, scheme).select("window", "author", "region_name", "monuments_pictured")


def closed_windows(
    leaderboard: DataFrame, events: DataFrame, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Rows of windows that a watermark of (latest event time - ``delay``) has closed.

    The latest event time is a scalar subquery, so the filter stays in the plan.
    """
    latest = events.select(F.max("upload_date_ts")).scalar()
    watermark = latest - F.expr(f"INTERVAL {delay}")
    return leaderboard.where(F.col("window.end") <= watermark)


def leaderboard_top_n(leaderboard: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` leaderboard rows: count descending, then author, then region name."""
    order = [F.desc("monuments_pictured"), F.asc_nulls_last("author"), F.asc_nulls_last("region_name")]
    return leaderboard.orderBy(*order).limit(n).select("author", "region_name", "monuments_pictured")


def top_k_with_ties(totals: DataFrame, group: str, measure: str, k: int) -> DataFrame:
    """Rows of ``totals`` whose rank within ``group`` by ``measure`` (descending) is at most
    ``k``, with ``rank`` = 1 + the number of rows of the group with a larger measure.

    The ranking runs on the histogram of measure values per group, which has one row per
    distinct value however many rows share it, so no task sorts a whole large group; the
    ranks up to ``k`` are then joined back to the rows.
    """
    histogram = totals.groupBy(group, measure).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.partitionBy(group).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        histogram.withColumn("rank", (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_rows")
    )
    return totals.join(ranks, [group, measure], "inner")


def top_authors_per_region(events: DataFrame, k: int = 10) -> DataFrame:
    """Per region code, authors ranked by distinct monuments; ties share a rank.

    Null authors and the empty region are left out.
    """
    totals = (
        events.where(F.col("author").isNotNull() & (F.col("region") != ""))
        .groupBy("region", "author")
        .agg(F.count_distinct("monument").alias("monuments_pictured"))
    )
    return top_k_with_ties(totals, "region", "monuments_pictured", k).select(
        "region", "author", "monuments_pictured", "rank"
    )


def top_monuments_per_region(events: DataFrame, k: int = 10) -> DataFrame:
    """Per region code, the monuments pictured by the most distinct authors, with rank.

    The empty region is left out and null authors are not counted; ties share a rank, so
    a region can give more than ``k`` rows. Columns: region, monument, authors, uploads,
    rank.
    """
    totals = (
        events.where(F.col("region") != "")
        .groupBy("region", "monument")
        .agg(F.count_distinct("author").alias("authors"), F.count(F.lit(1)).alias("uploads"))
    )
    return top_k_with_ties(totals, "region", "authors", k).select("region", "monument", "authors", "uploads", "rank")


def top_n_per_window(board: DataFrame, n: int = 3) -> DataFrame:
    """Rows of a windowed leaderboard whose rank within their window by count is at
    most ``n``; ties share a rank. Columns: window, rank, author, region_name,
    monuments_pictured."""
    ranked = top_k_with_ties(board, "window", "monuments_pictured", n)
    return ranked.select("window", "rank", "author", "region_name", "monuments_pictured")
