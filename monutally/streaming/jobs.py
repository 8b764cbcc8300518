"""Streaming jobs over a directory of upload CSV files.

Every job reads the feed with the fixed 15-column positional schema, normalises it to
upload events, keeps its state in ``checkpoint_path`` (so a restart on the same folder
resumes where the last committed batch ended) and writes Parquet through an idempotent
sink. Each returns the started ``StreamingQuery``; pass ``available_now=True`` to process
what is in the directory and stop, or a ``processing_time`` such as '1 minute'.

State and its growth:

- windowed jobs evict a window's state once the watermark passes its end;
- cumulative jobs keep state for the whole feed; the default estimated counts hold one
  fixed-size sketch per (author, region), the exact ones one entry per distinct
  (author, region, monument), spread over partitions by its hash;
- exact distinct counts never keep a growing set per group: a value is remembered once
  per (group, value) by streaming deduplication and the group holds counters.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monutally.operators import leaderboards
from monutally.operators.nearby import unpictured_ids
from monutally.operators.tours import DEFAULT_PAUSE, photo_tours
from monutally.operators.uploads import upload_events
from monutally.sources.tables import BROKEN_RECORD, read_upload_records, read_upload_stream
from monutally.streaming.sinks import AppendOnce, AppendParts, ReplaceSnapshot

MERGE_TOURS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _start(
    df: DataFrame,
    mode: str,
    sink,
    checkpoint_path: str,
    name: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    if hasattr(sink, "prepare"):
        sink.prepare(df)
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    # One checkpoint serves one running query, so its folder name keeps query names unique.
    writer = writer.queryName(f"{name}:{os.path.basename(checkpoint_path.rstrip('/'))}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _events(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return upload_events(read_upload_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger))


def start_windowed(
    spark: SparkSession,
    input_dir: str,
    region_names: DataFrame,
    output_path: str,
    checkpoint_path: str,
    window: str = leaderboards.DEFAULT_WINDOW,
    delay: str = leaderboards.DEFAULT_DELAY,
    exact: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    preview_rows: int = 0,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Windowed leaderboard, each window appended once when the watermark closes it.

    Rows arriving for a window that is already closed are dropped. Each batch is written
    in order of its counts, the largest first. ``preview_rows``
    prints each batch's leading rows by count on the console. ``sink`` replaces the
    default append sink on ``output_path`` with another batch function.
    """
    events = _events(spark, input_dir, max_files_per_trigger)
    board = leaderboards.windowed(events, region_names, window=window, delay=delay, exact=exact)
    if sink is None:
        sink = AppendOnce(
            output_path, order=[F.desc("monuments_pictured")], preview_rows=preview_rows, sort_output=True
        )
    return _start(board, "append", sink, checkpoint_path, "windowed_leaderboard", available_now, processing_time)


def start_windowed_top_n(
    spark: SparkSession,
    input_dir: str,
    region_names: DataFrame,
    output_path: str,
    checkpoint_path: str,
    n: int = 3,
    window: str = leaderboards.DEFAULT_WINDOW,
    delay: str = leaderboards.DEFAULT_DELAY,
    exact: bool = True,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The first ``n`` ranks of each closed window of the windowed leaderboard, appended
    once per window. Each batch holds whole windows, so ranking a batch ranks its windows."""
    sink = AppendOnce(
        output_path,
        order=[F.col("window.start"), F.col("rank")],
        shape=lambda batch: leaderboards.top_n_per_window(batch, n),
    )
    return start_windowed(
        spark,
        input_dir,
        region_names,
        output_path,
        checkpoint_path,
        window=window,
        delay=delay,
        exact=exact,
        available_now=available_now,
        processing_time=processing_time,
        max_files_per_trigger=max_files_per_trigger,
        sink=sink,
    )


def start_cumulative(
    spark: SparkSession,
    input_dir: str,
    region_names: DataFrame,
    output_path: str,
    checkpoint_path: str,
    exact: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    preview_rows: int = 0,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Running leaderboard over the whole feed; the table is replaced after each batch.

    No watermark: state is never evicted and rows with unreadable times count.
    ``preview_rows`` prints the first rows of each batch's leaderboard. ``sink`` replaces
    the default snapshot sink on ``output_path`` with another batch function.
    """
    events = _events(spark, input_dir, max_files_per_trigger)
    if exact:
        board = leaderboards.cumulative_exact_stream(events, region_names)
    else:
        board = leaderboards.cumulative(events, region_names, exact=False)
    sink = sink or ReplaceSnapshot(output_path, preview_rows=preview_rows)
    return _start(board, "complete", sink, checkpoint_path, "cumulative_leaderboard", available_now, processing_time)


def start_top_n(
    spark: SparkSession,
    input_dir: str,
    region_names: DataFrame,
    output_path: str,
    checkpoint_path: str,
    n: int = 20,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Snapshot of the first ``n`` rows of the exact cumulative leaderboard, per batch."""
    events = _events(spark, input_dir, max_files_per_trigger)
    board = leaderboards.cumulative_exact_stream(events, region_names)
    sink = ReplaceSnapshot(output_path, shape=lambda batch: leaderboards.leaderboard_top_n(batch, n))
    return _start(board, "complete", sink, checkpoint_path, "leaderboard_top_n", available_now, processing_time)


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the feed's upload events to a table, each file's events exactly once."""
    events = _events(spark, input_dir, max_files_per_trigger)
    return _start(
        events, "append", AppendOnce(output_path), checkpoint_path, "upload_ingest", available_now, processing_time
    )


def start_newly_pictured(
    spark: SparkSession,
    input_dir: str,
    monuments: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each catalogue monument without a picture once, when its first upload arrives.

    Columns: monument, region and the page_id of an upload that shows it. ``monuments`` is the
    catalogue; an id with a picture in any of its rows is not reported, and ids compare exactly.
    Uploads of other monuments are dropped before the state, which therefore remembers at most
    one entry per catalogue id, across batches and restarts.
    """
    feed = read_upload_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    wanted = unpictured_ids(monuments).withColumnRenamed("id", "monument")
    events = upload_events(feed, keep=("page_id",)).select("monument", "region", "page_id")
    firsts = events.join(wanted, "monument", "left_semi").dropDuplicates(["monument"])
    return _start(
        firsts, "append", AppendOnce(output_path), checkpoint_path, "newly_pictured", available_now, processing_time
    )


def start_photo_tours(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    pause: str = DEFAULT_PAUSE,
    delay: str = leaderboards.DEFAULT_DELAY,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each author's photo tours, every one once, when it is over: ``pause`` after its last upload and ``delay``
    behind the latest upload of anyone. Unfinished tours stay in the checkpoint."""
    tours = photo_tours(_events(spark, input_dir, max_files_per_trigger), pause, delay)
    sink = AppendOnce(output_path, shape=lambda batch: batch.where(F.col("author").isNotNull()))
    # A busy author's events become few tours before they meet in one task. The query keeps the setting it starts with.
    before = spark.conf.get(MERGE_TOURS_EARLY)
    spark.conf.set(MERGE_TOURS_EARLY, "true")
    try:
        return _start(tours, "append", sink, checkpoint_path, "photo_tours", available_now, processing_time)
    finally:
        spark.conf.set(MERGE_TOURS_EARLY, before)


def start_quarantined_ingest(
    spark: SparkSession,
    input_dir: str,
    accepted_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the feed's sound records to one table and the full text of broken ones, in the column ``record``, to
    another, each exactly once. A record is broken if it does not have exactly the feed's fields."""
    records = read_upload_records(spark, input_dir, max_files_per_trigger)
    broken = F.col(BROKEN_RECORD).isNotNull()
    sink = AppendParts(
        {
            accepted_path: lambda batch: batch.where(~broken).drop(BROKEN_RECORD),
            quarantine_path: lambda batch: batch.where(broken).select(BROKEN_RECORD),
        }
    )
    return _start(records, "append", sink, checkpoint_path, "quarantined_ingest", available_now, processing_time)


def start_deduplicated_events(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append upload events, keeping a feed row whose page id was seen before only once.

    Seen page ids live in the checkpointed state, one entry per file page, so repeats
    are recognised across batches and restarts. By default they are kept for the life of
    the checkpoint. ``forget_after`` (for example '1 day') bounds that state when
    repeats are known to arrive close together: a page id is forgotten once that long
    has passed since it arrived, measured by the micro-batch clock.
    """
    feed = read_upload_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    if forget_after is None:
        firsts = feed.dropDuplicates(["page_id"])
    else:
        arrived = feed.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", forget_after)
        firsts = arrived.dropDuplicatesWithinWatermark(["page_id"]).drop("arrived")
    events = upload_events(firsts, keep=("page_id",))
    return _start(
        events,
        "append",
        AppendOnce(output_path),
        checkpoint_path,
        "deduplicated_events",
        available_now,
        processing_time,
    )


def _distinct_and_event_counts(events: DataFrame, keys: list, distinct: dict[str, str]) -> DataFrame:
    """Per ``keys``: events (repeats included) and the distinct non-null values of each
    column in ``distinct`` (output name -> event column), for a stream.

    Streams cannot count distinct values directly, and a per-group set would grow with
    the group. Instead each (group, kind, value) is kept once by streaming deduplication,
    whose state is spread over partitions by hash, and unioned with one untagged row per
    event; the aggregation then holds only counters per group.
    """
    tagged = F.explode(
        F.array(*[F.struct(F.lit(name).alias("kind"), F.col(column).alias("value")) for name, column in distinct.items()])
    )
    firsts = (
        events.select(*keys, tagged.alias("t"))
        .select(*keys, "t.kind", "t.value")
        .where(F.col("value").isNotNull())
        .dropDuplicates([*keys, "kind", "value"])
    )
    every = events.select(*keys, F.lit("events").alias("kind"), F.lit(None).cast("string").alias("value"))
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in ("events", *distinct)]
    return firsts.unionByName(every).groupBy(*keys).agg(*counts)


def start_region_totals(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running totals per region code: distinct monuments, distinct authors, events."""
    events = _events(spark, input_dir, max_files_per_trigger)
    totals = _distinct_and_event_counts(events, ["region"], {"monuments": "monument", "authors": "author"}).select(
        "region", "monuments", "authors", "events"
    )
    return _start(
        totals, "complete", ReplaceSnapshot(output_path), checkpoint_path, "region_totals", available_now, processing_time
    )


def start_daily_uploads(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    delay: str = "1 day",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Events and distinct monuments per (UTC day, region code), each day appended once
    when the watermark closes it; rows with unreadable times are left out."""
    events = (
        _events(spark, input_dir, max_files_per_trigger)
        .where(F.col("upload_date_ts").isNotNull())
        .withWatermark("upload_date_ts", delay)
        .withColumn("window", F.window("upload_date_ts", "1 day"))
    )
    daily = _distinct_and_event_counts(events, ["window", "region"], {"monuments": "monument"}).select(
        "window", "region", "events", "monuments"
    )
    return _start(
        daily, "append", AppendOnce(output_path), checkpoint_path, "daily_uploads", available_now, processing_time
    )


def state_summary(query: StreamingQuery) -> list[dict]:
    """Per stateful operator of a query's last micro-batch: rows held, rows removed by
    the watermark, memory used and late rows dropped, for watching state growth."""
    progress = query.lastProgress or {}
    return [
        {
            "operator": op.get("operatorName"),
            "rows_total": op.get("numRowsTotal"),
            "rows_removed": op.get("numRowsRemoved"),
            "memory_bytes": op.get("memoryUsedBytes"),
            "late_rows_dropped": op.get("numRowsDroppedByWatermark"),
        }
        for op in progress.get("stateOperators", [])
    ]
