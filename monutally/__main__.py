"""Command line: run a named report, the coverage job, or a streaming job.

    python -m monutally report coverage_by_region TABLES_DIR [--out PATH] [--show N]
    python -m monutally unit-report count|pictured|coverage TABLES_DIR [--level ADM2] [--lang UK]
    python -m monutally coverage-job TABLES_DIR RESOLVED_OUT [--level ADM1] [--lang EN]
    python -m monutally stream KIND INPUT_DIR OUT CHECKPOINT [--places PLACES] [--exact] [--every '1 minute']

KIND is windowed, cumulative, top-n, windowed-top-n (leaderboards; they need --places),
region-totals, daily, ingest or dedup.

TABLES_DIR holds places, code_map, monuments and uploads as .parquet or .csv. The
session comes from spark-submit; run locally, it uses all local cores.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from monutally.operators import reports
from monutally.operators.gazetteer import unit_names
from monutally.plans import batch, jobs
from monutally.session import RECOMMENDED_SETTINGS
from monutally.sources import read_gazetteer, write_table
from monutally import streaming

SOURCES = {"monuments", "code_map", "places", "uploads", "region_names", "read_catalogue_all_columns"}


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and name not in SOURCES
    )


def session(ui: bool = False) -> SparkSession:
    builder = SparkSession.builder.appName("monutally").config("spark.ui.enabled", "true" if ui else "false")
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Streaming jobs by command-line name; the leaderboards label regions and need --places.
STREAM_KINDS = {
    "windowed": True,
    "cumulative": True,
    "top-n": True,
    "windowed-top-n": True,
    "region-totals": False,
    "daily": False,
    "ingest": False,
    "dedup": False,
}


def start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the streaming job named by ``args.kind`` with the command line's options."""
    trigger = dict(
        available_now=args.every is None,
        processing_time=args.every,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    paths = (args.input_dir,)
    outputs = (args.output, args.checkpoint)
    if not STREAM_KINDS[args.kind]:
        start = {
            "region-totals": streaming.start_region_totals,
            "daily": streaming.start_daily_uploads,
            "ingest": streaming.start_ingest,
            "dedup": streaming.start_deduplicated_events,
        }[args.kind]
        return start(spark, *paths, *outputs, **trigger)
    if not args.places:
        raise SystemExit(f"stream {args.kind} needs --places for the region names")
    names = unit_names(read_gazetteer(spark, args.places), "ADM1", "EN")
    if args.kind == "windowed":
        return streaming.start_windowed(
            spark,
            *paths,
            names,
            *outputs,
            window=args.window,
            delay=args.delay,
            exact=args.exact,
            preview_rows=args.preview,
            **trigger,
        )
    if args.kind == "cumulative":
        return streaming.start_cumulative(
            spark, *paths, names, *outputs, exact=args.exact, preview_rows=args.preview, **trigger
        )
    if args.kind == "top-n":
        return streaming.start_top_n(spark, *paths, names, *outputs, n=args.n, **trigger)
    return streaming.start_windowed_top_n(
        spark, *paths, names, *outputs, n=args.n, window=args.window, delay=args.delay, exact=True, **trigger
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="monutally", description=__doc__.split("\n")[0])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run a named report over a folder of tables")
    report.add_argument("name", choices=report_names())
    report.add_argument("tables_dir")
    report.add_argument("--out", help="write the report as Parquet here (fails if it exists)")
    report.add_argument("--show", type=int, default=20, help="rows to print when not writing")

    unit = sub.add_parser("unit-report", help="resolved monuments per unit at any level, in either language")
    unit.add_argument("measure", choices=["count", "pictured", "coverage"])
    unit.add_argument("tables_dir")
    unit.add_argument("--level", default="ADM1")
    unit.add_argument("--lang", default="EN")
    unit.add_argument("--out", help="write the report as Parquet here (fails if it exists)")
    unit.add_argument("--show", type=int, default=30)

    coverage = sub.add_parser("coverage-job", help="resolve the catalogue, write it, print coverage")
    coverage.add_argument("tables_dir")
    coverage.add_argument("resolved_out")
    coverage.add_argument("--level", default="ADM1")
    coverage.add_argument("--lang", default="EN")
    coverage.add_argument("--partition-by", nargs="*", default=[], help="columns to partition the written table by")

    stream = sub.add_parser("stream", help="run a streaming job over a folder of upload CSV files")
    stream.add_argument("kind", choices=sorted(STREAM_KINDS))
    stream.add_argument("input_dir")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    stream.add_argument("--places", help="gazetteer table, for the region names of the leaderboards")
    stream.add_argument("--n", type=int, default=20, help="rows or ranks kept by the top-n jobs")
    stream.add_argument(
        "--max-files-per-trigger", type=int, help="read at most this many new files per micro-batch, to replay gradually"
    )
    stream.add_argument("--exact", action="store_true", help="exact distinct counts instead of estimates")
    stream.add_argument("--window", default="31 days")
    stream.add_argument("--delay", default="1 day")
    stream.add_argument("--every", help="processing-time trigger; without it, process what is there and stop")
    stream.add_argument("--preview", type=int, default=20, help="rows of each batch to print")

    args = parser.parse_args(argv)
    spark = session(args.ui)
    if args.command == "report":
        df = getattr(batch, args.name)(spark, args.tables_dir)
        if args.out:
            write_table(df, args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "unit-report":
        resolved = batch.resolved_catalogue(spark, args.tables_dir, args.lang)
        places = batch.places(spark, args.tables_dir)
        if args.measure == "coverage":
            df = reports.coverage_by_unit(resolved, places, args.level, args.lang)
        else:
            df = reports.count_by_unit(resolved, places, args.level, args.lang, pictured_only=args.measure == "pictured")
        if args.out:
            write_table(df, args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "coverage-job":
        report_df = jobs.coverage_job(
            spark,
            batch.monuments(spark, args.tables_dir),
            batch.code_map(spark, args.tables_dir),
            batch.places(spark, args.tables_dir),
            args.resolved_out,
            level=args.level,
            lang=args.lang,
            partition_by=tuple(args.partition_by),
        )
        report_df.show(30, truncate=False)
    else:
        query = start_stream(spark, args)
        query.awaitTermination()


if __name__ == "__main__":
    main()
