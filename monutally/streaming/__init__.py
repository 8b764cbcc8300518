"""Structured Streaming jobs over upload feeds, with idempotent Parquet sinks."""

from monutally.streaming.jobs import (
    start_cumulative,
    start_daily_uploads,
    start_deduplicated_events,
    start_ingest,
    start_region_totals,
    start_top_n,
    start_windowed,
    start_windowed_top_n,
    state_summary,
)
from monutally.streaming.sinks import AppendOnce, ReplaceSnapshot, read_appended, read_snapshot

__all__ = [
    "AppendOnce",
    "ReplaceSnapshot",
    "read_appended",
    "read_snapshot",
    "start_cumulative",
    "start_daily_uploads",
    "start_deduplicated_events",
    "start_ingest",
    "start_region_totals",
    "start_top_n",
    "start_windowed",
    "start_windowed_top_n",
    "state_summary",
]
