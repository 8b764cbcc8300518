"""Readers for the four project tables and writers for result tables."""

from monutally.sources.tables import (
    CSV_OPTIONS,
    read_catalogue,
    read_crosswalk,
    read_gazetteer,
    read_table,
    read_uploads,
    read_upload_stream,
    write_table,
)

__all__ = [
    "CSV_OPTIONS",
    "read_catalogue",
    "read_crosswalk",
    "read_gazetteer",
    "read_table",
    "read_upload_stream",
    "read_uploads",
    "write_table",
]
