"""Event-time parsing and UTC calendar fields, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted upload time text: date, 'T' or space, time, optional fraction, optional zone.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

SECONDS_PER_DAY = 86400


def parse_upload_time(text: Column | str) -> Column:
    """ISO-8601 upload time as a timestamp; null for null, empty or unreadable text.

    Text without a zone is read as UTC whatever the session time zone is. Impossible
    dates and times (month 13, 30 February, hour 25) give null rather than an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    zoned = F.when(c.rlike(ZONE_SUFFIX_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.try_to_timestamp(F.when(c.rlike(ISO_TIMESTAMP_PATTERN), zoned))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))
