"""Column expressions: pure functions from Spark columns to Spark columns.

They compile to built-in Catalyst expressions, so they run inside whole-stage code
generation and can be pushed down or pruned like any other expression.
"""

from monutally.functions.codes import (
    adm1_from_id,
    legacy_district_from_id,
    legacy_prefix,
    region_of,
    settlement_code,
    valid_monument_id,
)
from monutally.functions.names import clean_place_name, fold_name
from monutally.functions.sketches import estimated_count_distinct
from monutally.functions.times import parse_upload_time, utc_date, utc_year

__all__ = [
    "adm1_from_id",
    "clean_place_name",
    "estimated_count_distinct",
    "fold_name",
    "legacy_district_from_id",
    "legacy_prefix",
    "parse_upload_time",
    "region_of",
    "settlement_code",
    "utc_date",
    "utc_year",
    "valid_monument_id",
]
