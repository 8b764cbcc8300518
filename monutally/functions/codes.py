"""Territorial codes derived from monument ids and current codes.

A monument id is ``RR-DDD-NNNN``: legacy region, legacy district, serial. Characters are
taken by position with no validation, so a malformed id gives whatever its characters
give and a null id gives null codes; ``valid_monument_id`` is the separate check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monutally.scheme import DEFAULT_SCHEME, CodeScheme

# Whole-string shape of a well-formed monument id, ASCII digits only.
MONUMENT_ID_PATTERN = r"^[0-9]{2}-[0-9]{3}-[0-9]{4,}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def adm1_from_id(monument_id: Column | str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """Region unit code: the country prefix followed by the id's first two characters."""
    return F.concat(F.lit(scheme.country), F.substring(_col(monument_id), 1, 2))


def legacy_district_from_id(monument_id: Column | str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """Ten-character legacy district code ``RR DDD 00000``.

    City-regions have no districts in the legacy system, so their district part is 000.
    """
    c = _col(monument_id)
    region = F.substring(c, 1, 2)
    district = F.when(region.isin(*scheme.city_regions), F.lit("000")).otherwise(F.substring(c, 4, 3))
    return F.concat(region, district, F.lit("00000"))


def legacy_prefix(legacy_code: Column | str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """Leading characters of a legacy code that identify its district."""
    return F.substring(_col(legacy_code), 1, scheme.legacy_district_prefix)


def settlement_code(current_code: Column | str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """Gazetteer settlement code: the settlement-length prefix of a current code."""
    return F.substring(_col(current_code), 1, scheme.code_length("ADM4"))


def region_of(monument: Column | str) -> Column:
    """Leading ASCII digits of a monument id, or '' when it starts with anything else."""
    return F.regexp_extract(_col(monument), r"^([0-9]+)", 1)


def valid_monument_id(monument_id: Column | str) -> Column:
    """True when the id is exactly RR-DDD-NNNN (4 or more serial digits); null for null."""
    return _col(monument_id).rlike(MONUMENT_ID_PATTERN)
