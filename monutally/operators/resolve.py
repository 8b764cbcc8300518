"""Resolving catalogue place names to current settlement codes.

The catalogue knows a monument's legacy district (from its id) and a free-text place
name. The crosswalk lists, per legacy code, the current code and the unit's name. A
catalogue row resolves when its cleaned name equals exactly one crosswalk name within
its legacy district, and the current code's settlement exists in the gazetteer.
Ambiguous names are never guessed: a key listed by two crosswalk rows is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.functions import (
    adm1_from_id,
    clean_place_name,
    legacy_district_from_id,
    legacy_prefix,
    settlement_code,
)
from monutally.operators.gazetteer import settlement_codes, unit_names
from monutally.operators.skew import same_text
from monutally.scheme import DEFAULT_SCHEME, CodeScheme

CATALOGUE_OUTPUT = ("id", "name", "municipality", "image", "adm1", "legacy_district")
PROFILE_COLUMNS = ("koatuu_prefix", "name", "cnt", "katotth", "koatuu", "category")
RESOLVED_COLUMNS = ("id", "name", "image", "adm1", "katotth", "adm4", "municipality", "adm2", "adm3")


def derive_codes(
    monuments: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Catalogue rows with the region unit code and legacy district derived from the id.

    ``keep`` names further catalogue columns to carry along.
    """
    return monuments.select(
        *keep,
        "id",
        "name",
        "municipality",
        "image",
        adm1_from_id("id", scheme).alias("adm1"),
        legacy_district_from_id("id", scheme).alias("legacy_district"),
    )


def clean_place_names(monuments: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Each distinct non-null raw place name with its cleaned form."""
    raw = monuments.select(F.col("municipality").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", clean_place_name("raw", scheme).alias("cleaned"))


def clean_catalogue(monuments: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Derived codes with the place name cleaned; a null name stays null."""
    return derive_codes(monuments, scheme).withColumn("municipality", clean_place_name("municipality", scheme))


def key_profile(code_map: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Crosswalk rows per (legacy district prefix, name), with one representative row.

    ``cnt`` counts rows, exact repeats included. The representative is the smallest
    (katotth, koatuu, category) triple, so the result is deterministic.
    """
    smallest = F.min(F.struct("katotth", "koatuu", "category")).alias("rep")
    return (
        code_map.groupBy(legacy_prefix("koatuu", scheme).alias("koatuu_prefix"), "name")
        .agg(F.count(F.lit(1)).alias("cnt"), smallest)
        .select("koatuu_prefix", "name", "cnt", "rep.katotth", "rep.koatuu", "rep.category")
    )


def unique_keys(code_map: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Crosswalk keys listed by exactly one row: the keys used for resolution."""
    return key_profile(code_map, scheme).where(F.col("cnt") == 1).drop("cnt")


def ambiguous_keys(code_map: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Crosswalk keys listed by more than one row, never used for resolution."""
    return key_profile(code_map, scheme).where(F.col("cnt") > 1)


def unmapped_codes(monuments: DataFrame, code_map: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Catalogue rows whose derived legacy district code is not a crosswalk legacy code.

    A null id gives a null code, which matches nothing, so such rows are reported too.
    """
    legacy_codes = code_map.select(F.col("koatuu").alias("legacy_code")).where(F.col("legacy_code").isNotNull())
    return derive_codes(monuments, scheme).join(
        legacy_codes, F.col("legacy_district") == F.col("legacy_code"), "left_anti"
    )


def _keys(code_map: DataFrame, scheme: CodeScheme) -> DataFrame:
    return unique_keys(code_map, scheme).select(
        F.col("koatuu_prefix").alias("key_prefix"), F.col("name").alias("key_name"), "katotth"
    )


def _names_key(cleaned: str, scheme: CodeScheme) -> Column:
    """Join condition: a catalogue row's district and cleaned place name are those of a crosswalk key."""
    same_district = legacy_prefix("legacy_district", scheme) == F.col("key_prefix")
    return same_district & same_text(F.col(cleaned), F.col("key_name"))


def name_matches(monuments: DataFrame, code_map: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Cleaned catalogue rows paired with the unambiguous crosswalk key of their district.

    Keys are unique per (prefix, name), so a catalogue row gives at most one row.
    """
    matched = clean_catalogue(monuments, scheme).join(_keys(code_map, scheme), _names_key("municipality", scheme))
    return matched.select("id", "name", "image", "adm1", "katotth")


def resolve_with_legacy(
    monuments: DataFrame,
    code_map: DataFrame,
    places: DataFrame,
    lang: str = "EN",
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Resolved catalogue rows that also keep their legacy district code.

    The keys meet their settlements first, so that the catalogue takes part in one join only.
    """
    settlements = unit_names(places, "ADM4", lang).select(
        F.col("code").alias("adm4"), F.col("name").alias("settlement_name")
    )
    places_of_keys = _keys(code_map, scheme).join(settlements, settlement_code("katotth", scheme) == F.col("adm4"))
    catalogue = clean_catalogue(monuments, scheme).withColumnRenamed("municipality", "cleaned")
    return catalogue.join(places_of_keys, _names_key("cleaned", scheme)).select(
        "id",
        "name",
        "image",
        "adm1",
        "katotth",
        "adm4",
        F.col("settlement_name").alias("municipality"),
        F.substring("adm4", 1, scheme.code_length("ADM2")).alias("adm2"),
        F.substring("adm4", 1, scheme.code_length("ADM3")).alias("adm3"),
        "legacy_district",
    )


def resolve_places(
    monuments: DataFrame,
    code_map: DataFrame,
    places: DataFrame,
    lang: str = "EN",
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """The resolved catalogue: current settlement, community and district codes.

    ``municipality`` becomes the gazetteer's settlement name in ``lang``; a settlement
    spelt two ways gives two rows. ``adm1`` still comes from the monument id.
    """
    return resolve_with_legacy(monuments, code_map, places, lang, scheme).select(*RESOLVED_COLUMNS)


def unknown_names(monuments: DataFrame, profile: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME) -> DataFrame:
    """Distinct (legacy_prefix, cleaned) of catalogue rows whose place name is no crosswalk key of their district.

    ``profile`` is a key profile of the crosswalk. Rows without an id or a place name are left out.
    """
    rows = derive_codes(monuments.where(F.col("id").isNotNull() & F.col("municipality").isNotNull()), scheme)
    names = rows.select(
        legacy_prefix("legacy_district", scheme).alias("legacy_prefix"),
        clean_place_name("municipality", scheme).alias("cleaned"),
    ).distinct()
    keys = profile.select(F.col("koatuu_prefix").alias("key_prefix"), F.col("name").alias("key_name"))
    known = (F.col("legacy_prefix") == F.col("key_prefix")) & (F.col("cleaned") == F.col("key_name"))
    return names.join(keys, known, "left_anti")


def resolution_status(
    monuments: DataFrame,
    code_map: DataFrame,
    places: DataFrame,
    scheme: CodeScheme = DEFAULT_SCHEME,
    profile: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every catalogue row with its cleaned name, its settlement if it resolves, and if not, why.

    ``reason`` is the first that applies: no_id, no_place, ambiguous_name, unknown_name,
    no_settlement; it is null for a row that resolves. A row counts once even when its
    settlement has two spellings. ``profile`` is a key profile of ``code_map`` already
    built by the caller, so that one aggregation of the crosswalk can serve several uses.
    ``keep`` names further catalogue columns to carry along.
    """
    profile = profile if profile is not None else key_profile(code_map, scheme)
    is_settled = (F.col("cnt") == 1) & (settlement_code("katotth", scheme) == F.col("adm4_code"))
    keys = profile.join(settlement_codes(places), is_settled, "left").select(
        F.col("koatuu_prefix").alias("key_prefix"),
        F.col("name").alias("key_name"),
        F.col("cnt").alias("key_rows"),
        "adm4_code",
    )
    rows = derive_codes(monuments, scheme, keep).withColumn("cleaned", clean_place_name("municipality", scheme))
    reason = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("municipality").isNull(), "no_place")
        .when(F.col("key_rows") > 1, "ambiguous_name")
        .when(F.col("key_rows").isNull(), "unknown_name")
        .when(F.col("adm4_code").isNull(), "no_settlement")
    )
    return rows.join(keys, _names_key("cleaned", scheme), "left").select(
        *keep,
        "id",
        "name",
        "municipality",
        "cleaned",
        "image",
        "adm1",
        "legacy_district",
        F.when(reason.isNull(), F.col("adm4_code")).alias("adm4"),
        reason.alias("reason"),
    )
