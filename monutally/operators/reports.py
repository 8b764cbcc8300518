"""Counts and picture coverage of resolved monuments per administrative unit.

Totals are aggregated before they are labelled, so the label join sees one row per
unit instead of one per monument. A unit whose code has no name in the gazetteer is
left out, and a code spelt two ways gives two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.operators.broadcast import bounded_broadcast
from monutally.operators.gazetteer import all_unit_names, unit_names
from monutally.scheme import DEFAULT_SCHEME, LANGUAGES, LEVELS, CodeScheme, check_language, check_level


def unit_code(level: str, scheme: CodeScheme = DEFAULT_SCHEME) -> Column:
    """A resolved row's unit code at ``level``.

    ADM0 is the country prefix of ``adm1``; ADM1 is ``adm1``, which comes from the
    monument id; ADM2-ADM4 are the current codes of the resolved settlement.
    """
    level = check_level(level)
    if level == "ADM0":
        return F.substring("adm1", 1, scheme.code_length("ADM0"))
    return F.col(level.lower())


def _label(totals: DataFrame, places: DataFrame, level: str, lang: str) -> DataFrame:
    names = unit_names(places, level, lang)
    if level in ("ADM0", "ADM1"):
        names = bounded_broadcast(names)
    return totals.join(names, totals["unit"] == names["code"], "inner")


def count_by_unit(
    resolved: DataFrame,
    places: DataFrame,
    level: str = "ADM1",
    lang: str = "EN",
    pictured_only: bool = False,
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Resolved rows per unit (only pictured rows if ``pictured_only``): code, name, count.

    Sorted by count, descending.
    """
    level, lang = check_level(level), check_language(lang)
    rows = resolved.where(F.col("image").isNotNull()) if pictured_only else resolved
    totals = rows.groupBy(unit_code(level, scheme).alias("unit")).agg(F.count(F.lit(1)).alias("count"))
    return _label(totals, places, level, lang).select("code", "name", "count").orderBy(F.desc("count"))


def coverage_by_unit(
    resolved: DataFrame,
    places: DataFrame,
    level: str = "ADM1",
    lang: str = "EN",
    scheme: CodeScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Per unit: all resolved rows, part with a picture, and percentage = 100 * part / all.

    One aggregation pass gives both counts; a unit with no picture shows 0 and 0.0.
    Sorted by percentage, descending.
    """
    level, lang = check_level(level), check_language(lang)
    totals = resolved.groupBy(unit_code(level, scheme).alias("unit")).agg(
        F.count(F.lit(1)).alias("all"), F.count("image").alias("part")
    )
    return (
        _label(totals, places, level, lang)
        .select("code", "name", "all", "part", (F.lit(100.0) * F.col("part") / F.col("all")).alias("percentage"))
        .orderBy(F.desc("percentage"))
    )


def top_rows(report: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """First ``n`` rows of a report under a total order (a distributed top-k)."""
    return report.orderBy(*order).limit(n)


def coverage_top_regions(coverage: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` regions of a coverage report, ties broken by code then name."""
    order = [F.desc("percentage"), F.asc_nulls_last("code"), F.asc_nulls_last("name")]
    return top_rows(coverage, n, order)


def coverage_all_units(
    matches: DataFrame, places: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Coverage at every level and in both languages, in one table.

    ``matches`` are the name matches (id, image, adm1, katotth). The resolved catalogue
    in language G has one row per match and spelling of its settlement in G, so the
    matches are first totalled per (adm1, settlement) and the totals multiplied by the
    number of spellings; every level is then a roll-up of those few rows, and the
    monument-sized input is aggregated once.
    """
    adm4_len = scheme.code_length("ADM4")
    per_settlement = matches.groupBy("adm1", F.substring("katotth", 1, adm4_len).alias("adm4")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("image").alias("pictured")
    )
    spellings = (
        places.select(
            F.col("adm4_pcode").alias("code"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(lang).alias("lang"), F.col(f"adm4_{lang.lower()}").alias("name"))
                        for lang in LANGUAGES
                    ]
                )
            ).alias("s"),
        )
        .select("code", "s.lang", "s.name")
        .distinct()
        .groupBy("code", "lang")
        .agg(F.count(F.lit(1)).alias("spellings"))
    )
    weighted = per_settlement.join(spellings, per_settlement["adm4"] == spellings["code"], "inner").select(
        "adm1",
        "adm4",
        "lang",
        (F.col("rows") * F.col("spellings")).alias("rows"),
        (F.col("pictured") * F.col("spellings")).alias("pictured"),
    )
    units = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                (
                    F.substring("adm1", 1, scheme.code_length("ADM0"))
                    if level == "ADM0"
                    else F.col("adm1")
                    if level == "ADM1"
                    else F.substring("adm4", 1, scheme.code_length(level))
                ).alias("code"),
            )
            for level in LEVELS
        ]
    )
    totals = (
        weighted.select("lang", "rows", "pictured", F.explode(units).alias("u"))
        .groupBy("u.level", "lang", "u.code")
        .agg(F.sum("rows").alias("all"), F.sum("pictured").alias("part"))
    )
    names = all_unit_names(places)
    return totals.join(names, ["level", "lang", "code"], "inner").select(
        "level",
        "lang",
        "code",
        "name",
        "all",
        "part",
        (F.lit(100.0) * F.col("part") / F.col("all")).alias("percentage"),
    )


def coverage_by_settlement_type(
    matches: DataFrame, places: DataFrame, scheme: CodeScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Picture coverage per (region unit code, gazetteer settlement type).

    ``matches`` are the name matches (id, image, adm1, katotth). Each match whose
    settlement is in the gazetteer counts once; the gazetteer has one row per settlement
    code. Columns: adm1, settlement_type, all, part, percentage.
    """
    settlements = places.select(F.col("adm4_pcode").alias("adm4"), "settlement_type")
    per_settlement = matches.groupBy(
        "adm1", F.substring("katotth", 1, scheme.code_length("ADM4")).alias("adm4")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count("image").alias("pictured"))
    totals = (
        per_settlement.join(settlements, "adm4", "inner")
        .groupBy("adm1", "settlement_type")
        .agg(F.sum("rows").alias("all"), F.sum("pictured").alias("part"))
    )
    return totals.withColumn("percentage", F.lit(100.0) * F.col("part") / F.col("all"))
