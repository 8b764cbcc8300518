"""Name dimensions of administrative units, built from the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.scheme import LANGUAGES, LEVELS, check_language, check_level


def unit_names(places: DataFrame, level: str = "ADM1", lang: str = "EN", sort_by_code: bool = False) -> DataFrame:
    """Distinct (code, name) pairs of one level in one language.

    Pairs compare exactly, so a code spelt two ways gives two rows and a null name is a
    value of its own. ``sort_by_code`` orders the pairs for display; joins do not need it.
    """
    level, lang = check_level(level), check_language(lang)
    prefix = level.lower()
    names = places.select(
        F.col(f"{prefix}_pcode").alias("code"), F.col(f"{prefix}_{lang.lower()}").alias("name")
    ).distinct()
    return names.orderBy("code", "name") if sort_by_code else names


def all_unit_names(places: DataFrame) -> DataFrame:
    """Distinct (level, lang, code, name) rows for every level and language, in one pass."""
    pairs = [
        F.struct(
            F.lit(level).alias("level"),
            F.lit(lang).alias("lang"),
            F.col(f"{level.lower()}_pcode").alias("code"),
            F.col(f"{level.lower()}_{lang.lower()}").alias("name"),
        )
        for level in LEVELS
        for lang in LANGUAGES
    ]
    return places.select(F.explode(F.array(*pairs)).alias("u")).select("u.*").distinct()


def settlement_codes(places: DataFrame) -> DataFrame:
    """Distinct settlement codes of the gazetteer, as column ``adm4_code``."""
    return places.select(F.col("adm4_pcode").alias("adm4_code")).where(F.col("adm4_code").isNotNull()).distinct()
