from collections import Counter

from pyspark.sql import functions as F

from monutally.operators import reports, resolve
from monutally.operators.gazetteer import all_unit_names, unit_names
from monutally.plans import batch
from monutally.scheme import LANGUAGES, LEVELS

CROSSWALK = "katotth string, koatuu string, category string, name string"
CATALOGUE = "id string, name string, municipality string, image string"


def places_df(spark, rows):
    cols = []
    for level in ("adm4", "adm3", "adm2", "adm1", "adm0"):
        cols += [f"{level}_pcode string", f"{level}_en string", f"{level}_uk string"]
    return spark.createDataFrame(rows, ", ".join(cols))


def place(adm4, en, uk):
    return (
        adm4, en, uk,
        adm4[:9], "Community", "Громада",
        adm4[:6], "District", "Район",
        adm4[:4], "Region " + adm4[2:4], "Область " + adm4[2:4],
        "UA", "Ukraine", "Україна",
    )


def test_profile_counts_repeats_and_picks_smallest(spark):
    code_map = spark.createDataFrame(
        [
            ("UA2", "5110100001", "C", "Зоря"),
            ("UA1", "5110100002", "C", "Зоря"),
            ("UA3", "5110100003", "C", "Лан"),
            ("UA3", "5110100003", "C", "Лан"),
            ("UA4", "5110100004", "C", "Сад"),
            ("UA5", None, "H", "Нова"),
        ],
        CROSSWALK,
    )
    profile = {(r.koatuu_prefix, r.name): (r.cnt, r.katotth) for r in resolve.key_profile(code_map).collect()}
    assert profile == {
        ("51101", "Зоря"): (2, "UA1"),
        ("51101", "Лан"): (2, "UA3"),
        ("51101", "Сад"): (1, "UA4"),
        (None, "Нова"): (1, "UA5"),
    }
    unique = {(r.koatuu_prefix, r.name) for r in resolve.unique_keys(code_map).collect()}
    ambiguous = {(r.koatuu_prefix, r.name) for r in resolve.ambiguous_keys(code_map).collect()}
    assert unique == {("51101", "Сад"), (None, "Нова")}
    assert unique | ambiguous == set(profile) and not unique & ambiguous


def test_resolution_and_reasons(spark):
    code_map = spark.createDataFrame(
        [
            ("UA51020030040050001", "5110100001", "C", "Сад"),
            ("UA51020030040060001", "5110100002", "C", "Лан"),
            ("UA51020030040060002", "5110100003", "C", "Лан"),
            ("UA51020030099990001", "5110100004", "C", "Гай"),
            ("UA51000000000000000", "5110100000", "P", "Район"),
        ],
        CROSSWALK,
    )
    places = places_df(spark, [place("UA5102003004", "Sad", "Сад"), place("UA5102003004", "Sad ", "Сад")])
    monuments = spark.createDataFrame(
        [
            ("51-101-0001", "A", "с. Сад", "a.jpg"),
            ("51-101-0002", "B", "[[Лан]]", None),
            ("51-101-0003", "C", "Гай", None),
            ("51-101-0004", "D", "Поле", None),
            ("51-101-0005", "E", None, None),
            (None, "F", "Сад", None),
            ("52-101-0001", "G", "Сад", None),
        ],
        CATALOGUE,
    )
    status = {r.name: r.reason for r in resolve.resolution_status(monuments, code_map, places).collect()}
    assert status == {
        "A": None,
        "B": "ambiguous_name",
        "C": "no_settlement",
        "D": "unknown_name",
        "E": "no_place",
        "F": "no_id",
        "G": "unknown_name",
    }
    resolved = resolve.resolve_places(monuments, code_map, places, "EN").collect()
    # One settlement spelt two ways in English gives two rows.
    assert sorted((r.id, r.municipality, r.adm2, r.adm3) for r in resolved) == [
        ("51-101-0001", "Sad", "UA5102", "UA5102003"),
        ("51-101-0001", "Sad ", "UA5102", "UA5102003"),
    ]
    unmapped = {r.name for r in resolve.unmapped_codes(monuments, code_map).collect()}
    assert unmapped == {"F", "G"}


def test_unit_names_distinct_pairs(spark):
    places = places_df(spark, [place("UA5102003004", "Sad", "Сад"), place("UA5102003005", None, "Лан")])
    adm4 = sorted(unit_names(places, "ADM4", "EN").collect(), key=lambda r: r.code)
    assert [tuple(r) for r in adm4] == [("UA5102003004", "Sad"), ("UA5102003005", None)]
    assert unit_names(places, "ADM0", "UK").collect()[0].name == "Україна"
    everything = all_unit_names(places)
    assert everything.count() == 2 * (1 + 1 + 1 + 1 + 2)


def test_coverage_agrees_with_counts(spark, tables):
    counts = {(r.code, r.name): r["count"] for r in batch.monuments_by_region(spark, tables).collect()}
    pictured = {(r.code, r.name): r["count"] for r in batch.pictured_by_region(spark, tables).collect()}
    coverage = batch.coverage_by_region(spark, tables).collect()
    assert len(coverage) == len(counts)
    for r in coverage:
        assert r["all"] == counts[(r.code, r.name)]
        assert r.part == pictured.get((r.code, r.name), 0)
        assert abs(r.percentage - 100.0 * r.part / r["all"]) < 1e-9
    percentages = [r.percentage for r in coverage]
    assert percentages == sorted(percentages, reverse=True)


def test_coverage_all_units_equals_per_level_reports(spark, tables):
    combined = Counter(tuple(r) for r in batch.coverage_by_unit(spark, tables).collect())
    separate = Counter()
    places = batch.places(spark, tables)
    for lang in LANGUAGES:
        resolved = batch.resolved_catalogue(spark, tables, lang)
        for level in LEVELS:
            for r in reports.coverage_by_unit(resolved, places, level, lang).collect():
                separate[(level, lang) + tuple(r)] += 1
    assert combined == separate


def test_resolution_rate_counts_each_row_once(spark, tables):
    rates = batch.resolution_rate_by_region(spark, tables).collect()
    unresolved = batch.unresolved_monuments(spark, tables).where(F.col("id").isNotNull()).count()
    total = batch.derived_codes(spark, tables).where(F.col("id").isNotNull()).count()
    assert sum(r.catalogue_rows for r in rates) == total
    assert sum(r.catalogue_rows - r.resolved_rows for r in rates) == unresolved


def test_country_and_region_names_on_the_tables(spark, tables):
    places = batch.places(spark, tables)
    assert [tuple(r) for r in unit_names(places, "ADM0", "EN").collect()] == [("UA", "Ukraine")]
    assert [tuple(r) for r in unit_names(places, "ADM0", "UK").collect()] == [("UA", "Україна")]
    codes = [r.code for r in unit_names(places, "ADM1", "EN", sort_by_code=True).collect()]
    assert codes == sorted(codes) and all(len(c) == 4 and c.startswith("UA") for c in codes)
    settlements = unit_names(places, "ADM4", "UK").collect()
    assert all(len(r.code) == 12 for r in settlements)
