import datetime as dt

import pytest
from pyspark.sql import functions as F

from monutally.functions import (
    adm1_from_id,
    clean_place_name,
    fold_name,
    legacy_district_from_id,
    parse_upload_time,
    region_of,
    utc_date,
    valid_monument_id,
)
from monutally.scheme import CodeScheme


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("[[Стара Сіль]], [[Хирів]]", "Стара Сіль Хирів"),
        ("[[Меджибіж|у Меджибожі]] (замок)", "Меджибіж"),
        ("м. Київ", "Київ"),
        ("смт. Ворзель", "Ворзель"),
        ("сел. Зоря", "сел Зоря"),
        ("Новоселове", "Новове"),
        ("[[Alpha|Beta]]", "Alpha"),
        ("Кам’янка", "Кам'янка"),
        ("Кам”янка", "Кам'янка"),
        ("(note)", ""),
        ("(", ""),
        ("|", ""),
        ("abc(", "abc"),
        ("Бровари р-н", "Бровари район"),
        ("Зоря сільська рада", "Зоря"),
        ("с.&nbsp;Зоря", "Зоря"),
        ("смт Зоря,", "Зоря"),
        ("\tЗоря\n", "Зоря"),
        ("с-ще '''Зоря'''", "Зоря"),
        ("С. Зоря", "Зоря"),
        ("місто Львів", "Львів"),
        ("", ""),
    ],
)
def test_clean_place_name(spark, raw, cleaned):
    assert one_column(spark, [raw], clean_place_name) == [cleaned]


def test_clean_place_name_keeps_null(spark):
    assert one_column(spark, [None], clean_place_name) == [None]


def test_clean_place_name_rules_are_an_argument(spark):
    scheme = CodeScheme(place_name_rules=(("x", "y"),), place_name_cuts=())
    assert one_column(spark, ["axb(c"], lambda c: clean_place_name(c, scheme)) == ["ayb(c"]


def test_codes_from_id(spark):
    ids = ["51-101-0001", "80-391-0001", "85-100-0001", None, "7", "14-101-0001a"]
    assert one_column(spark, ids, adm1_from_id) == ["UA51", "UA80", "UA85", None, "UA7", "UA14"]
    assert one_column(spark, ids, legacy_district_from_id) == [
        "5110100000",
        "8000000000",
        "8500000000",
        None,
        "700000",
        "1410100000",
    ]


def test_region_of(spark):
    values = ["14-101-0001", " 14-101-0002", "123-4", "abc", ""]
    assert one_column(spark, values, region_of) == ["14", "", "123", "", ""]


def test_valid_monument_id(spark):
    values = ["14-101-0001", "14-101-00012", "14-101-001", "14-101-0001 ", "14-101-0001a", "14-101-0001/1", "١٤-101-0001"]
    assert one_column(spark, values, valid_monument_id) == [True, True, False, False, False, False, False]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-10-01T10:00:00Z", dt.datetime(2022, 10, 1, 10, 0)),
        ("2022-10-01T10:00:00+03:00", dt.datetime(2022, 10, 1, 7, 0)),
        ("2022-10-01T10:00:00-02:30", dt.datetime(2022, 10, 1, 12, 30)),
        ("2022-10-01 10:00:00", dt.datetime(2022, 10, 1, 10, 0)),
        ("2022-10-01T10:00:00.123Z", dt.datetime(2022, 10, 1, 10, 0, 0, 123000)),
        ("2022-10-01T10:00:00", dt.datetime(2022, 10, 1, 10, 0)),
        ("2022-13-01T10:00:00Z", None),
        ("2022-02-30T10:00:00Z", None),
        ("22.09.2013 22:45", None),
        ("unknown", None),
        ("junk", None),
        ("", None),
        (None, None),
        ("2022-10-01", None),
        (" 2022-10-01T10:00:00Z", None),
        ("2022-10-01T10:00:00+0300", None),
    ],
)
def test_parse_upload_time(spark, text, expected):
    assert one_column(spark, [text], parse_upload_time) == [expected]


def test_parse_upload_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
    try:
        df = spark.createDataFrame([("2022-10-01T10:00:00",)], "v string")
        seconds = df.select(F.unix_seconds(parse_upload_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == int(dt.datetime(2022, 10, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_utc_date(spark):
    df = spark.createDataFrame([("2022-10-01T23:30:00-03:00",), ("1969-12-31T23:59:59Z",)], "v string")
    assert [r[0] for r in df.select(utc_date(parse_upload_time("v"))).collect()] == [
        dt.date(2022, 10, 2),
        dt.date(1969, 12, 31),
    ]


def test_fold_name(spark):
    names = ["  Marta K\t", "ОЛЕНА", "ΝΙΚΟΣ", "İzmir", "", None]
    assert one_column(spark, names, fold_name) == ["marta k", "олена", "νικοσ", "izmir", "", None]
