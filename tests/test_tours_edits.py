"""Photo tours, pictures known at a catalogue edit, and authors that regions share."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from monutally.functions import utc_year
from monutally.operators.edits import pictures_known_at_edit
from monutally.operators.uploads import upload_events
from monutally.plans import batch, shared_authors
from monutally.schemas import UPLOAD_COLUMNS
from monutally.streaming import jobs
from monutally.streaming.sinks import read_appended
from tests.test_streaming import drain, write_feed


def test_tours_end_after_a_pause_and_are_recorded_once(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def run():
        drain(jobs.start_photo_tours(spark, inbox, out, checkpoint))
        rows = read_appended(spark, out).collect()
        return sorted((r.author, r.started.day, r.started.hour, r.ended.day, r.ended.hour, r.monuments, r.regions) for r in rows)

    write_feed(
        inbox,
        "one",
        [
            ("Olha", "2021-07-01T08:00:00Z", "46-1;46-2"),
            ("Olha", "2021-07-01T14:00:00Z", "46-1;07-1;x"),  # exactly six hours later: the same tour
            ("Olha", "2021-07-01T14:00:00Z", "46-1;07-1;x"),
            ("Olha", "2021-07-01T20:00:01Z", "46-3"),  # a second more: the next tour
            ("olha", "2021-07-01T09:00:00Z", "46-3"),
            ("Ivan", "2021-07-02T22:00:00Z", "46-4"),  # goes on in the next file
            ("Olha", "someday", "46-9"),
            (None, "2021-07-03T09:00:00Z", "46-5"),  # belongs to no tour, but time has moved on
        ],
        10,
    )
    first = [("Olha", 1, 8, 1, 14, 4, 2), ("Olha", 1, 20, 1, 20, 1, 1), ("olha", 1, 9, 1, 9, 1, 1)]
    assert run() == first
    write_feed(inbox, "two", [("Ivan", "2021-07-03T03:00:00Z", "46-5"), ("Petro", "2021-07-09T00:00:00Z", "46-1")], 20)
    assert run() == [("Ivan", 2, 22, 3, 3, 2, 1), *first]
    assert run() == [("Ivan", 2, 22, 3, 3, 2, 1), *first]


def test_pictures_known_at_each_edit(spark):
    uploads = [
        ("p1", "2020-01-05T10:00:00Z", "46-1;46-1"),
        ("p1", "2020-01-05T10:00:00Z", "46-1;46-1"),
        ("p3", "2020-01-05T12:00:00Z", "46-1;46-2"),
        ("p2", "2020-01-05T12:00:00Z", "46-1"),
        ("p4", "2020-03-01T00:00:00Z", "46-1"),
        ("p5", "never", "46-1"),
    ]
    feed = spark.createDataFrame(uploads, "page_id string, upload_date string, monument_id string")
    feed = feed.select(*(F.col(c) if c in feed.columns else F.lit(None).cast("string").alias(c) for c in UPLOAD_COLUMNS))
    entries = [
        ("46-1", "2020-01-05T09:59:59Z", None),
        ("46-1", "2020-01-05T10:00:00Z", None),
        ("46-1", "2020-01-05T18:00:00Z", "a.jpg"),
        ("46-1", "2020-02-01T00:00:00Z", None),  # a day without uploads
        ("46-1", "2020-02-01T00:00:00Z", None),
        ("46-1", "2021-01-01T00:00:00Z", None),
        ("46-1", "last year", None),
        ("46-2 ", "2021-01-01T00:00:00Z", None),
        (None, "2021-01-01T00:00:00Z", None),
    ]
    got = pictures_known_at_edit(spark.createDataFrame(entries, "id string, changed string, image string"), feed)
    noon = dt.datetime(2020, 1, 5, 12)
    expected = [
        ("46-1", "2020-01-05T09:59:59Z", 0, None, None, False),
        ("46-1", "2020-01-05T10:00:00Z", 1, "p1", dt.datetime(2020, 1, 5, 10), True),
        ("46-1", "2020-01-05T18:00:00Z", 3, "p2", noon, False),
        ("46-1", "2020-02-01T00:00:00Z", 3, "p2", noon, True),
        ("46-1", "2020-02-01T00:00:00Z", 3, "p2", noon, True),
        ("46-1", "2021-01-01T00:00:00Z", 4, "p4", dt.datetime(2020, 3, 1), True),
        ("46-1", "last year", 0, None, None, False),
        ("46-2 ", "2021-01-01T00:00:00Z", 0, None, None, False),
        (None, "2021-01-01T00:00:00Z", 0, None, None, False),
    ]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def daily_authors(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("authors") / "daily")
    shared_authors.store_daily_authors(batch.uploads(spark, tables), batch.places(spark, tables), path)
    return shared_authors.read_daily_authors(spark, path)


@pytest.fixture(scope="module")
def authors_by_year(spark, tables):
    events = upload_events(batch.uploads(spark, tables)).where("author IS NOT NULL AND upload_date_ts IS NOT NULL")
    known = {r[0] for r in batch.places(spark, tables).select("adm1_pcode").distinct().collect()}
    found = {}
    for r in events.select(utc_year("upload_date_ts").alias("year"), "region", "author").distinct().collect():
        if "UA" + r.region in known:
            found.setdefault((r.year, r.region), set()).add(r.author)
    return found


def test_shared_authors_are_estimated_closely(daily_authors, authors_by_year):
    got = {(r.year, r.region_a, r.region_b): r for r in shared_authors.region_author_overlap(daily_authors).collect()}
    pairs = {
        (year, a, b)
        for (year, a), (other, b) in itertools.product(authors_by_year, repeat=2)
        if year == other and a < b
    }
    assert set(got) == pairs
    for (year, a, b), row in got.items():
        left, right = authors_by_year[year, a], authors_by_year[year, b]
        either = len(left | right)
        assert abs(row.authors_either - either) <= max(2, 0.1 * either)
        assert abs(row.authors_both - len(left & right)) <= max(2, 0.1 * either)


def test_summaries_answer_for_any_period(daily_authors, authors_by_year):
    two_years = daily_authors.where("year IN (2012, 2013)")
    exact = len(set().union(*(names for (year, _), names in authors_by_year.items() if year in (2012, 2013))))
    assert abs(shared_authors.estimated_authors(two_years).first().authors - exact) <= 0.1 * exact


def test_authors_with_an_empty_name_count(spark, tmp_path):
    feed = spark.createDataFrame([("", "2020-01-01T00:00:00Z", "46-1")], "author string, upload_date string, monument_id string")
    places = spark.createDataFrame([("UA46",)], "adm1_pcode string")
    shared_authors.store_daily_authors(feed, places, str(tmp_path / "daily"))
    daily = shared_authors.read_daily_authors(spark, str(tmp_path / "daily"))
    assert [tuple(r) for r in shared_authors.estimated_authors(daily, "region").collect()] == [("46", 1)]
