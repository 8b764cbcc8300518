"""Late uploads in a stored leaderboard, reports of newly pictured monuments, and the catalogue import."""

import datetime as dt
import os

from pyspark.sql import functions as F

from monutally.plans import corrections, jobs
from monutally.schemas import UPLOAD_COLUMNS
from monutally.streaming import jobs as stream_jobs
from monutally.streaming.sinks import read_appended
from tests.test_streaming import drain, write_feed


def feed(spark, rows):
    named = spark.createDataFrame(rows, "author string, upload_date string, monument_id string")
    return named.select(*(F.col(c) if c in named.columns else F.lit("").alias(c) for c in UPLOAD_COLUMNS))


def test_late_uploads_correct_closed_windows_once(spark, tmp_path):
    store = str(tmp_path / "store")
    on_time = [
        ("Marta", "2020-06-01T10:05:00Z", "46-1;46-2"),
        (None, "2020-06-01T10:10:00Z", "x"),
        ("Marta", "2020-06-01T13:30:00Z", "46-1"),
    ]
    corrections.store_leaderboard(spark, feed(spark, on_time), store, window="1 hour", delay="30 minutes")
    late = [
        ("Marta", "2020-06-01T10:50:00Z", "46-2;46-3"),  # one new monument
        ("Marta", "2020-06-01T10:51:00Z", "46-1"),  # nothing new
        (None, "2020-06-01T10:52:00Z", "y"),
        ("Taras", "2020-06-01T12:10:00Z", "07-1"),  # a closed window without rows so far
        ("Taras", "2020-06-01T13:10:00Z", "07-1"),  # still open
        ("Taras", "2020-06-09T13:10:00Z", "07-1"),  # closes no window
        ("Taras", "soon", "07-1"),
    ]
    changed = corrections.correct_leaderboard(spark, feed(spark, late), store, window="1 hour").collect()
    assert {(r.window.start.hour, r.author, r.region, r.monuments_before, r.monuments_after) for r in changed} == {
        (10, "Marta", "46", 2, 3),
        (10, None, "", 1, 2),
        (12, "Taras", "07", 0, 1),
    }
    board = {(r.window.start.hour, r.author): r.monuments_pictured for r in corrections.read_leaderboard(spark, store).collect()}
    assert board == {(10, "Marta"): 3, (10, None): 2, (12, "Taras"): 1}
    assert corrections.correct_leaderboard(spark, feed(spark, late), store, window="1 hour").count() == 0
    assert corrections.read_leaderboard(spark, store).count() == 3


def test_interrupted_correction_is_completed_by_the_next(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [("Marta", "2020-06-01T10:05:00Z", "46-1"), ("Marta", "2020-06-02T10:05:00Z", "46-1")]
    corrections.store_leaderboard(spark, feed(spark, rows), store, window="1 hour", delay="30 minutes")
    late = feed(spark, [("Marta", "2020-06-01T10:50:00Z", "46-9")])
    # As if the run had stopped once the monuments were stored.
    known = corrections._counted(feed(spark, rows[:1]).union(late), "1 hour")
    corrections._replace_windows(known, f"{store}/monuments")
    changed = corrections.correct_leaderboard(spark, late, store, window="1 hour").collect()
    assert [(r.monuments_before, r.monuments_after) for r in changed] == [(1, 2)]


def test_newly_pictured_monuments_are_reported_once(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    monuments = spark.createDataFrame(
        [("46-1", None), ("46-1", None), ("46-2", None), ("46-2", "a.jpg"), ("46-3", None), ("46-4", None), (None, None)],
        "id string, image string",
    )

    def run():
        drain(stream_jobs.start_newly_pictured(spark, inbox, monuments, out, checkpoint))
        return sorted((r.monument, r.region, r.page_id) for r in read_appended(spark, out).collect())

    write_feed(inbox, "one", [("Marta", "never", "46-1;46-2;46-1"), ("Taras", "2019-05-18T12:20:00Z", "46-3 ;46-9")], 10)
    assert run() == [("46-1", "46", "one-0")]
    write_feed(inbox, "two", [("Taras", "2019-05-19T12:20:00Z", "46-1;46-3")], 20)
    assert run() == [("46-1", "46", "one-0"), ("46-3", "46", "two-0")]
    assert run() == [("46-1", "46", "one-0"), ("46-3", "46", "two-0")]


def test_catalogue_import_keeps_every_character(spark, tmp_path):
    source = tmp_path / "catalogue.csv"
    # Made-up text with everything that CSV can trip over.
    name = ' "Old; mill"\\ \t\n"tower" \\n '
    quoted = name.replace('"', '""')
    source.write_text(f'name;adm2;id;image\n"{quoted}";stale;" 46-1";\n"";x;46-2;"\\"\n', encoding="utf-8", newline="")
    got = jobs.import_catalogue(spark, str(source), os.path.join(tmp_path, "out"), separator=";")
    assert got.columns == ["name", "id", "image"]
    assert {tuple(r) for r in got.collect()} == {(name, " 46-1", None), (None, "46-2", "\\")}


def test_correction_windows_follow_the_epoch(spark):
    counted = corrections._counted(feed(spark, [("Marta", "2020-06-01T10:05:00Z", "a;a")]), "1 hour").collect()
    assert [r.window.start for r in counted] == [dt.datetime(2020, 6, 1, 10)]
