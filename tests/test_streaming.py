"""Streaming jobs on small feeds written by the tests, one micro-batch per file."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from monutally.operators import leaderboards
from monutally.schemas import UPLOAD_COLUMNS
from monutally.streaming import jobs
from monutally.streaming.sinks import AppendOnce, ReplaceSnapshot, read_appended, read_snapshot

NAMES = "code string, name string"


def write_feed(directory, name, rows, mtime):
    """A header CSV feed file of (author, upload_date, monument_id) rows, other columns filler."""
    os.makedirs(directory, exist_ok=True)
    path = os.path.join(directory, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(UPLOAD_COLUMNS) + "\n")
        for i, (author, date, ids) in enumerate(rows):
            values = [f"t{name}{i}", author, date, ids, f"{name}-{i}"] + [""] * (len(UPLOAD_COLUMNS) - 5)
            f.write(",".join(v if v is not None else "" for v in values) + "\n")
    os.utime(path, (mtime, mtime))


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="run-")


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def start_hourly(spark, base, feed="walk", exact=True, names=()):
    """Hourly windows that close a quarter of an hour late; the feed and its checkpoint share a name."""
    return jobs.start_windowed(
        spark,
        os.path.join(base, feed),
        spark.createDataFrame(list(names), NAMES),
        os.path.join(base, "board"),
        os.path.join(base, f"{feed}-checkpoint"),
        window="1 hour",
        delay="15 minutes",
        exact=exact,
    )


def test_closed_windows_leave_the_state(spark, run_dir):
    morning = [(f"visitor {n}", f"2019-05-18T09:{n:02}:00Z", "46-227-0140") for n in range(30)]
    write_feed(os.path.join(run_dir, "walk"), "day", [*morning, ("Taras", "2019-05-18T14:00:00Z", "07-401-0009")], 10)
    query = start_hourly(spark, run_dir)
    drain(query)
    removed = {s["operator"]: s["rows_removed"] for s in jobs.state_summary(query)}
    assert min(removed["dedupe"], removed["stateStoreSave"]) >= 30


def hourly_run(spark, base, feed="walk"):
    drain(start_hourly(spark, base, feed, names=[("UA46", "Lviv region")]))
    rows = read_appended(spark, os.path.join(base, "board")).collect()
    return sorted((r.window.start.hour, r.author, r.region_name, r.monuments_pictured) for r in rows)


def test_board_is_empty_until_the_delay_after_a_window_has_passed(spark, run_dir):
    walk = os.path.join(run_dir, "walk")
    write_feed(walk, "noon", [("Marta", "2019-05-18T12:20:00Z", "46-227-0140;46-227-0141;46-227-0140")], 10)
    assert hourly_run(spark, run_dir) == []
    write_feed(walk, "early", [("Taras", "2019-05-18T13:14:00Z", "46-227-0150")], 20)
    assert hourly_run(spark, run_dir) == []
    write_feed(walk, "after", [("Taras", "2019-05-18T13:16:00Z", "07-401-0009")], 30)
    assert hourly_run(spark, run_dir) == [(12, "Marta", "Lviv region", 2)]


def test_late_photo_counts_only_while_its_window_is_open(spark, run_dir):
    walk = os.path.join(run_dir, "walk")
    write_feed(walk, "first", [("Marta", "2019-05-18T12:50:00Z", "46-227-0140")], 10)
    hourly_run(spark, run_dir)
    write_feed(walk, "late", [("Marta", "2019-05-18T12:05:00Z", "46-227-0177")], 20)
    hourly_run(spark, run_dir)
    write_feed(walk, "closing", [("Taras", "2019-05-18T15:00:00Z", "46-227-0150")], 30)
    board = [(12, "Marta", "Lviv region", 2)]
    assert hourly_run(spark, run_dir) == board
    write_feed(walk, "too-late", [("Marta", "2019-05-18T12:55:00Z", "46-227-0199")], 40)
    assert hourly_run(spark, run_dir) == board


def test_second_feed_adds_to_the_table_of_the_first(spark, run_dir):
    for feed, author in (("walk", "Marta"), ("archive", "Ostap")):
        rows = [(author, "2019-05-18T12:20:00Z", "46-227-0140"), (author, "2019-05-18T18:00:00Z", "46-227-0140")]
        write_feed(os.path.join(run_dir, feed), "all", rows, 10)
        board = hourly_run(spark, run_dir, feed)
    assert board == [(12, "Marta", "Lviv region", 1), (12, "Ostap", "Lviv region", 1)]


def test_failed_replacement_leaves_the_last_snapshot(spark, run_dir):
    out = os.path.join(run_dir, "out")
    sink = ReplaceSnapshot(out)
    rows = spark.createDataFrame([("x", 1), ("y", 3), ("z", 2)], "k string, v long")
    sink.prepare(rows)
    assert spark.read.parquet(out).collect() == []
    sink(rows, 0)
    with pytest.raises(Exception, match="disk full"):
        sink(rows.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("disk full"))).otherwise(9)), 1)
    assert [r.k for r in read_snapshot(spark, out, order=[F.desc("v")]).collect()] == ["y", "z", "x"]
    for batch_id in (1, 2, 3):
        sink(rows.withColumn("v", F.col("v") + batch_id), batch_id)
    plain = spark.read.parquet(out)
    assert plain.columns == ["k", "v"] and sorted(r.v for r in plain.collect()) == [4, 5, 6]
    # Another run on the same table, and one that was lost between taking the old result away and putting the new one there.
    again = ReplaceSnapshot(out)
    again.prepare(rows)
    again(rows, 4)
    os.rename(out, os.path.join(run_dir, "_out-results", "9" * 19))
    ReplaceSnapshot(out).prepare(rows)
    assert sorted(r.v for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_running_board_goes_on_after_each_restart(spark, run_dir):
    inbox, board, checkpoint = (os.path.join(run_dir, name) for name in ("walk", "board", "checkpoint"))
    names = {"46": "Lviv region", "05": "Vinnytsia region"}
    labels = spark.createDataFrame([(f"UA{code}", name) for code, name in names.items()], NAMES)
    deliveries = [
        [("Marta", "2019-05-18T12:20:00Z", "46-227-0140;46-227-0141"), (None, None, "05-110-0042")],
        [("Marta", "no date", "46-227-0141;46-227-0142;05-110-0042")],
        [("Ostap", "", "05-110-0042; 46-227-0140"), (None, None, "05-110-0042")],
    ]
    pictured = set()
    for number, rows in enumerate(deliveries):
        write_feed(inbox, f"part{number}", rows, 10 + number)
        drain(jobs.start_cumulative(spark, inbox, labels, board, checkpoint, exact=True))
        pictured |= {(author, names.get(monument[:2]), monument) for author, _, ids in rows for monument in ids.split(";")}
        expected = Counter((author, region) for author, region, _ in pictured)
        assert {(r.author, r.region_name): r.monuments_pictured for r in read_snapshot(spark, board).collect()} == expected


def test_append_once_replay_replaces(spark, run_dir):
    out = os.path.join(run_dir, "out")
    sink = AppendOnce(out)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sink(batch, 0)
    sink(batch, 0)
    sink(batch.where(F.col("k") == "a"), 1)
    assert Counter(tuple(r) for r in read_appended(spark, out).collect()) == Counter([("a", 1), ("b", 2), ("a", 1)])


def test_ingest_takes_each_file_once(spark, run_dir):
    inbox, events, checkpoint = (os.path.join(run_dir, name) for name in ("walk", "events", "checkpoint"))
    taken = []
    for hour in (7, 8, 8):
        write_feed(inbox, f"hour{hour}", [("Marta", f"2019-05-18T0{hour}:30:00Z", ";46-1;46-1;"), ("Taras", "noon", None)], hour)
        drain(jobs.start_ingest(spark, inbox, events, checkpoint))
        taken.append(Counter((r.monument, r.upload_date_ts.hour) for r in read_appended(spark, events).collect()))
    assert taken == [{("46-1", 7): 2}, {("46-1", 7): 2, ("46-1", 8): 2}, {("46-1", 7): 2, ("46-1", 8): 2}]


def test_estimates_of_small_counts_are_exact(spark, run_dir):
    sizes = {f"visitor {n}": n for n in range(1, 8)}
    rows = [(who, "2019-05-18T12:20:00Z", ";".join(f"46-227-{k}" for k in range(n))) for who, n in sizes.items()]
    write_feed(os.path.join(run_dir, "walk"), "day", [*rows, ("Taras", "2019-05-18T18:00:00Z", "07-401-0009")], 10)
    drain(start_hourly(spark, run_dir, exact=False))
    board = read_appended(spark, os.path.join(run_dir, "board")).collect()
    assert {r.author: r.monuments_pictured for r in board} == sizes
    assert leaderboards.DEFAULT_WINDOW == "31 days"


def test_sinks_print_a_preview(spark, run_dir, capsys):
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    AppendOnce(os.path.join(run_dir, "out"), order=[F.desc("v")], preview_rows=1)(batch, 0)
    printed = capsys.readouterr().out
    assert "|b  |2  |" in printed and "|a  |" not in printed


def test_totals_per_region_and_per_day(spark, run_dir):
    inbox, totals, days = (os.path.join(run_dir, name) for name in ("walk", "totals", "days"))
    weekend = {
        "saturday": [("Marta", "2019-05-18T23:59:59Z", "46-1;46-1;05-7"), (None, "2019-05-18T00:00:00Z", "46-2")],
        "sunday": [("marta", "2019-05-19T00:00:00Z", "46-1"), ("Ostap", "some day", "05-7")],
        "tuesday": [("Ostap", "2019-05-21T06:00:00Z", "?")],
    }
    for number, (name, rows) in enumerate(weekend.items()):
        write_feed(inbox, name, rows, 10 + number)
        drain(jobs.start_region_totals(spark, inbox, totals, f"{totals}-checkpoint"))
    rows = read_snapshot(spark, totals).collect()
    assert {r.region: (r.monuments, r.authors, r.events) for r in rows} == {"46": (2, 2, 4), "05": (1, 2, 2), "": (1, 1, 1)}
    drain(jobs.start_daily_uploads(spark, inbox, days, f"{days}-checkpoint"))
    rows = read_appended(spark, days).collect()
    assert {(r.window.start.day, r.region): (r.events, r.monuments) for r in rows} == {(18, "46"): (3, 2), (18, "05"): (1, 1), (19, "46"): (1, 1)}


def test_first_ranks_of_a_window_include_ties(spark, run_dir):
    inbox, ranks = os.path.join(run_dir, "walk"), os.path.join(run_dir, "ranks")
    sizes = {"Ostap": 4, "Marta": 4, "Taras": 3, "Lesia": 3, "Danylo": 1}
    rows = [(who, "2019-05-18T12:20:00Z", ";".join(f"{who}{k}" for k in range(n))) for who, n in sizes.items()]
    write_feed(inbox, "day", [*rows, ("Taras", "2019-05-18T18:00:00Z", "x")], 10)
    names = spark.createDataFrame([], NAMES)
    drain(jobs.start_windowed_top_n(spark, inbox, names, ranks, f"{ranks}-checkpoint", n=3, window="1 hour", delay="15 minutes"))
    assert {r.author: r.rank for r in read_appended(spark, ranks).collect()} == {"Ostap": 1, "Marta": 1, "Taras": 3, "Lesia": 3}


def test_titles_may_hold_anything(spark, run_dir):
    inbox = os.path.join(run_dir, "walk")
    # A made-up title: commas, doubled quotes and a line break within one field.
    write_feed(inbox, "plain", [("Marta", "2019-05-18T12:20:00Z", "46-227-0140")], 10)
    path = os.path.join(inbox, "plain")
    with open(path, encoding="utf-8") as f:
        text = f.read().replace("tplain0", '"Gate, ""the\nolder"", north"')
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    drain(jobs.start_ingest(spark, inbox, os.path.join(run_dir, "events"), os.path.join(run_dir, "checkpoint")))
    events = read_appended(spark, os.path.join(run_dir, "events")).collect()
    assert [(r.author, r.monument) for r in events] == [("Marta", "46-227-0140")]


def test_repeats_that_follow_soon_need_little_memory(spark, run_dir):
    inbox, events = os.path.join(run_dir, "walk"), os.path.join(run_dir, "events")
    for copy in ("first", "again"):
        write_feed(inbox, "page", [("Marta", "2019-05-18T12:20:00Z", "46-1;46-2")], 10)
        os.rename(os.path.join(inbox, "page"), os.path.join(inbox, copy))
        drain(jobs.start_deduplicated_events(spark, inbox, events, f"{events}-checkpoint", forget_after="1 hour"))
    rows = read_appended(spark, events).collect()
    assert sorted((r.page_id, r.monument) for r in rows) == [("page-0", "46-1"), ("page-0", "46-2")]


def test_windowed_batches_are_written_in_order(spark, run_dir):
    feed = os.path.join(run_dir, "walk")
    counts = [n * 37 % 101 for n in range(1, 101)]
    rows = [(f"author {n}", "2021-05-01T08:02:00Z", ";".join(f"0-{n}-{k}" for k in range(n))) for n in counts]
    write_feed(feed, "1.csv", rows, 1000)
    write_feed(feed, "2.csv", [("Later", "2021-05-03T08:00:00Z", "z")], 2000)
    drain(start_hourly(spark, run_dir))
    written = []
    for folder, _, names in os.walk(os.path.join(run_dir, "board")):
        for name in names:
            if name.endswith(".parquet") and "batch_id" in folder:
                file = spark.read.parquet(os.path.join(folder, name))
                written.append([row.monuments_pictured for row in file.collect()])
    assert sorted(sum(written, [])) == sorted(counts)
    assert all(part == sorted(part, reverse=True) for part in written)
