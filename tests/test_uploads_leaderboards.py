import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from monutally.functions import estimated_count_distinct
from monutally.operators import leaderboards
from monutally.plans import batch
from monutally.operators.uploads import deduplicated_upload_events, upload_events
from monutally.schemas import EVENT_SCHEMA, UPLOAD_COLUMNS

NAMES_SCHEMA = "code string, name string"


def feed(spark, rows):
    """Feed rows from (author, upload_date, monument_id[, page_id]); other columns filler."""
    full = []
    for i, row in enumerate(rows):
        author, date, ids = row[:3]
        page = row[3] if len(row) > 3 else str(i)
        values = {c: f"{c}-{i}" for c in UPLOAD_COLUMNS}
        values.update(author=author, upload_date=date, monument_id=ids, page_id=page)
        full.append(tuple(values[c] for c in UPLOAD_COLUMNS))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in UPLOAD_COLUMNS])
    return spark.createDataFrame(full, schema)


def test_feed_rows_become_one_event_per_listed_monument(spark):
    rows = [
        ("Marta", "2017-09-03T08:15:30Z", "05-110-0042;07-401-0009;05-110-0042"),
        ("Ostap", "03.09.2017", "46-227-0140"),
        ("Ostap", "2017-09-03T08:15:30Z", ";"),
        (None, "", None),
    ]
    morning = dt.datetime(2017, 9, 3, 8, 15, 30)
    events = upload_events(feed(spark, rows)).select("author", "monument", "region", "upload_date_ts")
    assert Counter(map(tuple, events.collect())) == Counter(
        {
            ("Marta", "05-110-0042", "05", morning): 2,
            ("Marta", "07-401-0009", "07", morning): 1,
            ("Ostap", "46-227-0140", "46", None): 1,
        }
    )


def test_listed_ids_are_taken_as_written(spark):
    listed = {"Marta": "mill;;mill;", "Ostap": "46-227-0140; 46-227-0141"}
    events = upload_events(feed(spark, [(who, None, ids) for who, ids in listed.items()])).collect()
    assert Counter((r.author, r.monument) for r in events) == Counter((who, i) for who, ids in listed.items() for i in ids.split(";") if i)
    assert {r.monument: r.region for r in events} == {"mill": "", "46-227-0140": "46", " 46-227-0141": ""}


def test_events_have_the_published_columns(spark):
    assert upload_events(feed(spark, [("Marta", "no date", "mill")])).schema == EVENT_SCHEMA


def test_deduplicated_events(spark):
    rows = [("A", None, "x;x", "1"), ("A", None, "x;x", "1"), ("B", None, "y", "2")]
    events = deduplicated_upload_events(feed(spark, rows))
    assert sorted(tuple(r) for r in events.select("page_id", "monument").collect()) == [("1", "x"), ("1", "x"), ("2", "y")]


def events_df(spark, rows):
    return spark.createDataFrame(rows, "author string, monument string, region string, upload_date_ts timestamp")


def test_board_counts_a_monument_once_per_author_and_region(spark):
    rows = [(author, f"{region}-{n % 3}", region, None) for author in ("Marta", None) for region in ("05", "46") for n in range(7)]
    names = spark.createDataFrame([("UA05", "Vinnytsia region")], NAMES_SCHEMA)
    got = Counter(tuple(r) for r in leaderboards.cumulative(events_df(spark, rows), names).collect())
    assert got == Counter((author, name, 3) for author in ("Marta", None) for name in ("Vinnytsia region", None))


def test_each_spelling_of_a_region_has_its_own_row(spark):
    spellings = ["Lviv region", "Lviv region ", "Lvіv region"]
    names = spark.createDataFrame([("UA46", name) for name in spellings] + [("UA05", "Vinnytsia region")], NAMES_SCHEMA)
    events = events_df(spark, [("Marta", f"46-{n}", "46", None) for n in range(4)])
    assert sorted(map(tuple, leaderboards.cumulative(events, names).collect())) == sorted(("Marta", name, 4) for name in spellings)


def test_default_windows_count_31_days_from_the_epoch(spark):
    epoch, span = dt.datetime(1970, 1, 1), dt.timedelta(days=31)
    edges = [epoch + 580 * span, epoch + 581 * span - dt.timedelta(seconds=1), epoch + 581 * span, None]
    events = events_df(spark, [("Marta", f"46-{n}", "46", at) for n, at in enumerate(edges)])
    board = leaderboards.windowed(events, spark.createDataFrame([], NAMES_SCHEMA)).collect()
    assert {(r.window.start, r.window.end): r.monuments_pictured for r in board} == {
        (epoch + 580 * span, epoch + 581 * span): 2,
        (epoch + 581 * span, epoch + 582 * span): 1,
    }


def test_closed_windows_end_before_the_latest_upload_less_the_delay(spark):
    day = dt.datetime(2017, 9, 3)
    rows = [("Marta", f"m{hour}", "46", day + dt.timedelta(hours=hour)) for hour in (0, 5, 6, 13, 18, 20)]
    events = events_df(spark, rows)
    board = leaderboards.windowed(events, spark.createDataFrame([], NAMES_SCHEMA), window="6 hours")

    def closed(delay):
        return sorted((r.window.end.hour, r.monuments_pictured) for r in leaderboards.closed_windows(board, events, delay).collect())

    assert closed("2 hours") == [(6, 2), (12, 1), (18, 1)]
    assert closed("3 hours") == [(6, 2), (12, 1)]


def test_approximate_counts_within_tolerance(spark, tables):
    exact_board = batch.cumulative_leaderboard(spark, tables).collect()
    approx_board = batch.cumulative_leaderboard_approx(spark, tables).collect()
    assert Counter((r.author, r.region_name) for r in approx_board) == Counter(
        (r.author, r.region_name) for r in exact_board
    )
    events = batch.upload_events(spark, tables)
    per_group = events.groupBy("author", "region").agg(
        F.count_distinct("monument").alias("exact"),
        estimated_count_distinct("monument", leaderboards.RELATIVE_SD).alias("approx"),
    )
    for r in per_group.collect():
        assert r.approx >= 1
        assert abs(r.approx - r.exact) <= 0.2 * r.exact


def test_authors_with_equal_counts_share_a_rank(spark):
    sizes = {"Marta": 5, "Ostap": 5, "Taras": 2, None: 9}
    rows = [(who, f"46-{n}", "46", None) for who, size in sizes.items() for n in range(size)] + [("Lesia", "mill", "", None)]
    for k, expected in ((2, {"Marta": 1, "Ostap": 1}), (3, {"Marta": 1, "Ostap": 1, "Taras": 3})):
        top = leaderboards.top_authors_per_region(events_df(spark, rows), k=k).collect()
        assert {r.author: r["rank"] for r in top} == expected


def test_leaderboard_top_n_total_order(spark):
    board = spark.createDataFrame(
        [("b", "R", 3), (None, "R", 3), ("a", None, 3), ("a", "Q", 3), ("c", "R", 1)],
        "author string, region_name string, monuments_pictured long",
    )
    got = [tuple(r) for r in leaderboards.leaderboard_top_n(board, 3).collect()]
    assert got == [("a", "Q", 3), ("a", None, 3), ("b", "R", 3)]
