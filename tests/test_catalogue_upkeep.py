"""The catalogue's history, its probable duplicates, media categories of files, and upload records that are broken."""

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from monutally.operators.duplicates import probable_duplicates
from monutally.plans import history, jobs
from monutally.schemas import UPLOAD_COLUMNS
from monutally.streaming import jobs as stream_jobs
from monutally.streaming.sinks import read_appended
from tests.test_nearby import km
from tests.test_streaming import drain

ENTRY = "id string, name string"
SPRING, SUMMER, AUTUMN = dt.date(2021, 3, 1), dt.date(2021, 6, 1), dt.date(2021, 9, 1)


def runs(spark, path):
    return sorted(map(str, (tuple(r) for r in history.read_history(spark, path).collect())))


def test_history_gives_back_every_export(spark, tmp_path):
    path = str(tmp_path / "history")
    mill, well, gate, blank = ("1", "Mill"), ("2", "Well"), ("3", "Gate"), (None, None)
    exports = {SPRING: [mill, mill, well, blank], SUMMER: [mill, gate], AUTUMN: [mill, well, blank]}
    for date, rows in exports.items():
        history.apply_export(spark, path, spark.createDataFrame(rows, ENTRY), date)
    for date, rows in exports.items():
        then = history.catalogue_at(history.read_history(spark, path), date).collect()
        assert len(then) == len(set(rows)) and {tuple(r) for r in then} == set(rows)
    stored = runs(spark, path)
    assert len(stored) == 6 and str((*well, SPRING, SUMMER)) in stored and str((*well, AUTUMN, None)) in stored
    history.apply_export(spark, path, spark.createDataFrame(exports[AUTUMN], ENTRY), AUTUMN)
    assert runs(spark, path) == stored
    with pytest.raises(ValueError, match="later export"):
        history.apply_export(spark, path, spark.createDataFrame([mill], ENTRY), SUMMER)


def test_latest_export_can_be_corrected_or_completed(spark, tmp_path):
    path = str(tmp_path / "history")
    history.apply_export(spark, path, spark.createDataFrame([("1", "Mill"), ("2", "Well")], ENTRY), SPRING)
    history.apply_export(spark, path, spark.createDataFrame([("3", "Gate")], ENTRY), SUMMER)
    history.apply_export(spark, path, spark.createDataFrame([("1", "Mill"), ("2", "Well")], ENTRY), SUMMER)
    assert runs(spark, path) == [str(("1", "Mill", SPRING, None)), str(("2", "Well", SPRING, None))]
    # As if a run had stopped once the ended entries were written.
    ended = spark.createDataFrame([("2", "Well", SPRING)], f"{ENTRY}, valid_from date")
    ended.write.parquet(f"{path}/valid_to={AUTUMN}")
    history.apply_export(spark, path, spark.createDataFrame([("1", "Mill")], ENTRY), AUTUMN)
    assert runs(spark, path) == [str(("1", "Mill", SPRING, None)), str(("2", "Well", SPRING, AUTUMN))]


def test_probable_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["Church", "house", "old", "stone", "mill", "St", "Нова", "брама", "1907"]
    rows = []
    for n in range(160):
        name = rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(1, 5)))
        rows.append((f"m{n % 150}", name, f"{rng.gauss(50, 0.008):.6f}", f"{rng.gauss(30, 0.01):.6f}"))
    rows += [("north", "Old mill", "89.9999", "10"), ("pole", "MILL old", "89.9999", "-170"), ("east", "Gate", "0", "179.9999")]
    rows += [("west", "gate", "0", "-179.9999"), ("lost", "gate", "east", "0"), (None, "gate", "0", "180"), ("mute", "--", "0", "180")]
    rows += [("mute2", "?", "0", "180"), ("unnamed", None, "0", "180")]
    best = {}
    for a, b in itertools.permutations(rows, 2):
        if None in (*a, *b) or "lost" in (a[0], b[0]) or a[0] >= b[0]:
            continue
        x, y = ({w.lower() for w in re.findall(r"[^\W_]+", row[1])} for row in (a, b))
        apart = km(*((float(row[2]), float(row[3])) for row in (a, b)))
        if apart <= 1 and x and len(x & y) / len(x | y) >= 0.6:
            near, alike = best.get((a[0], b[0]), (9, 0))
            best[a[0], b[0]] = min(near, apart), max(alike, len(x & y) / len(x | y))
    table = spark.createDataFrame(rows + rows[:9], "id string, name string, lat string, lon string")
    found = {(r.id_a, r.id_b): (r.distance_km, r.similarity) for r in probable_duplicates(table).collect()}
    assert found.keys() == best.keys() and {("north", "pole"), ("east", "west")} < found.keys()
    assert all(abs(found[p][0] - best[p][0]) < 1e-6 and found[p][1] == best[p][1] for p in best)
    assert probable_duplicates(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        probable_duplicates(table, least_similarity=0)


def test_names_are_never_broadcast(spark, capsys):
    entries = [(f"m{n}", f"Old mill {n % 3}", "50", "30") for n in range(9)]
    probable_duplicates(spark.createDataFrame(entries, "id string, name string, lat string, lon string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_new_categories_follow_those_a_file_has(spark, tmp_path):
    monuments = spark.createDataFrame(
        [("46-1", "Mills|Water mills"), ("46-1", "Mills||Ruins"), ("46-2", "Gates"), ("46-3", None), (None, "Lost"), ("", "Blank")],
        "id string, commonscat string",
    )
    rows = [
        ("1", "46-1;46-2;46-1", "Mills||Photos"),
        ("2", "46-1", ""),
        ("3", "46-3; 46-1;;", "A||A"),
        ("4", None, "Gates"),
        ("5", "46-2", "Gates"),
        ("5", "46-2", "Gates"),
    ]
    named = spark.createDataFrame(rows, "page_id string, monument_id string, categories string")
    feed = named.select(*(F.col(c) if c in named.columns else F.lit("").alias(c) for c in UPLOAD_COLUMNS))
    files = jobs.picture_category_job(spark, monuments, feed, str(tmp_path / "files"))
    assert sorted((r.page_id, r.categories, r.added) for r in files.collect()) == [
        ("1", "Mills||Photos|Gates|Ruins|Water mills", 3),
        ("2", "Mills|Ruins|Water mills", 3),
        ("3", "A||A", 0),
        ("4", "Gates", 0),
        ("5", "Gates", 0),
    ]
    again = jobs.picture_category_job(spark, monuments, files.drop("added"), str(tmp_path / "again"))
    assert again.where("added > 0").count() == 0 and again.drop("added").exceptAll(files.drop("added")).count() == 0


def test_broken_records_are_set_aside_whole(spark, tmp_path):
    inbox, sound, broken, checkpoint = (str(tmp_path / name) for name in ("in", "sound", "broken", "checkpoint"))
    (tmp_path / "in").mkdir()
    # Made-up records with everything that can confuse a reader of CSV.
    title = '"Old ""mill"", \\\r\n\n north\\"'
    full = ",".join([title, '" Marta"', "", '""'] + ['"x"'] * 11)
    long = ",".join([title, '"' + "тін " * 700_000 + '"', '""'])
    header = ",".join(UPLOAD_COLUMNS)

    def deliver(name, *records):
        (tmp_path / "in" / name).write_text("\n".join((header, *records)) + "\n", encoding="utf-8", newline="")
        drain(stream_jobs.start_quarantined_ingest(spark, inbox, sound, broken, checkpoint))

    deliver("one.csv", full, full + ",", long, full, '"one field"', full)
    deliver("two.csv", full + ',"y"', full)
    drain(stream_jobs.start_quarantined_ingest(spark, inbox, sound, broken, checkpoint))
    kept = read_appended(spark, sound).collect()
    assert len(kept) == 4
    assert {tuple(r)[:5] for r in kept} == {('Old "mill", \\\r\n\n north\\', " Marta", None, "", "x")}
    assert sorted(r.record for r in read_appended(spark, broken).collect()) == sorted([full + ",", long, '"one field"', full + ',"y"'])
