import inspect
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from monutally.plans import batch, jobs
from monutally.schemas import UPLOAD_COLUMNS


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_coverage_job_writes_then_refuses_to_overwrite(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "resolved")
    args = (batch.monuments(spark, tables), batch.code_map(spark, tables), batch.places(spark, tables))
    report = jobs.coverage_job(spark, *args, resolved_path=path).collect()
    written = spark.read.parquet(path)
    assert written.count() == batch.resolved_catalogue(spark, tables).count()
    for r in report:
        rows = written.where(F.col("adm1") == r.code)
        assert r["all"] == rows.count()
        assert r.part == rows.where(F.col("image").isNotNull()).count()
    with pytest.raises(AnalysisException):
        jobs.coverage_job(spark, *args, resolved_path=path)


def test_coverage_job_partitioned_output_gives_the_same_rows(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "resolved")
    args = (batch.monuments(spark, tables), batch.code_map(spark, tables), batch.places(spark, tables))
    report = jobs.coverage_job(spark, *args, resolved_path=path, partition_by=("adm1",))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, batch.coverage_by_region(spark, tables).collect()))
    written = jobs.read_resolved(spark, path)
    assert written.columns == list(batch.resolved_catalogue(spark, tables).columns)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(
        map(tuple, batch.resolved_catalogue(spark, tables).collect()), key=repr
    )
    assert any(name.startswith("adm1=") for name in os.listdir(path))


def test_crosswalk_keys_job_splits_profile(spark, tables):
    base = tempfile.mkdtemp(prefix="run-")
    unique = jobs.crosswalk_keys_job(
        spark, batch.code_map(spark, tables), os.path.join(base, "u"), os.path.join(base, "a")
    )
    ambiguous = spark.read.parquet(os.path.join(base, "a"))
    profile = batch.key_profile(spark, tables)
    assert unique.count() + ambiguous.count() == profile.count()
    assert sorted(os.listdir(base)) == ["a", "u"]


def test_fuzzy_candidates_read_no_gazetteer(spark, tables):
    assert "places.parquet" not in plan_text(batch.fuzzy_name_candidates(spark, tables))


def test_merge_is_idempotent_and_keeps_extremes(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "times")

    def feed(rows):
        full = [tuple({"upload_date": d, "monument_id": m}.get(c, "x") for c in UPLOAD_COLUMNS) for d, m in rows]
        return spark.createDataFrame(full, ", ".join(f"{c} string" for c in UPLOAD_COLUMNS))

    first = feed([("2020-01-01T00:00:00Z", "m1"), ("2020-01-05T00:00:00Z", "m1;m2"), ("bad", "m3")])
    second = feed([("2019-12-31T00:00:00Z", "m1"), ("2021-01-01T00:00:00Z", "m2")])
    jobs.merge_upload_times(spark, target, first)
    jobs.merge_upload_times(spark, target, second)
    before = sorted(tuple(r) for r in jobs.read_upload_times(spark, target).collect())
    jobs.merge_upload_times(spark, target, second)
    after = sorted(tuple(r) for r in jobs.read_upload_times(spark, target).collect())
    assert before == after
    assert [(m, f.year, l.year) for m, f, l in after] == [("m1", 2019, 2020), ("m2", 2020, 2021)]


REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__
    and name not in {"monuments", "code_map", "places", "uploads", "region_names", "read_catalogue_all_columns"}
    and not name.endswith("_job")
    and name != "catalogue_ingest"
)


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, tables, name):
    plan = plan_text(getattr(batch, name)(spark, tables))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(spark, tables):
    df = batch.cumulative_leaderboard(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "uploads" in line]
    assert read_schemas
    for line in read_schemas:
        schema = line[line.index("ReadSchema"):]
        assert "categories" not in schema and "title" not in schema


def test_csv_copies_of_the_tables_give_the_same_reports(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix="run-")
    for name in ("places", "code_map", "monuments"):
        options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.options(**options).csv(
            os.path.join(copy, f"{name}.csv")
        )
    for report in ("resolved_catalogue", "coverage_by_region", "unresolved_monuments"):
        from_csv = sorted(map(tuple, getattr(batch, report)(spark, copy).collect()), key=repr)
        from_parquet = sorted(map(tuple, getattr(batch, report)(spark, source).collect()), key=repr)
        assert from_csv == from_parquet, report


def test_command_line_report_and_coverage_job(spark, data_root, capsys):
    from monutally.__main__ import main

    tables = os.path.join(data_root, "sf0.001")
    main(["report", "coverage_top_regions", tables, "--show", "3"])
    printed = capsys.readouterr().out
    assert "percentage" in printed and "only showing top 3 rows" in printed
    report_out = os.path.join(tempfile.mkdtemp(prefix="run-"), "adm2")
    main(["unit-report", "pictured", tables, "--level", "ADM2", "--lang", "UK", "--out", report_out])
    assert all(len(r.code) == 6 for r in spark.read.parquet(report_out).collect())
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "resolved")
    main(["coverage-job", tables, out])
    assert spark.read.parquet(out).count() == batch.resolved_catalogue(spark, tables).count()


def test_bounded_broadcast_only_below_its_bound(spark):
    from monutally.operators.broadcast import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    assert "broadcast" in bounded_broadcast(small, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()


def test_command_line_stream(spark, data_root):
    from monutally.__main__ import main

    base = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(base, "in")
    os.makedirs(feed)
    header = ",".join(UPLOAD_COLUMNS)
    lines = [
        ",".join(["Tower.jpg", "Ostap", "2018-09-21T06:05:00Z", "68-105-0310"] + [""] * 11),
        ",".join(["t2", "Bob", "2022-12-01T10:00:00Z", "14-101-0002"] + [""] * 11),
    ]
    with open(os.path.join(feed, "a.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")
    places = os.path.join(data_root, "sf0.001", "places.parquet")
    out = os.path.join(base, "out")
    main(["stream", "windowed", feed, out, os.path.join(base, "chk"), "--places", places, "--exact", "--preview", "0"])
    rows = spark.read.parquet(out).collect()
    assert [(r.author, r.monuments_pictured) for r in rows] == [("Ostap", 1)]
    totals = os.path.join(base, "totals")
    main(["stream", "region-totals", feed, totals, os.path.join(base, "chk-totals"), "--max-files-per-trigger", "1"])
    regions = sorted((r.region, r.monuments, r.authors, r.events) for r in spark.read.parquet(totals).collect())
    assert regions == [("14", 1, 1, 1), ("68", 1, 1, 1)]


# Columns no report needs: a scan that reads them has missed column pruning.
UNUSED_UPLOAD_COLUMNS = ("categories", "url", "page_url", "camera", "exif_date", "mime", "size_bytes")
UNUSED_CATALOGUE_COLUMNS = ("address", "lat", "lon", "commonscat", "source", "changed", "type")


@pytest.mark.parametrize("name", REPORTS)
def test_scans_skip_columns_no_report_needs(spark, tables, name):
    plan = plan_text(getattr(batch, name)(spark, tables))
    for line in plan.splitlines():
        if "FileScan" not in line or "ReadSchema" not in line:
            continue
        schema = line[line.index("ReadSchema") :]
        if "uploads.parquet" in line:
            assert not any(f"{c}:" in schema for c in UNUSED_UPLOAD_COLUMNS), (name, schema)
        if "monuments.parquet" in line and name != "catalogue_duplicate_ids":
            read = {"changed"} if name == "pictures_known_at_edit" else set()
            assert not any(f"{c}:" in schema for c in UNUSED_CATALOGUE_COLUMNS if c not in read), (name, schema)


def test_missing_pictures_come_from_the_largest_upload(spark):
    # Made-up catalogue entries and uploads.
    monuments = spark.createDataFrame(
        [
            ("07-1", "Mill", "own.jpg"),
            ("07-1", "Mill again", None),
            ("07-2", "Gate", None),
            ("07-3", "Well", None),
            ("07-4 ", "Barn", None),
            (None, "Nameless", None),
        ],
        "id string, name string, image string",
    )
    files = [
        ("File:small.jpg", "9", "07-1", "10", "10"),
        ("File:large.jpg", "8", "07-1;07-2", "30", "40"),
        ("File:large.jpg", "8", "07-1;07-2", "30", "40"),
        ("same size.jpg", "70", "07-2", "40", "30"),
        ("File:odd size.jpg", "1", "07-2", "9e9", "9e9"),
        ("File:File:sizeless.jpg", "5", "07-3", None, "7"),
        ("File:barn.jpg", "6", "07-4", "5", "5"),
    ]
    uploads = spark.createDataFrame(files, "title string, page_id string, monument_id string, width string, height string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "pictured")
    got = jobs.catalogue_picture_job(spark, monuments, uploads, path).collect()
    assert {r.name: (r.image, r.image_source) for r in got} == {
        "Mill": ("own.jpg", "catalogue"),
        "Mill again": ("large.jpg", "upload"),
        "Gate": ("same size.jpg", "upload"),
        "Well": ("File:sizeless.jpg", "upload"),
        "Barn": (None, "none"),
        "Nameless": (None, "none"),
    }
    assert len(got) == 6
