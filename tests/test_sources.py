import os
import tempfile

from monutally.schemas import UPLOAD_COLUMNS
from monutally.sources import read_catalogue, read_gazetteer, read_upload_stream


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_gazetteer_csv_lower_cases_columns_and_tolerates_bad_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = write(os.path.join(folder, "places.csv"), 'ADM4_PCODE,ADM4_EN,LAT,LON\nUA0101,"A, B",50.1,n/a\n')
    df = read_gazetteer(spark, path)
    assert df.dtypes == [("adm4_pcode", "string"), ("adm4_en", "string"), ("lat", "double"), ("lon", "double")]
    assert [tuple(r) for r in df.collect()] == [("UA0101", "A, B", 50.1, None)]


def test_catalogue_csv_keeps_text_and_drops_stale_district(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    text = 'id,name,municipality,adm2,image\n01-101-0001,"Church ""St. A""", с. Зоря ,old,\n'
    df = read_catalogue(spark, write(os.path.join(folder, "monuments.csv"), text))
    assert df.columns == ["id", "name", "municipality", "image"]
    assert [tuple(r) for r in df.collect()] == [("01-101-0001", 'Church "St. A"', " с. Зоря ", None)]


def test_upload_stream_binds_columns_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(folder, "in")
    os.makedirs(feed)
    header = ",".join(f"col{i}" for i in range(len(UPLOAD_COLUMNS)))
    values = ["Mill.jpg", "Ostap", "2015-09-12 16:40:05", "68-105-0310;"] + [""] * (len(UPLOAD_COLUMNS) - 4)
    write(os.path.join(feed, "a.csv"), header + "\n" + ",".join(values) + "\n")
    stream = read_upload_stream(spark, feed)
    assert stream.columns == list(UPLOAD_COLUMNS)
    query = (
        stream.writeStream.format("memory")
        .queryName("positional_feed")
        .option("checkpointLocation", os.path.join(folder, "chk"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    row = spark.sql("SELECT author, upload_date, monument_id FROM positional_feed").first()
    assert tuple(row) == ("Ostap", "2015-09-12 16:40:05", "68-105-0310;")


def test_csv_without_line_breaks_is_read_in_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = "".join(f"{i:05d};{'x' * 40}\n" for i in range(20_000))
    path = write(os.path.join(folder, "monuments.csv"), "id;name\n" + rows)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "128k")
    try:
        whole = read_catalogue(spark, path, csv_options={"sep": ";"})
        split = read_catalogue(spark, path, csv_options={"sep": ";", "multiLine": "false"})
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == split.distinct().count() == whole.count() == 20_000
    finally:
        spark.conf.set(key, before)
