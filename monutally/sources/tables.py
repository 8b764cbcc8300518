"""Table readers and writers.

The project's inputs arrive as header CSV (every value text, empty fields null) or as
Parquet copies of the same tables. Readers bind columns by name, keep every value as
text except the gazetteer's coordinates, and never infer types, so codes keep their
leading zeros. The upload stream is the exception: its 15 columns bind by position.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from monutally.schemas import UPLOAD_COLUMNS, UPLOAD_SCHEMA

# Options for CSV written by the project's exporters and by Spark: doubled quotes inside
# quoted fields, fields that span lines, and white space kept as part of the value (names
# and ids can carry stray spaces that matter).
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Text of an upload record that does not have the feed's fields.
BROKEN_RECORD = "record"

# Columns the gazetteer keeps as numbers.
GAZETTEER_NUMERIC = ("lat", "lon")


def _detect_format(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return "csv"
    return "parquet"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    keep_types: tuple[str, ...] = (),
    csv_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table by column name, every column as text except ``keep_types``.

    ``fmt`` is 'csv' or 'parquet'; by default a path ending in .csv is CSV. In CSV the
    ``keep_types`` columns (matched case-insensitively) are read as doubles, and a value
    that is not a number becomes null instead of failing the read. ``csv_options`` override
    ``CSV_OPTIONS``: with ``multiLine`` set to 'false', for files without line breaks inside
    fields, Spark reads a large file in several tasks.
    """
    fmt = fmt or _detect_format(path)
    numeric = {c.lower() for c in keep_types}
    if fmt == "csv":
        df = spark.read.options(**{**CSV_OPTIONS, **(csv_options or {})}, inferSchema="false").csv(path)
        return df.select(
            *[F.col(c).try_cast("double").alias(c) if c.lower() in numeric else F.col(c) for c in df.columns]
        )
    if fmt == "parquet":
        df = spark.read.parquet(path)
        types = dict(df.dtypes)
        return df.select(
            *[
                F.col(c) if c.lower() in numeric or types[c] == "string" else F.col(c).cast("string").alias(c)
                for c in df.columns
            ]
        )
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of tables: ``name.parquet``, or ``name.csv`` when
    only a CSV copy exists."""
    parquet = os.path.join(tables_dir, f"{name}.parquet")
    csv = os.path.join(tables_dir, f"{name}.csv")
    if not os.path.exists(parquet) and os.path.exists(csv):
        return csv
    return parquet


def read_catalogue(
    spark: SparkSession, path: str, fmt: str | None = None, csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Monument catalogue, all text, without the stale district column ``adm2``."""
    return read_table(spark, path, fmt, csv_options=csv_options).drop("adm2")


def read_crosswalk(
    spark: SparkSession, path: str, fmt: str | None = None, csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Legacy-to-current code crosswalk: katotth, koatuu, category, name."""
    return read_table(spark, path, fmt, csv_options=csv_options)


def read_gazetteer(
    spark: SparkSession, path: str, fmt: str | None = None, csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Gazetteer of settlements with the ADM0-ADM4 codes and names, lower-case columns."""
    df = read_table(spark, path, fmt, keep_types=GAZETTEER_NUMERIC, csv_options=csv_options)
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def read_uploads(
    spark: SparkSession, path: str, fmt: str | None = None, csv_options: dict[str, str] | None = None
) -> DataFrame:
    """Upload feed as a batch table with its 15 text columns in file order."""
    df = read_table(spark, path, fmt, csv_options=csv_options)
    return df.select(*UPLOAD_COLUMNS)


def read_upload_stream(
    spark: SparkSession,
    directory: str,
    csv_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upload feed as a stream of header CSV files in ``directory``.

    The 15 columns bind by position whatever the header says, all as text. Malformed
    lines are kept with nulls rather than failing the stream.
    """
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "enforceSchema": "true", **(csv_options or {})}
    reader = spark.readStream.schema(UPLOAD_SCHEMA).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(directory)


def read_upload_records(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every record of the upload CSV files in ``directory``, as a stream that reads none of them as wrong values.

    A record with as many fields as the feed has columns gives these exactly as written, an empty field as null and
    ``""`` as an empty text. Any other record gives its whole text in ``BROKEN_RECORD``, without the line break (U+000A)
    that ends it, which is null for the sound ones.
    """
    options = {
        **CSV_OPTIONS,
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
        "lineSep": "\n",
        "maxCharsPerColumn": "-1",
        # Empty fields are read as this text and then as null; it must not occur as a value.
        "nullValue": uuid.uuid4().hex,
        "emptyValue": "",
        "columnNameOfCorruptRecord": BROKEN_RECORD,
    }
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    schema = StructType([*UPLOAD_SCHEMA.fields, StructField(BROKEN_RECORD, StringType())])
    return spark.readStream.schema(schema).options(**options).csv(directory)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write a result table as Parquet. By default fail rather than replace a table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
