"""Schemas of the upload feed and of the normalised upload events."""

from pyspark.sql import types as T

# The upload feed's 15 text columns, in file order; a CSV feed binds them by position.
UPLOAD_COLUMNS: tuple[str, ...] = (
    "title",
    "author",
    "upload_date",
    "monument_id",
    "page_id",
    "width",
    "height",
    "size_bytes",
    "mime",
    "camera",
    "exif_date",
    "categories",
    "special_nominations",
    "url",
    "page_url",
)

UPLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in UPLOAD_COLUMNS])

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType(), True),
        T.StructField("monument", T.StringType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("upload_date_ts", T.TimestampType(), True),
    ]
)

# Columns of the monument catalogue as the jobs use them.
CATALOGUE_COLUMNS: tuple[str, ...] = ("id", "name", "municipality", "image")
