"""Mapping texts in bounded slices."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows turned into Python objects at a time, so that a batch of long texts is never held twice.
SLICE_ROWS = 256
ARCHIVE = "monutally-package.zip"


def map_batches(
    frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``frame.mapInArrow``, with this package sent along for executors on which it is not installed."""
    context = frame.sparkSession.sparkContext
    if ARCHIVE not in context._python_includes:
        root = Path(__file__).resolve().parents[2]
        path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="monutally-")), ARCHIVE)
        with zipfile.ZipFile(path, "w") as archive:
            for source in sorted((root / "monutally").rglob("*.py")):
                archive.write(source, source.relative_to(root))
        context.addPyFile(path)
    return frame.mapInArrow(run, schema)


def map_texts(
    frame: DataFrame,
    worker: Callable[[], Callable[[list], Sequence[Iterable]]],
    schema: StructType | str,
    text: str = "text",
    binary: bool = False,
) -> DataFrame:
    """Compute columns from every whole text.

    ``worker()`` is called once per task and returns a function from a list of texts (None for null;
    UTF-8 bytes with ``binary``) to one sequence per computed column. ``schema`` names the columns of
    ``frame`` to keep, other than the text, followed by the computed ones.
    """
    names = [c for c in frame.columns if c != text]
    out = _schema(frame, schema)
    arrow_types = _arrow_types(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = part.column(part.schema.get_field_index(text))
                columns = compute((texts.cast(pa.binary()) if binary else texts).to_pylist())
                kept = [part.column(part.schema.get_field_index(n)) for n in names]
                made = [pa.array(c, t) for c, t in zip(columns, arrow_types[len(names) :], strict=True)]
                yield pa.RecordBatch.from_arrays(kept + made, names=out.fieldNames())

    return map_batches(frame, run, out)


def _schema(frame: DataFrame, schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(field.dataType) for field in schema.fields]
