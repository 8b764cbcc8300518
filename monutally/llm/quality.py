"""Quality rules for documents: word statistics, and how well zstandard compresses the text.

Prose compresses to a fairly constant share of its size, which falls as a text gets longer. Text far below that share
repeats itself; text far above it is random data rather than language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.llm.tables import map_texts

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: UTF-8 size up to which a band holds, and the lowest and highest compressed share of a text in it. Below 256 bytes the
#: frame and the first occurrences outweigh any repetition. The upper limits lie just above what manual pages in two
#: dozen languages reach at the smallest size of a band; base64 text stays above 0.75 at any size.
BANDS: list[tuple[float, float, float]] = [
    (127, 0.0, 9.0),
    (255, 0.30, 1.10),
    (383, 0.25, 0.88),
    (511, 0.25, 0.83),
    (639, 0.25, 0.82),
    (767, 0.25, 0.81),
    (895, 0.25, 0.79),
    (1_023, 0.25, 0.775),
    (1_535, 0.18, 0.77),
    (2_047, 0.18, 0.70),
    (4_095, 0.18, 0.66),
    (8_191, 0.12, 0.60),
    (float("inf"), 0.12, 0.52),
]
#: A text longer than this is also compressed in chunks, so that junk in one part does not hide behind the rest. It is
#: rejected if chunks outside the band for their size cover more than this share of it.
CHUNK_BYTES = 1_024
MAX_BAD_SHARE = 0.25
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of a text.

    Words are separated by ASCII white space. A duplicate line has a word and equals an earlier line. A repeated word lies
    in a window of three words that occurs again.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _repeated_words(words: list[bytes]) -> int:
    windows = [*zip(words, words[1:], words[2:])]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    count = reached = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            count += start + 3 - max(start, reached)
            reached = start + 3
    return count


def _in_band(size: int, compressed: int) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= compressed / size <= high


def _bad_bytes(data: bytes, compress: Callable[[bytes], bytes]) -> int:
    """How many bytes lie in chunks outside their band. The last chunk ends with the text and may overlap the one before."""
    if len(data) <= CHUNK_BYTES:
        return 0
    count = reached = 0
    for start in (*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES):
        if not _in_band(CHUNK_BYTES, len(compress(data[start : start + CHUNK_BYTES]))):
            count += start + CHUNK_BYTES - max(start, reached)
            reached = start + CHUNK_BYTES
    return count


def checker(level: int = 3) -> Callable[[list[str | None]], list[tuple]]:
    """A function from texts to their statistics, compressed share and whether that is in its band."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress

    def one(text: str | None) -> tuple:
        data = (text or "").encode()
        if not data:
            return *statistics(""), 0.0, False
        whole = len(compress(data))
        fits = _in_band(len(data), whole) and _bad_bytes(data, compress) <= MAX_BAD_SHARE * len(data)
        return *statistics(text), whole / len(data), fits

    return lambda texts: list(zip(*map(one, texts), strict=True))


def check_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Columns ``id``, the ``STATISTICS``, ``compressed_share``, ``base_failed`` and ``kept``, one row per document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than ``max_repeated_percent`` of them repeated.
    Others are ``kept`` if they compress as prose does. A null text is empty and fails. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"{name} bigint" for name in STATISTICS)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {counts}, compressed_share double, in_band boolean"
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    out = map_texts(rows, checker, schema).withColumn("base_failed", failed)
    return out.withColumn("kept", ~F.col("base_failed") & F.col("in_band")).drop("in_band")
