"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, each the raw text of a few documents. Text in
a language shares words with that language's dictionary and so comes out smallest there. Letter case is ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monutally.llm.tables import map_texts

UNDETERMINED = "und"
#: Bytes compressed at once. A frame starts from the dictionary alone, so a long text does not drown it out.
CHUNK_BYTES = 4096
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary text by language."""

    dictionaries: dict[str, bytes]
    level: int = 6


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_documents: int = 256,
    excerpt_chars: int = 2_000,
    dictionary_bytes: int = 112_640,
) -> LanguageModel:
    """Build a dictionary for each language from at most ``sample_documents`` excerpts of ``excerpt_chars``.

    The sample is the documents with the smallest text hashes, so it is the same however the rows are laid out,
    and Spark keeps only that many rows of a language in each task before the shuffle. Copies count once per hash.
    Rows without a text, a letter or a language are ignored.
    """
    rows = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.xxhash64(F.col(text_col)).alias("order"),
        F.substring(F.col(text_col), 1, excerpt_chars).alias("excerpt"),
    ).where(F.col("lang").isNotNull() & F.col("excerpt").rlike(r"\p{L}"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt")))
    texts: dict[str, dict[str, None]] = {}
    for row in ranked.where(F.col("rank") <= sample_documents).orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], {})[row["excerpt"]] = None
    return LanguageModel({lang: _joined(list(t), dictionary_bytes) for lang, t in sorted(texts.items())})


def _joined(excerpts: list[str], size: int) -> bytes:
    return b"\n".join(e.lower().encode() for e in excerpts)[:size]


def identify(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.005, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``id``, ``lang``, ``score``, ``margin`` and ``rejected``, one row per document.

    ``lang`` is the language whose dictionary compresses the whole text best (the first in alphabetical order on
    a tie), or ``und`` for null and for texts without a letter. ``margin`` is by how much the runner-up is larger,
    as a share of its size, and ``score`` maps it to 0..1. A document is ``rejected`` when it is undetermined or the
    margin is under ``min_margin``. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double, margin double"
    out = map_texts(rows, lambda: classifier(model), schema)
    return out.withColumn("rejected", (F.col("lang") == UNDETERMINED) | (F.col("margin") < min_margin))


def classifier(model: LanguageModel) -> Callable[[list[str | None]], list[list]]:
    """A function from texts to their languages, scores and margins."""
    compressors = []
    for lang, content in model.dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=model.level)
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        compressors.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, **options).compress))

    def one(text: str | None) -> tuple[str, float, float]:
        if text is None or not compressors or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        data = text.lower().encode()
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        sizes = sorted((sum(len(compress(chunk)) for chunk in chunks), lang) for lang, compress in compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0, 1.0
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], min(1.0, 0.5 + 2 * margin), margin

    return lambda texts: list(zip(*map(one, texts), strict=True)) or [[], [], []]
