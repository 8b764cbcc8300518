"""Find passages of evaluation benchmarks in training documents, by winnowing.

A benchmark item is covered by windows of ten words (a shorter item is one window). The fingerprint of a window is
the smallest hash of the k-grams inside it, so a document that holds the window holds the fingerprint as well, and
neighbouring windows mostly share theirs. Documents and items are joined on the fingerprints. The windows behind
each hit are then compared word by word, so that the result is exact and no shared window is missed.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monutally.session import materialize
from monutally.operators.broadcast import bounded_broadcast

WINDOW_WORDS = 10
GRAM_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII that is neither a digit nor a letter separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """The number of ``words``, without making them lower-case."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")).cast("long")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ahead(values: Column, count: int, combine: Callable[..., Column]) -> Column:
    """Combine each element with the ``count - 1`` that follow it; there are fewer of them near the end."""
    return F.transform(values, lambda v, i: combine(v, *(F.get(values, i + step) for step in range(1, count))))


def window_fingerprints(hashes: Column, length: int) -> Column:
    """For each word of a text, given as hashes, the fingerprint of the ``length`` words that start there."""
    gram = min(length, GRAM_WORDS)
    grams = hashes if gram == 1 else _ahead(hashes, gram, F.xxhash64)
    if length == gram:
        return grams
    return _bind(grams, lambda g: _ahead(g, length - gram + 1, F.least))


def _windows(tokens: Column, length: int) -> Column:
    """(length, start, fingerprint, passage) of each full window of ``length`` words."""
    marks = _bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: window_fingerprints(h, length))
    full = F.slice(marks, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0)))
    return F.transform(
        full,
        lambda mark, i: F.struct(
            F.lit(length).alias("length"),
            i.alias("start"),
            mark.alias("mark"),
            F.array_join(F.slice(tokens, i + 1, length), " ").alias("passage"),
        ),
    )


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Columns ``item``, ``length``, ``mark`` and ``passage``, one row per distinct window of an item."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("tokens"))
    sized = [
        F.when(F.least(F.size("tokens"), F.lit(WINDOW_WORDS)) == length, _windows(F.col("tokens"), length))
        for length in range(1, WINDOW_WORDS + 1)
    ]
    windows = items.select("item", F.explode(F.coalesce(*sized)).alias("w"))
    return windows.select("item", "w.length", "w.mark", "w.passage").distinct()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Columns ``id``, ``start``, ``length`` and ``item``: every place where an item's window occurs in a document.

    ``start`` counts words from 0. Null texts have no words. Documents that share an id are reported together, and
    null ids are an id like any other. An item without an id is found, with ``item`` null. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, item_id_col, item_text_col), "benchmark-windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())  # at most ten
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not lengths:
        return texts.select("id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("item")).limit(0)

    def marks(tokens: Column) -> Column:
        hashes = F.transform(tokens, lambda w: F.xxhash64(w))
        each = _bind(hashes, lambda h: F.concat(*(window_fingerprints(h, length) for length in lengths)))
        return F.array_distinct(each)

    known = bounded_broadcast(windows.select("mark"), 1_000_000)
    shared = texts.select("id", F.explode(marks(words(F.col("text")))).alias("mark")).join(known, "mark", "left_semi")
    hits = materialize(shared.groupBy("id").agg(F.collect_set("mark").alias("marks")), "fingerprint-hits")

    def behind(tokens: Column, marks: Column) -> Column:
        return F.concat(
            *(F.filter(_windows(tokens, length), lambda w: F.array_contains(marks, w["mark"])) for length in lengths)
        )

    touched = texts.join(hits.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")))
    candidates = touched.select(
        "id", F.explode(_bind(words(F.col("text")), lambda tokens: behind(tokens, F.col("marks")))).alias("w")
    ).select("id", "w.start", "w.length", "w.passage")
    return candidates.join(bounded_broadcast(windows.drop("mark"), 100_000), ["length", "passage"]).select(
        "id", "start", "length", "item"
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **item_columns: str
) -> DataFrame:
    """Columns ``id``, ``n_words``, ``n_hit`` and ``items`` (sorted item ids), one row per document.

    ``n_hit`` counts the words that lie in any window of an item; overlapping windows count a word once.
    """
    found = materialize(find_contamination(documents, benchmark, id_col, text_col, **item_columns), "contamination")
    before = Window.partitionBy("id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        found.select("id", "start", "length")
        .distinct()
        .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("id")
        .agg(F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    )
    items = found.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = covered.join(items, covered["id"].eqNullSafe(items["id"])).select(
        covered["id"].alias("hit_id"), "n_hit", "items"
    )
    counted = documents.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("n_words"))
    return counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
