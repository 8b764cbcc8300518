"""Catalogue entries under different ids that probably describe one monument."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.operators.nearby import distance_km, on_grid, usable_coordinates
from monutally.operators.skew import same_text
from monutally.session import materialize


def name_words(name: Column | str) -> Column:
    """The distinct words of a name in lower case: its longest runs of letters and digits."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _telling_words(entries: DataFrame, least: float) -> DataFrame:
    """Columns ``words`` and ``telling``: for each set of words, its rarest ones, of which similar sets share at least one.

    Sets of which a share of ``least`` is common have that share of either set's words in common. Leaving out one word
    less than this, the most frequent ones, thus keeps one of the shared words.
    """
    names = materialize(entries.select("words").distinct(), "name-words")
    uses = names.select("words", F.explode("words").alias("word"))
    frequency = uses.groupBy(F.col("word").alias("counted")).agg(F.count("*").alias("names"))
    counted = uses.join(frequency.hint("merge"), same_text(F.col("word"), F.col("counted")))
    ranked = counted.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("names", "word"))).alias("ranked"))
    shared = F.ceil(F.size("ranked") * least - 1e-9).cast("int")
    return ranked.select("words", F.slice("ranked.word", 1, F.size("ranked") - shared + 1).alias("telling"))


def probable_duplicates(monuments: DataFrame, km: float = 1.0, least_similarity: float = 0.6) -> DataFrame:
    """Columns ``id_a``, ``id_b``, ``distance_km`` and ``similarity``, one row per pair of ids with rows that match.

    Rows match if they lie at most ``km`` apart and their names share at least ``least_similarity`` of all words in
    either. The smallest distance and the largest similarity of a pair's matching rows are given; id_a is the smaller id
    as text. Rows without an id, usable coordinates or a word in their name match nothing.

    Only rows that share a telling word and lie within reach on a grid are compared, so a crowded city or a common word
    alone brings no rows together. All joins sort both sides. Spark would broadcast the written tables for their small
    files, but names repeat so much that these take a hundred times as much memory.
    """
    if not 0 < least_similarity <= 1:
        raise ValueError("least_similarity must be above 0 and at most 1")
    entries = usable_coordinates(monuments.select("id", "lat", "lon", name_words("name").alias("words")))
    entries = entries.where(F.col("id").isNotNull() & F.col("lat").isNotNull() & (F.size("words") > 0)).distinct()
    entries = materialize(entries, "named-positions")
    telling = materialize(_telling_words(entries, least_similarity), "telling-words")
    placed = on_grid(entries.join(telling.hint("merge"), "words"), km)
    placed = materialize(placed.select("id", "lat", "lon", "words", "cell", "reach", F.explode("telling").alias("word")), "placed-names")

    def side(name: str) -> list[Column]:
        return ["word", F.struct("id", "lat", "lon", "words").alias(name)]

    # Each entry stands in one cell and looks into all that it reaches, so every two meet once in either direction.
    looking = placed.select(*side("a"), F.explode("reach").alias("cell"))
    apart = distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    both = F.size(F.array_intersect("a.words", "b.words"))
    similarity = both / (F.size("a.words") + F.size("b.words") - both)
    return (
        looking.join(placed.select(*side("b"), "cell").hint("merge"), ["cell", "word"])
        .where(F.col("a.id") < F.col("b.id"))
        .select(
            F.col("a.id").alias("id_a"),
            F.col("b.id").alias("id_b"),
            apart.alias("distance_km"),
            similarity.alias("similarity"),
        )
        .where((F.col("distance_km") <= km) & (F.col("similarity") >= least_similarity))
        .groupBy("id_a", "id_b")
        .agg(F.min("distance_km").alias("distance_km"), F.max("similarity").alias("similarity"))
    )
