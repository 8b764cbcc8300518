"""Toxicity of documents and the sentences that cause it, learned from labels of whole documents.

Nobody labels sentences, so the model treats a document as a bag of them (multiple-instance learning). Each sentence
has a probability from a logistic model of its words, and a document is toxic unless every sentence is harmless:
1 - product(1 - p), the noisy-or. Its likelihood is maximised on the document labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import exp, expm1, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monutally.llm.tables import map_texts
from monutally.session import materialize

_SENTENCE_END = regex.compile(r"[.!?\n]+")
_WORD = r"\p{L}+"
_WORDS = regex.compile(_WORD)
#: Inflected insults share their first letters, which count as a feature of their own.
STEM_LETTERS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds that a sentence is toxic: ``bias`` plus the weights of its words."""

    bias: float
    weights: dict[str, float]


def train(
    labelled: DataFrame,
    documents: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_per_label: int = 10_000,
    vocabulary: int = 2_000,
) -> ToxicityModel:
    """Fit the model to at most ``sample_per_label`` documents of each label, those with the smallest id hashes.

    ``labelled`` has ids and labels (0 or 1; others are ignored). The ``vocabulary`` words whose document frequency differs
    most between the labels are the features; Spark counts them, and only their places in the sample's sentences reach
    the process that fits the weights. With one label alone the model knows no words.
    """
    rows = labelled.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where(F.col("label_id").isNotNull() & F.col("label").isin(0, 1)).withColumn("order", F.xxhash64("label_id"))
    chosen = [rows.where(F.col("label") == v).orderBy("order", "label_id").limit(sample_per_label) for v in (0, 1)]
    # The sample's bound is also the broadcast's.
    sample = materialize(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
            F.broadcast(chosen[0].union(chosen[1])), F.col("id") == F.col("label_id")
        ).select("label", F.lower(F.coalesce("text", F.lit(""))).alias("text")),
        "labelled-sample",
    )
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(-20.0 if 1 not in sizes else 20.0, {})
    found = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    stems = F.transform(found, lambda word: F.concat(F.substring(word, 1, STEM_LETTERS), F.lit("*")))
    words = sample.select("label", F.explode(F.array_distinct(F.concat(found, stems))).alias("word"))
    seen = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= 3)
    # Chi-square of the word against the label.
    n, toxic = sum(sizes.values()), sizes[1]
    expected = F.col("all") * toxic / n
    chi = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - F.col("all") / (n + 1.0)))
    ranked = seen.orderBy(chi.desc(), "word").limit(vocabulary).collect()
    index = {r["word"]: i for i, r in enumerate(ranked)}
    # Arrow keeps the places of the words as plain numbers, a few bytes each.
    bags = map_texts(sample, lambda: partial(_features, index), "label int, words array<int>, sizes array<int>, plain int").toArrow()
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = [totals[v] / sizes[v] for v in (0, 1)]
    bias, weights = _fit(bags, len(index), share)
    return ToxicityModel(bias, {word: float(weights[i]) for word, i in index.items()})


def _features(index: dict[str, int], texts: list[str]) -> tuple[list, list, list]:
    """For each text: the known words of its sentences in a row, how many each has, and the sentences that have none."""
    words, sizes, plain = [], [], []
    for text in texts:
        found = [sorted({index[w] for w in _words(s) if w in index}) for s in sentences(text)]
        words.append([w for sentence in found for w in sentence])
        sizes.append([len(sentence) for sentence in found if sentence])
        plain.append(len(found) - len(sizes[-1]))
    return words, sizes, plain


def sentences(text: str) -> list[str]:
    """The parts of a text between sentence ends and line breaks, without empty ones."""
    return [part for part in _SENTENCE_END.split(text) if part.strip()]


def _words(sentence: str) -> list[str]:
    """The words of a sentence and the stems they start with, each stem marked by a star."""
    words = _WORDS.findall(sentence)
    return words + [word[:STEM_LETTERS] + "*" for word in words]


def _fit(
    bags: pa.Table, words: int, share: list[float], steps: int = 400, decay: float = 1e-4
) -> tuple[float, np.ndarray]:
    """Gradient ascent (Adam) on the noisy-or likelihood, with each label weighted by its ``share`` of all rows."""
    bags = bags.combine_chunks()
    count, labels = len(bags), bags["label"].to_numpy()
    lengths = pc.list_value_length(bags["sizes"]).to_numpy()
    # Sentences without a known word are all alike: each text has one more, which counts several times.
    bag_of = np.r_[np.repeat(np.arange(count), lengths), np.arange(count)]
    sizes = np.r_[pc.list_flatten(bags["sizes"]).to_numpy(), np.zeros(count, np.int64)]
    times = np.r_[np.ones(len(sizes) - count), bags["plain"].to_numpy()]
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    word_of = pc.list_flatten(bags["words"]).to_numpy()
    weight = np.where(labels == 1, share[1], share[0])
    weight = weight / weight.sum()
    # The last parameter is the bias.
    theta = np.zeros(words + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = np.clip(theta[-1] + np.bincount(sentence_of, theta[word_of], len(sizes)), -30, 30)
        p = 1 / (1 + np.exp(-odds))
        harmless = np.exp(np.bincount(bag_of, times * np.log1p(-np.minimum(p, 1 - 1e-12)), count))
        pull = np.where(labels == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0) * weight
        slope = times * p * pull[bag_of]
        gradient = np.r_[np.bincount(word_of, slope[sentence_of], words), slope.sum()]
        gradient[:-1] -= decay * theta[:-1] / max(words, 1)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return float(theta[-1]), theta[:-1]


def scorer(model: ToxicityModel) -> Callable[[list[str | None]], list[list]]:
    """A function from texts to their score, most toxic sentence and that sentence's probability."""
    known = {word: weight for word, weight in model.weights.items() if weight}

    def one(text: str | None) -> tuple[float, str | None, float]:
        harmless, worst, highest = 0.0, None, 0.0
        for sentence in sentences(text or ""):
            odds = model.bias + sum(known[w] for w in {*_words(sentence.lower())} & known.keys())
            p = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
            harmless += log1p(-min(p, 1 - 1e-12))
            if p > highest:
                worst, highest = sentence.strip(), p
        return -expm1(harmless), worst, highest

    return lambda texts: list(zip(*map(one, texts), strict=True))


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``score`` (0 to 1), ``worst_sentence`` and ``sentence_score``, one row per document.

    A text without sentences, or null, scores 0. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, worst_sentence string, sentence_score double"
    return map_texts(rows, lambda: scorer(model), schema)
