"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables folder) and returns a DataFrame. ``run`` writes what a stage returns to the
shared work folder and reads it back for the next one, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.llm import decontaminate, language_id, packing, secret_scan, simhash
from monutally.operators.broadcast import bounded_broadcast
from monutally.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between two languages go."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    found = language_id.identify(whole, language_id.train(docs), id_col="document")
    return found.where(~F.col("rejected")).select("id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, and of repeated rows any one.

    A document without an id stays only if no document of its group has one. As ids can repeat or be null, the rows are
    numbered, and written so that each keeps its number however often Spark reads it.
    """
    docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("order"), "text")
    groups = simhash.near_duplicates(ranked, shingle=3, max_distance=3, id_col="order")
    first = groups.where(F.col("id._row") == F.col("component._row")).select("id._row")
    return docs.join(first, "_row", "left_semi").drop("_row")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Whether a document goes depends on its text alone, so the text's hash can stand for it. In ten billion documents,
    # less than one is expected to share its hash with a leaked text by chance.
    docs = docs.withColumn("_digest", F.xxhash64("text"))
    found = decontaminate.find_contamination(docs, benchmark, id_col="_digest").select(F.col("id").alias("_digest"))
    return docs.join(bounded_broadcast(materialize(found.distinct(), "leaked")), "_digest", "left_anti").drop("_digest")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials blanked out and the character counts brought up to date."""
    scanned = secret_scan.with_secrets(docs)
    clean = secret_scan.redact(F.col("text"), F.concat("_found", "_added"))
    return scanned.withColumn("text", clean).drop("_found", "_added").withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, with their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, 1024, end_token=2)).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
