"""The corpus operators applied, with production parameters, to whole tables of a folder.

Each function takes a session and the folder that holds ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monutally.llm import (
    decontaminate,
    language_id,
    packing,
    phrases,
    secret_scan,
    shingle_sets,
    simhash,
    toxicity,
    url_filter,
)
from monutally.llm.quality import check_quality
from monutally.llm.suffix_dedup import remove_repeats
from monutally.llm.token_counts import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(id_col: str, parts: int) -> F.Column:
    """Which of ``parts`` shares of the rows an id belongs to, by a checksum of its text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among the documents linked to it."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to a passage of the benchmark, and a digest of the items found."""
    report = decontaminate.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return report.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each pattern, and where they and random strings lie."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, secret_scan.PATTERNS),
        F.sha2(secret_scan.spans_text(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.sort_array(F.concat("found", "added"))).alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the rows; the others are marked as held out."""
    documents = _table(spark, folder, "documents")
    held_out = _share("doc_id", 3) == 1
    model = language_id.train(documents.where(~held_out & F.col("lang").isNotNull()))
    found = language_id.identify(documents, model)
    return found.select(
        F.col("id").alias("doc_id"),
        (_share("id", 3) == 1).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 1024, end_token=2)
    return packing.pack(pieces, 1024).withColumnRenamed("id", "doc_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    counted = count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048).withColumnRenamed("id", "doc_id")


#: Rules for the pages table.
URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of every page, the url rule it falls under, and whether it may be used."""
    return url_filter.filter_pages(_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; documents of the others are held out."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_share("doc_id", 5) != 0)
    scored = toxicity.score(documents, toxicity.train(labels, documents))
    return scored.select(
        F.col("id").alias("doc_id"),
        (_share("id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_sentence",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the quality rules."""
    return check_quality(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes when each passage of 400 bytes that occurs elsewhere is removed."""
    cleaned = remove_repeats(_table(spark, folder, "documents"), length=400)
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def shared_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85% of their five-word shingles with others, and the one of each group to keep."""
    groups = shingle_sets.near_duplicates(_table(spark, folder, "documents"), length=5, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose parts belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"), threshold=30, longest=4, covered_percent=80, top=2000)
