"""The corpus pipeline over a small folder that the test builds."""

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    passage = benchmark.orderBy("item_id").first().text
    plain = documents.where(F.length("text") > 800).orderBy("doc_id").limit(150)
    text = plain.first().text
    # Made-up rows: a copy, a leaked passage, a credential, and texts without a language.
    shuffled = " ".join(sorted(text.split()))
    other = " ".join(sorted(plain.orderBy(F.desc("doc_id")).first().text.split()))
    rows = [
        (900_001, text),
        (900_002, f"{shuffled[:700]} {passage}"),
        (900_003, f"{shuffled} password=abcdef123"),
        (900_004, None),
        (900_005, "12 34"),
        (None, other),
        (None, f"{other[:700]} {passage}"),
    ]
    extra = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], plain.schema)
    plain.union(extra).write.parquet(os.path.join(folder, "documents.parquet"))
    benchmark.write.parquet(os.path.join(folder, "benchmark.parquet"))

    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    seen, unnamed = [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
        unnamed.append(docs.where("doc_id IS NULL").count())
    assert unnamed == [2, 2, 1, 1]
    assert {900_004, 900_005}.isdisjoint(seen[0]) and 900_001 in seen[0]
    assert 900_001 not in seen[1] and 900_002 in seen[1]
    assert 900_002 not in seen[2] and 900_003 in seen[2]
    assert seen[3].keys() == seen[2].keys() and "abcdef123" not in seen[3][900_003]

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen[3])


def test_repeated_rows_leave_one_document(spark, tables):
    plain = spark.read.parquet(f"{tables}/documents.parquet").where(F.length("text") > 800).orderBy("doc_id").limit(20)
    repeated = plain.orderBy("doc_id").limit(1)
    once = corpus_pipeline.keep_one_of_each_group(spark, plain, tables)
    found = corpus_pipeline.keep_one_of_each_group(spark, plain.union(repeated).union(repeated), tables)
    ids = sorted(r.doc_id for r in found.collect())
    assert repeated.first().doc_id in ids and ids == sorted(r.doc_id for r in once.collect())
