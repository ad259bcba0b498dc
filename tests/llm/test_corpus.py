"""Stages of the corpus pipeline, on small documents made up here."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from streamsight.llm import sharding


def test_near_copies_from_four_fifths_on_go(spark):
    rows = []
    for k in range(20):
        words = [f"w{k}x{n}" for n in range(14)]
        # 9 of 11 shingles are shared (0.82) if the last word differs, 8 of 12 (0.67) if the last two do.
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join([*words[:-1], "other"])), (3 * k + 2, " ".join([*words[:-2], "two", "more"]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {k for k, _ in rows if k % 3 != 1}


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 ... 7", None), (4, "\u6f22\u5b57", None), (5, "", None), (6, "7 \u00e9", None), (7, "\u2026", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.tell_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4, 6}


def test_pieces_of_copies_can_be_told_apart(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, "more words " * 3000)], "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len({(p.row_id, p.start) for p in pieces}) == len(pieces) > 3
    assert len({p.row_id for p in pieces}) == 3 and len({p.row_id for p in pieces if p.doc_id == 2}) == 1


def test_fewer_shards_hold_the_same_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit(20).alias("size"), (F.col("id") % 6).cast("int").alias("old_shard"))
    docs.withColumnRenamed("old_shard", "shard").write.partitionBy("shard").parquet(folder)
    sharding.rewrite_affected(sharding.reshard(docs, 4).persist(), folder)
    rows = spark.read.parquet(folder).groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs")).collect()
    assert sorted((r.shard, r.n, r.docs) for r in rows) == [(s, 300, 300) for s in range(4)]
