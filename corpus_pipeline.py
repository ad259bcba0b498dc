"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables.  Its result is written as Parquet and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm import language, linededup, mixing, neardup, packing
from streamsight.llm.subwords import vocabulary_path
from streamsight.session import scratch_path
from streamsight.sources.tables import read_table


#: Least share of shingles, in percent, that makes two documents of a corpus near duplicates.
NEAR_PERCENT = 80


def tell_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; if none is labelled, those with a letter."""
    return language.keep_identified(docs, language.fit(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that an earlier document has, and documents of which nothing is left."""
    cleaned = linededup.drop_recurring_lines(docs)
    return cleaned.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs, NEAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has the same expected share."""
    return mixing.replicate(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 ids, a row per piece of a document."""
    return packing.pack(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", tell_languages),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
