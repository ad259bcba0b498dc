"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over
its share of the documents.  A document's number of copies is drawn from the
Poisson distribution of that mean by inverting it at a uniform number hashed
from the seed and the document, so every run and every retried task draws the
same copies.  The copies are then spread over all partitions and ordered by
another hash, which shuffles the mixture globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.columns import keeps_other_columns
from streamsight.sources.tables import read_table

SENT_SOURCES = 10_000
#: Copies of a document that are listed in one array; the only document of a source may need millions.
LISTED_COPIES = 1_000


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """The least count worth drawing and the probabilities of at most that count, one more, and so on.
    What lies outside 12 standard deviations (and 30) has a chance far below one in 2**53."""
    reach = 12 * math.sqrt(rate) + 30
    low = max(0, math.floor(rate - reach))
    counts = np.arange(low, math.ceil(rate + reach) + 1)
    if rate <= 0:
        return 0, [1.0]
    factorials = np.array([math.lgamma(k + 1) for k in counts.tolist()])
    return low, np.cumsum(np.exp(counts * math.log(rate) - rate - factorials)).tolist()


def _tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for x in frames:
        found = [poisson_table(r) for r in x["rate"]]
        yield x.assign(low=[a for a, _ in found], at_most=[b for _, b in found])


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / float(1 << 53)


@keeps_other_columns("doc_id", "text", "source", "copy", "rate")
def replicate(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7, size: float = 1.0) -> DataFrame:
    """Copies of ``docs`` in global random order, with their number ``copy`` (from 1) and the ``rate`` of their
    source; columns of these names are replaced.

    ``weights`` has ``source, weight``; sources without a weight, or all if it is None, weigh 1.  A null source
    is a source of its own.  The mixture has about ``size`` times as many rows as ``docs``.  Rows with equal
    ``doc_id`` and ``text`` get equal numbers of copies."""
    docs = docs.drop("copy", "rate")
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        asked = weights.groupBy(F.col("source").alias("asked")).agg(F.max("weight").cast("double").alias("weight"))
        counts = counts.join(asked, F.col("source").eqNullSafe(F.col("asked")), "left").select("source", "n", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("sources")).first()
    rate = F.col("weight") / F.lit(float(total["weight"] or 1)) * F.lit(size * (total["n"] or 0)) / F.col("n")
    rates = counts.select(F.col("source").alias("_of"), rate.alias("rate")).mapInPandas(
        _tables, f"_of {docs.schema['source'].dataType.simpleString()}, rate double, low long, at_most array<double>")
    if total["sources"] <= SENT_SOURCES:
        rates = F.broadcast(rates)
    drawn = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.col("low") + F.size(F.filter("at_most", lambda p: p <= drawn))
    first = F.col("_block") * F.lit(LISTED_COPIES) + 1
    mixed = (docs.join(rates, F.col("source").eqNullSafe(F.col("_of")))
             .withColumn("_copies", copies.cast("int")).where("_copies > 0")
             .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / LISTED_COPIES).cast("int"))))
             .withColumn("copy", F.explode(F.sequence(first, F.least("_copies", first + (LISTED_COPIES - 1))))))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"))
    return mixed.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select(*docs.columns, "copy", "rate")


def balanced_sources(spark: SparkSession, base: str) -> DataFrame:
    """The documents mixed so that every source has the same expected share."""
    return replicate(read_table(spark, base, "documents"))
