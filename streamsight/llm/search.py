"""The best documents for each of some texts, by the terms they share.

Documents are searched in blocks.  A block keeps, for every sought term, its
documents in the order of what the term adds to their score.  The lists of a
query are read side by side from the top and never looked up out of turn
(R. Fagin et al., "No random access", 2003): what was read of a document is its
least score, and the last entries read bound what the other lists may still add.
Reading ends once every document that may be among the best, or equal to them,
has its final score.  Scores that earlier blocks reached count as well, so later
ones mostly end early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.llm.words import ALNUM, split_words, text_slices
from streamsight.session import scratch_path
from streamsight.sources.tables import read_table

#: Most terms of queries that are sent to the tasks at once; more queries take further reads of the terms.
SENT_TERMS = 1_000_000
#: Entries in the lists of one block.
BLOCK_ENTRIES = 1_000_000
#: Entries that are read of each list at first; each further reading doubles what was read.
FIRST_ENTRIES = 64


class Queries(NamedTuple):
    """Terms of queries, those of a query next to each other: place in the vocabulary, repeats; and where each query starts."""

    term: np.ndarray
    repeats: np.ndarray
    starts: np.ndarray


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for texts in text_slices(b.column(2)):
            words = split_words(texts, ALNUM)
            pairs, n = np.unique(np.stack([words.row.astype(np.uint64), words.code]), axis=1, return_counts=True)
            rows = pa.array(texts.first + pairs[0].astype(np.int64))
            yield pa.RecordBatch.from_arrays([b.column(0).take(rows), b.column(1).take(rows), pa.array(pairs[1].view(np.int64)), pa.array(n)],
                                             ["query", "item_id", "code", "repeats"])


def _entries(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For every document with terms their number, and which of the vocabulary it has, how often."""
    for b in batches:
        for texts in text_slices(b.column(1)):
            words = split_words(texts, ALNUM)
            n = np.bincount(words.row, minlength=texts.rows)
            place = np.minimum(np.searchsorted(vocabulary, words.code), len(vocabulary) - 1)
            known = vocabulary[place] == words.code
            found, tf = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
            row, term = np.divmod(found, len(vocabulary))
            bounds = pa.array(np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, tf)]
            rows = pa.RecordBatch.from_arrays([b.column(0).slice(texts.first, texts.rows), pa.array(n), *lists], ["doc_id", "n", "terms", "tf"])
            yield rows.filter(pa.array(n > 0))


def best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and final scores of all that may be among the ``most`` best of a block, ties with the last included.

    ``lists`` hold rows and what they gain, falling; scores below ``least`` are of no use."""
    lower, read, step = np.zeros(rows, np.int64), 0, FIRST_ENTRIES
    while True:
        for row, gain in lists:
            lower[row[read:read + step]] += gain[read:read + step]
        read, step = read + step, read + step
        upper = lower.copy()
        for row, gain in lists:
            if read < len(row):  # any row but those read may still gain as much as the last one did
                upper += gain[read - 1]
                upper[row[:read]] -= gain[read - 1]
        bar = max(least, 1, int(np.partition(lower, -most)[-most]) if rows >= most else 0)
        open_ = np.flatnonzero(upper >= bar)
        if (upper[open_] == lower[open_]).all():
            return open_, lower[open_]


def _ranked(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, docs: int, terms: int, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for every query."""
    count = len(queries.starts) - 1
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * count

    def search(held: list[pa.RecordBatch]) -> None:
        block = pa.Table.from_batches(held).combine_chunks()
        ids, n = block["doc_id"].to_numpy(), block["n"].to_numpy()
        row = np.repeat(np.arange(len(ids)), np.diff(block["terms"].chunk(0).offsets.to_numpy()))
        term, tf = (block[c].chunk(0).flatten().to_numpy() for c in ("terms", "tf"))
        m = 25 + 75 * n * docs // terms
        gain = weight[term] * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * m[row]))
        order = np.lexsort((-gain, term))
        row, gain = row[order], gain[order]
        bounds = np.searchsorted(term[order], np.arange(len(weight) + 1))
        for q in range(count):
            own = slice(queries.starts[q], queries.starts[q + 1])
            spans = [(bounds[t], bounds[t + 1], r) for t, r in zip(queries.term[own], queries.repeats[own], strict=True)]
            lists = [(row[a:e], gain[a:e] * r) for a, e, r in spans if e > a and gain[a] > 0]
            scores, known = best[q]
            found, score = best_of_block(lists, len(ids), most, int(scores[-1]) if len(scores) == most else 0)
            scores, known = np.append(scores, score), np.append(known, ids[found])
            first = np.lexsort((known, -scores))[:most]
            best[q] = scores[first], known[first]

    held, size = [], 0
    for b in batches:
        held.append(b)
        size += len(b.column(2).flatten())
        if size >= BLOCK_ENTRIES:
            search(held)
            held, size = [], 0
    if size:
        search(held)
    found = [len(scores) for scores, _ in best]
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(count), found)), pa.array(np.concatenate([d for _, d in best] or [[]]).astype(np.int64)),
                                      pa.array(np.concatenate([s for s, _ in best] or [[]]).astype(np.int64))], ["place", "doc_id", "score"])


def _search(docs: DataFrame, terms: DataFrame, folder: str, most: int) -> DataFrame:
    spark, table = docs.sparkSession, terms.orderBy("query").toArrow()
    code = table["code"].to_numpy().view(np.uint64)
    vocabulary = np.unique(np.append(code, np.uint64(0)))  # never empty
    starts = np.unique(table["query"].to_numpy(), return_index=True)[1]
    queries = Queries(np.searchsorted(vocabulary, code), table["repeats"].to_numpy(), np.append(starts, len(table)))
    docs.mapInArrow(lambda batches: _entries(batches, vocabulary), "doc_id long, n long, terms array<int>, tf array<int>").write.parquet(folder)
    entries = spark.read.parquet(folder)
    count, length = entries.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = entries.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    df = np.zeros(len(vocabulary))
    df[held["term"]] = held["count"]
    weight = np.floor(1000 * np.log((2 * count + 2) / (2 * df + 1))).astype(np.int64)
    found = entries.where("doc_id is not null").mapInArrow(
        lambda batches: _ranked(batches, queries, weight, count, length, most), "place long, doc_id long, score long")
    names = spark.createDataFrame(table.select(["query", "item_id"]).take(starts).append_column("place", pa.array(np.arange(len(starts)))))
    return found.join(F.broadcast(names), "place").select("query", "item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents (``doc_id, text``) for each of ``items`` (``item_id, text``).

    Terms are runs of ASCII letters, which count as lower case, ASCII digits and characters beyond ASCII.  A term
    weighs more the fewer documents hold it, and counts for more in short documents; repeats add less and less, while
    repeats in the item count in full.  Only scores above 0 are listed, equal ones by ``doc_id``.

    Null texts have no terms.  Items without ``item_id`` are left out, and so are documents without ``doc_id``, which
    still count in the weights.  Repeated rows of items count once; rows alike only in ``item_id`` are ranked apart.
    Every row of ``docs`` is a document.  Other columns are ignored."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "search")
    wanted = items.where("item_id is not null").select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    wanted.mapInArrow(_query_terms, f"query long, item_id {kind}, code long, repeats long").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    parts = max(1, -(-terms.count() // SENT_TERMS))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search(docs, terms.where(F.pmod("query", F.lit(parts)) == part), f"{folder}/entries-{part}", most) for part in range(parts)]
    rank = F.row_number().over(Window.partitionBy("query", "item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
