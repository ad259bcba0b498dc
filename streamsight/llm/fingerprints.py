"""Document fingerprints from SpotSigs: chains of content words that follow common words.

Common words are spread over running text and seldom over menus or tables, so
the chains that follow them mark a document's own prose (Theobald, Siddharth,
Paepcke, "SpotSigs", 2008).  A fingerprint is the multiset of a text's chains,
labelled with the partition that its size falls into.  Sets from partitions
too far apart can't be alike and aren't compared; others are by Jaccard.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.words import ALNUM, Texts, distinct_sets, mix, split_words, text_slices
from streamsight.sources.tables import read_table

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were which with "
    "au aux ce dans des du est et il la le les par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "con de del el en es las los no para por se su una y"
)
CHAIN_WORDS = 2
#: A content word so many words after the last anchor is an anchor too, which covers texts without common words.
LONGEST_REST = 6
#: Partitions are powers of two of the set size; sets this many partitions apart share too little to be compared.
FAR_APART = 4
ROWS_PER_RANGE, MOST_RANGES = 2_000, 10_000

_anchors = split_words(next(text_slices(pa.array([ANCHORS]))), ALNUM).code
_anchors = np.unique(_anchors)


def spots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``row, chain`` of every text: its chains as 32-bit hashes, sorted; repeats count.  A row's first word is an
    anchor, and a chain that the text's end cuts short counts, so only texts without words have no chain."""
    words = split_words(texts, ALNUM)
    n = len(words.code)
    if not n:
        return words.row, words.code
    every = np.arange(n)
    at = np.minimum(np.searchsorted(_anchors, words.code), len(_anchors) - 1)
    common = _anchors[at] == words.code
    opens = np.diff(words.row, prepend=-1) != 0
    last = np.maximum.accumulate(np.where(common | opens, every, 0))
    anchor = np.flatnonzero(common | opens | (every - last >= LONGEST_REST))
    content = np.append(np.flatnonzero(~common), np.full(CHAIN_WORDS, n))
    follows = np.cumsum(~common)[anchor]  # content words up to and with the anchor
    chain = words.code[anchor]
    row, code = np.append(words.row, -1), np.append(words.code, np.uint64(0))
    for k in range(CHAIN_WORDS):
        word = content[follows + k]
        chain = mix(chain + np.where(row[word] == words.row[anchor], code[word], np.uint64(0)))
    return _numbered(words.row[anchor], chain)


def _numbered(row: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell repeats of a chain in a row apart by their number, so that sets count them as multisets do."""
    order = np.lexsort((chain, row))
    row, chain = row[order], chain[order]
    new = np.append(True, (chain[1:] != chain[:-1]) | (row[1:] != row[:-1]))
    every = np.arange(len(row))
    repeat = every - np.maximum.accumulate(np.where(new, every, 0))
    return distinct_sets(row, mix(chain + repeat.astype(np.uint64)) >> np.uint64(32))


def _bounds(row: np.ndarray, rows: int) -> np.ndarray:
    return np.searchsorted(row, np.arange(rows + 1))


def _written(chain: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Fingerprints as text: partition, colon, chains in base 64."""
    data = chain.astype(">u4").tobytes()
    return [f"{int(e - s).bit_length()}:{base64.b64encode(data[4 * s:4 * e]).decode()}" for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Jaccard likeness of the sets of equal rows, 1 if both are empty, and 0 if their partitions are far apart."""
    size_a, size_b = np.bincount(a[0], minlength=rows), np.bincount(b[0], minlength=rows)
    partition = lambda n: np.frexp(n.astype(float))[1]
    compared = np.abs(partition(size_a) - partition(size_b)) < FAR_APART
    keys = np.concatenate([(row[compared[row]].astype(np.uint64) << np.uint64(32)) | code[compared[row]] for row, code in (a, b)])
    keys.sort()
    both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64), minlength=rows)
    union = size_a + size_b - both
    return np.where(union == 0, 1.0, both / np.maximum(union, 1))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in ranges of ids, each sorted, so that the row after a document is its successor.

    Columns ``range, guest`` come first: at the end of a range stands, as a guest, the first document of the next
    range, and at the end of the last the first of all.  Ranges hold about as many documents each, however ids are
    spread, and each text is shuffled once.  Rows without ``doc_id`` come first; equal ids are ordered by text."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = docs.count()
    ranges = min(MOST_RANGES, n // ROWS_PER_RANGE + 1)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] if shares else None
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    if cuts:
        splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
        ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_range").transform(docs.withColumn("_id", place))
        ranged = ranged.select("doc_id", "text", F.col("_range").cast("int").alias("range"))
    else:
        ranged = docs.withColumn("range", F.lit(0))
    firsts = sorted((r["range"], r["first"]["doc_id"]) for r in ranged.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first")).collect())
    if not firsts:
        return ranged.select("range", F.lit(False).alias("guest"), "doc_id", "text")
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    guests = docs.sparkSession.createDataFrame(before, "first long, host int")  # at most MOST_RANGES rows
    joined = ranged.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    own, guest = F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    placed = joined.withColumn("_place", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    return placed.select("_place.range", "_place.guest", "doc_id", "text").repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compare(ids: list, texts: list[str], following: list[str]) -> Iterator[pa.RecordBatch]:
        edited = []
        for text, after in zip(texts, following, strict=True):
            n = len(text) // 4
            edited.append(text[:len(text) - n] + after[:n])
        rows = len(texts)
        sets = []
        for column in (texts, edited, following):
            whole = pa.array(column, pa.large_string())
            found = [(x.first + row, code) for x in text_slices(whole) for row, code in [spots(x)]]
            sets.append((np.concatenate([r for r, _ in found]).astype(np.int64), np.concatenate([c for _, c in found]).astype(np.uint64)))
        own, other, after = sets
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited]),
            pa.array(_written(own[1], _bounds(own[0], rows))), pa.array(_written(other[1], _bounds(other[0], rows))),
            pa.array(likeness(own, other, rows)), pa.array(likeness(own, after, rows))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kept: tuple | None = None
    ids, texts, following, size = [], [], [], 0
    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if kept is not None and kept[0] == row[0] and not kept[1]:
                ids.append(kept[2])
                texts.append(kept[3])
                following.append(row[3])
                size += len(kept[3])
                if size > 1_000_000:
                    yield from compare(ids, texts, following)
                    ids, texts, following, size = [], [], [], 0
            kept = row
    if ids:
        yield from compare(ids, texts, following)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """For every row of ``doc_id, text`` its fingerprint, that of an edited text, and how alike they are.

    The edited text has the last quarter of the characters replaced by as many of the start of the next document
    by ``doc_id`` (after the last comes the first), or by all if there are fewer.  ``near_next`` compares with the
    next document.  A null text counts as empty; two texts without words are alike (1).  Other columns are
    ignored."""
    return with_next(docs).mapInArrow(_compared, SCHEMA)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the fingerprints of their text and of an edited copy."""
    return fingerprint_documents(read_table(spark, base, "documents"))
