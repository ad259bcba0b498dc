"""Near-duplicate documents by SuperMinHash.

A document is the set of its five-word shingles.  Each shingle draws a random
permutation of the signature's places and puts its k-th smallest-so-far rank at
the k-th of them, so the places of a signature are filled evenly and estimates
vary less than with independent hashes (O. Ertl, "SuperMinHash", 2017).  Later
ranks are larger, so a document is done as soon as no place can fall further,
mostly after two of them.

Equal sets are joined first.  Documents that agree on a band of the signature
share a bucket, where those whose signatures promise enough likeness are
gathered into groups; within a group all pairs are compared on their full
sets, and the confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.buckets import cells, gathered, matrix, pairs, smallest_reached, whole_cells
from streamsight.llm.columns import keeps_other_columns
from streamsight.llm.words import distinct_sets, mix, shingles, split_words, text_slices
from streamsight.operators.components import component_roots
from streamsight.session import scratch_path
from streamsight.sources.tables import read_table

#: 25 bands of 5 places miss a pair of likeness 0.85 about once in two million, one of 0.8 once in 20,000.
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
#: How far below the least likeness an estimate may lie.  Its standard deviation is at most 0.032 at 0.85 and 0.036 at
#: 0.8, where about one pair in 100,000 lies further below.
SLACK = 0.16
#: Shingles of the documents in one block of a group.
BLOCK_SHINGLES = 2_000_000


def super_minhash(row: np.ndarray, code: np.ndarray, rows: int) -> np.ndarray:
    """Signatures of the sets given as ``row, code``; rows without codes have the largest value everywhere."""
    signature = np.full(rows * PLACES, np.iinfo(np.uint64).max)
    drawn = np.zeros((len(row), 0), np.int64)
    for rank in range(PLACES):
        if not len(row):
            break
        chance = mix(code + mix(np.uint64([rank])))
        draw = rank + ((chance & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES - rank)).astype(np.int64)
        if rank == 0:
            place = draw
        elif rank == 1:  # the first swap put 0 at the place it drew
            place = np.where(draw == drawn[:, 0], 0, draw)
        else:
            every = np.arange(len(row))
            if rank == 2:  # most sets are done by now; the rest need their shuffles written out
                order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(row), 1))
                for k in range(2):
                    order[every, drawn[:, k]], order[every, k] = order[every, k], order[every, drawn[:, k]]
            place = order[every, draw].astype(np.int64)
            order[every, draw] = order[every, rank]
        np.minimum.at(signature, row * PLACES + place, np.uint64(rank << 32) | (chance >> np.uint64(32)))
        if rank < 2:
            drawn = np.column_stack([drawn, draw])
        open_rows = signature.reshape(rows, PLACES).max(axis=1) >= np.uint64((rank + 1) << 32)
        going = open_rows[row]
        row, code, drawn = row[going], code[going], drawn[going]
        if rank >= 2:
            order = order[going]
    return signature.reshape(rows, PLACES)


def _sets(texts) -> tuple[np.ndarray, np.ndarray]:
    return distinct_sets(*shingles(split_words(texts), texts.rows))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, BAND_PLACES + 1, dtype=np.uint64))
    for b in batches:
        for texts in text_slices(b.column(1)):
            row, code = _sets(texts)
            count = np.bincount(row, minlength=texts.rows)
            total = np.append(np.uint64(0), np.cumsum(mix(code + np.uint64(1))))
            ends = np.cumsum(count)
            signature = super_minhash(row, code, texts.rows)
            bands = mix((signature.reshape(texts.rows, BANDS, BAND_PLACES) * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            short = mix(signature).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).slice(texts.first, texts.rows), pa.array(count), pa.array((total[ends] - total[ends - count]).view(np.int64)),
                 pa.array([s.tobytes() for s in short], pa.binary()), pa.array([s.tobytes() for s in bands], pa.binary())],
                ["doc_id", "n_shingles", "content", "signature", "bands"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        bands = matrix(b.column(1).to_pylist(), "i8")
        yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(np.repeat(np.arange(len(bands)), BANDS))), pa.array(bands.ravel())], ["id", "bucket"])


def _reached(ids: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    root = smallest_reached(ids, np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int))
    return pa.RecordBatch.from_arrays([pa.array(ids[ids != root]), pa.array(root[ids != root])], ["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between documents of a cell whose signatures agree on a share of ``least`` places."""
    for table, ends in whole_cells(batches):
        signature, side, a, b = matrix(table["signature"].to_pylist(), "u2"), table["side"].to_numpy(), [], []
        for i, j in pairs(ends, side):
            near = np.count_nonzero(signature[i] == signature[j], axis=1) >= least * PLACES
            a.append(i[near])
            b.append(j[near])
        yield _reached(table["id"].to_numpy(), a, b)


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share."""
    code = np.concatenate(sets)
    own = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, at, count = np.unique(code, return_inverse=True, return_counts=True)
    shared = count[at] > 1
    _, at = np.unique(at[shared], return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, own = at[order], own[shared][order]
    out, step = np.zeros((len(sets), len(sets)), np.float32), max(1, 4_000_000 // len(sets))
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, step):
        a, e = np.searchsorted(at, [first, first + step])
        holds = np.zeros((len(sets), min(step, int(at[-1]) + 1 - first)), np.float32)
        holds[own[a:e], at[a:e] - first] = 1
        out += holds @ holds.T
    return out.astype(np.int64)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of a cell whose full sets are alike."""
    for table, ends in whole_cells(batches):
        side, texts, a, b = table["side"].to_numpy(), table["shingles"].to_pylist(), [], []
        for end in np.unique(ends).tolist():
            first = int(np.searchsorted(ends, end))
            sets = [np.frombuffer(t, np.uint64) for t in texts[first:end]]
            size, both = np.array(list(map(len, sets))), common(sets)
            near = np.triu(100 * both >= percent * (size[:, None] + size - both), 1)
            near &= (side[first:end, None] != side[None, first:end]) | (side[first] == 0)
            i, j = np.nonzero(near)
            a.append(first + i)
            b.append(first + j)
        yield _reached(table["id"].to_numpy(), a, b)


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for texts in text_slices(b.column(2)):
            row, code = _sets(texts)
            ends = np.searchsorted(row, np.arange(texts.rows + 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(texts.first, texts.rows) for c in b.columns[:2]), pa.array([code[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                ["id", "bucket", "shingles"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked if their shingle sets share at least ``percent`` of their union.  ``component_id`` is the
    smallest ``doc_id`` reachable, and its document is kept.  Texts that are null or have no word link with
    nothing and are kept, as are rows without ``doc_id``; rows that repeat a ``doc_id`` count as one document.
    Other columns are ignored."""
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text")
    folder = scratch_path(spark, "neardup")
    docs.mapInArrow(_signed, "doc_id long, n_shingles long, content long, signature binary, bands binary").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    copies = usable.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"))
    distinct = usable.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "content"])

    dealt = cells(distinct.select("doc_id", "bands").mapInArrow(_bands, "id long, bucket long"))
    promising = gathered(dealt.join(distinct.select(F.col("doc_id").alias("id"), "signature"), "id")).select("cell", "id", "side", "signature").mapInArrow(
        lambda batches: _alike(batches, percent / 100 - SLACK), "a long, b long")
    groups = component_roots(promising)

    members = (groups.join(docs, groups["node"] == docs["doc_id"]).select("node", "root", "text")
               .mapInArrow(_shingled, "id long, bucket long, shingles binary"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    dealt = cells(members.select("bucket", "id", (F.octet_length("shingles") / 8).alias("weight")), BLOCK_SHINGLES)
    links = gathered(dealt.join(members, ["id", "bucket"])).select("cell", "id", "side", "shingles").mapInArrow(
        lambda batches: _confirmed(batches, percent), "a long, b long")
    same = usable.join(copies, ["content", "n_shingles"]).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = component_roots(links.unionByName(same))
    found = signed.select("doc_id", "n_shingles").join(roots, F.col("doc_id") == F.col("node"), "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the component of near duplicates that they belong to."""
    return near_duplicates(read_table(spark, base, "documents"))


@keeps_other_columns("doc_id", "text")
def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component, its columns as they were."""
    gone = near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
