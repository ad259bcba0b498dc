"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random signs and fast Hadamard
transforms; its hash is the closest vertex of the cross-polytope, that is, the
largest coordinate with its sign.  Two hashes form a bucket; in each of several
tables a vector also enters the bucket it would fall into next.  All vectors
that share a bucket and a label are then compared by exact cosine.

For pairs at a cosine of 0.98, two probes in six tables miss about one in
100,000; closer pairs are missed less.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.buckets import cells, gathered, matrix, pairs, smallest_reached, whole_cells
from streamsight.llm.words import mix
from streamsight.operators.components import component_roots
from streamsight.sources.tables import read_table

TABLES, HASHES, PROBES = 6, 2, 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, whose length is a power of two, scaled to keep lengths."""
    rows, size = x.shape
    step = 1
    while step < size:
        halves = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """For unit vectors of one length: a row of TABLES * PROBES bucket codes each, by table."""
    rows, size = vectors.shape
    padded = np.zeros((rows, 1 << max(1, (size - 1).bit_length())))
    padded[:, :size] = vectors
    chance, out = np.random.default_rng(size), []
    steps = np.array(list(itertools.product((0, 1), repeat=HASHES)))
    for table in range(TABLES):
        codes, losses = [], []
        for _ in range(HASHES):
            x = padded
            for _ in range(3):
                x = hadamard(x * chance.choice([-1.0, 1.0], x.shape[1]))
            best = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            value = np.take_along_axis(x, best, axis=1)
            order = np.argsort(-np.abs(value), axis=1, kind="stable")
            best, value = np.take_along_axis(best, order, axis=1), np.take_along_axis(value, order, axis=1)
            codes.append(2 * best + (value < 0))
            losses.append(np.abs(value[:, :1]) - np.abs(value))
        loss = sum(losses[k][:, steps[:, k]] for k in range(HASHES))
        code = sum(codes[k][:, steps[:, k]].astype(np.uint64) << np.uint64(20 * k) for k in range(HASHES))
        chosen = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        out.append(mix(np.take_along_axis(code, chosen, axis=1) + mix(np.uint64([size * TABLES + table]))))
    return np.concatenate(out, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sizes = np.array([len(x) for x in b.column(3)])
        for size in np.unique(sizes).tolist():
            part = b.filter(pa.array(sizes == size))
            x = part.column(3).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            with np.errstate(over="ignore"):
                x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            codes = mix(buckets(x) + mix(part.column(2).to_numpy().view(np.uint64))[:, None]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(list(codes)), pa.array([v.tobytes() for v in x], pa.binary())], ["id", "copies", "buckets", "vector"])


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links within cells; of several buckets in which two vectors meet, the first counts."""
    for table, ends in whole_cells(batches):
        ids, side, copies = (table[c].to_numpy() for c in ("id", "side", "copies"))
        bucket, here = np.stack(table["buckets"].to_numpy()), table["bucket"].to_numpy()
        values = table["vector"].to_pylist()
        vectors, lengths = matrix(values, "f8"), np.fromiter(map(len, values), int, len(values))
        links, a, b = np.zeros(len(ids), np.int64), [], []
        for i, j in pairs(ends, side):
            near = (np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least) & (lengths[i] == lengths[j])
            i, j = i[near], j[near]
            shared = (bucket[i][:, :, None] == bucket[j][:, None, :]).any(axis=2)
            first = bucket[i, shared.argmax(axis=1)] == here[i]
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            a.append(i)
            b.append(j)
        root = smallest_reached(ids, np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int))
        found = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(root[found]), pa.array(links[found])], ["id", "root", "links"])


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of equal label and length are linked at a cosine of ``least`` or more.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest ``vec_id`` reachable, and the row of that id is kept.
    Null, empty and zero vectors, those with a null or non-finite component, and rows with a null label or id
    link with nothing and are kept.  Repeated rows link with each other; other columns are ignored."""
    vectors = vectors.select("vec_id", "label", "embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    hashed = distinct.select("id", "copies", F.xxhash64("label"), "embedding").mapInArrow(
        _hashed, "id long, copies long, buckets array<long>, vector binary")
    members = hashed.select("id", F.explode("buckets").alias("bucket"))
    dealt = cells(members)
    found = gathered(dealt.join(hashed, "id")).select("cell", "bucket", "side", "id", "copies", "buckets", "vector").mapInArrow(
        lambda batches: _linked(batches, least), "id long, root long, links long").checkpoint()
    roots = component_roots(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    linked = usable.join(reached, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    unusable = F.col("vec_id").isNull() | F.col("label").isNull() | ~F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alone = vectors.where(unusable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.98 and their component."""
    return link_vectors(read_table(spark, base, "embeddings"))
