"""Comparing the rows that share a bucket, however large a bucket is.

A bucket within bounds is one cell.  A larger one is cut into blocks, and every
pair of blocks is a cell of its own, so no task gathers a whole hot bucket and
no pair of rows is left out.  A cell reports linked rows by the smallest of
them that they reach, never pair by pair, so results grow with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def cells(members: DataFrame, most: float | None = None) -> DataFrame:
    """``id, bucket, cell, side`` from the columns ``bucket, id`` (and ``weight``, if ``most`` limits its sum in a block).

    Buckets with a single row are dropped.  ``side`` is 0 where all rows of a cell are to be compared, else 1 or 2,
    and rows are to be compared across sides only.  Blocks grow with the square root of a bucket's rows, which
    balances the size of cells and the number of copies of a row."""
    weight = F.sum("weight") if most else F.lit(0.0)
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), weight.alias("weight")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / F.greatest(F.lit(float(BLOCK_ROWS)), F.sqrt("n")), F.col("weight") / F.lit(float(most or 1))))
    sizes = sizes.select("bucket", F.least(blocks, F.col("n")).cast("int").alias("blocks"))
    dealt = members.select("bucket", "id").join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id", F.lit(5)), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    return dealt.select("id", "bucket", F.xxhash64("bucket", low, high).alias("cell"), side.cast("int").alias("side"))


def gathered(rows: DataFrame) -> DataFrame:
    """Rows with the columns ``cell, id``, those of a cell next to each other in one partition and ordered by id."""
    return rows.repartition("cell").sortWithinPartitions("cell", "id")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup the batches of ``gathered`` rows so that none cuts a cell; with each, the end of every row's cell."""
    rest = None

    def ends(table: pa.Table) -> np.ndarray:
        cell = table["cell"].to_numpy()
        last = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
        return np.repeat(last, np.diff(last, prepend=0))

    for b in batches:
        table = pa.Table.from_batches([b])
        if rest is not None and len(rest):
            table = pa.concat_tables([rest, table]).combine_chunks()
        cell = table["cell"].to_numpy()
        other = np.flatnonzero(cell != cell[-1]) if len(cell) else []
        cut = int(other[-1]) + 1 if len(other) else 0
        rest = table.slice(cut)
        if cut:
            yield table.slice(0, cut), ends(table.slice(0, cut))
    if rest is not None and len(rest):
        yield rest, ends(rest)


def matrix(values: list[bytes], kind: str) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix, shorter ones filled up with zeros."""
    size = max(map(len, values), default=0)
    return np.frombuffer(b"".join(v.ljust(size, b"\0") for v in values), kind).reshape(len(values), -1)


def pairs(ends: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare, a diagonal of all cells at a time."""
    row, step = np.arange(len(ends)), 1
    while len(row := row[row + step < ends[row]]):
        other = row + step
        chosen = (side[row] == 0) | (side[row] != side[other])
        if chosen.any():
            yield row[chosen], other[chosen]
        step += 1


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row the smallest id that links between rows ``a`` and ``b`` reach from it."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    root, a, b = np.arange(len(ids)), rank[a], rank[b]
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for x in (a, b, before[a], before[b]):
            np.minimum.at(root, x, least)
        root = root[root]
        if (root == before).all():
            break
    return ids[order][root[rank]]
