"""Packing documents into fixed-length training sequences by vector bin packing.

A sequence has three limits at once: ids, pieces, and ids that bear loss (for
instruction data the ids of a prompt bear none).  The next piece is the one
that fits and whose demand has the largest dot product with what the sequence
has left, each measured as a share of its limit; this favours pieces that use
up the roomy dimensions and spares the scarce one.  When no whole piece fits,
the longest one is cut to fill the rest.

Each task packs the rows it reads, a bounded pool of pieces at a time, so
nothing is shuffled and only the last sequence of a task is left unfilled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.subwords import vocabulary_path, word_encoder
from streamsight.llm.words import text_slices
from streamsight.sources.tables import read_table

END_ID = 1


class Limits(NamedTuple):
    """What one sequence holds at most."""

    ids: int = 2048
    pieces: int = 256
    loss_ids: int = 2048


class Piece(NamedTuple):
    """Ids of document ``doc`` from ``start`` on; those before ``prompt`` bear no loss.  ``doc`` holds its ``doc_id``
    and the number of its row."""

    doc: tuple[int, int]
    start: int
    ids: np.ndarray
    prompt: int
    doc_ids: int

    def demand(self) -> tuple[int, int, int]:
        end = self.start + len(self.ids)
        return len(self.ids), 1, max(0, end - max(self.start, self.prompt))

    def cut(self, ids: int, loss_ids: int) -> tuple[Piece, Piece | None]:
        """The longest head within both numbers, and the rest."""
        n = min(ids, max(self.prompt - self.start, 0) + loss_ids, len(self.ids))
        rest = self._replace(start=self.start + n, ids=self.ids[n:]) if n < len(self.ids) else None
        return self._replace(ids=self.ids[:n]), rest


class Pool:
    """Pieces that wait for a sequence."""

    def __init__(self, limits: Limits):
        self.limits = np.array(limits, float)
        self.pieces: list[Piece] = []

    def add(self, piece: Piece | None) -> Iterator[list[Piece]]:
        """Keep a piece; whole sequences are cut off a longer one at once."""
        ids, _, loss_ids = self.limits.astype(int).tolist()
        while piece is not None:
            head, rest = piece.cut(ids, loss_ids)
            if len(head.ids) == ids:
                yield [head]
            else:
                self.pieces.append(head)
            piece = rest

    def sequences(self, leave: int = 0) -> Iterator[list[Piece]]:
        """Fill sequences until at most ``leave`` pieces wait."""
        pieces = self.pieces
        demand = np.array([p.demand() for p in pieces], float).reshape(-1, 3)
        waiting = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > leave:
            room, chosen = self.limits.copy(), []
            while room[0] > 0 and room[1] > 0 and left:
                fits = waiting & (demand <= room).all(axis=1)
                if fits.any():
                    at = int(np.argmax(np.where(fits, demand @ (room / self.limits ** 2), -1)))
                    chosen.append(pieces[at])
                    room -= demand[at]
                    waiting[at], left = False, left - 1
                    continue
                at = int(np.argmax(np.where(waiting, demand[:, 0], -1)))
                head, rest = pieces[at].cut(int(room[0]), int(room[2]))
                if not len(head.ids):
                    break
                chosen.append(head)
                pieces[at] = rest
                demand[at] = rest.demand()
                break
            yield chosen
        self.pieces = [p for p, w in zip(pieces, waiting, strict=True) if w]


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, row_id long"


def pack(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), pool: int = 512) -> DataFrame:
    """Sequences of subword ids from ``docs``: one row per piece with its ``ids`` as little-endian unsigned
    32-bit integers, its place in the document and in the sequence.  A document's ids end with ``END_ID``; a
    null or empty text has that id alone.  Repeated rows are packed each; ``row_id`` tells their pieces apart.  If there is a column
    ``prompt_tokens``, that many leading ids of the document bear no loss; null counts as 0.  Other columns
    are ignored."""
    prompt = F.col("prompt_tokens").cast("long") if "prompt_tokens" in docs.columns else F.lit(None).cast("long")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(prompt, F.lit(0)).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting = word_encoder(vocabulary), Pool(limits)
        number = row = TaskContext.get().partitionId() << 32

        def rows(sequences: Iterator[list[Piece]]) -> list[tuple]:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    doc_id, row_id = p.doc
                    out.append((doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_ids, number, offset, row_id))
                    offset += len(p.ids)
                number += 1
            return out

        def batch(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "row_id"]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

        for b in batches:
            doc, prompts = b.column(0).to_pylist(), b.column(2).to_pylist()
            for texts in text_slices(b.column(1)):
                ids, count = encoder.encode(texts)
                ends = np.cumsum(count)
                found = []
                for k, (n, end) in enumerate(zip(count.tolist(), ends.tolist(), strict=True), texts.first):
                    own = np.append(ids[end - n:end], np.uint32(END_ID))
                    found += rows(waiting.add(Piece((doc[k], row + k), 0, own, prompts[k], n + 1)))
                    if len(waiting.pieces) >= 2 * pool:
                        found += rows(waiting.sequences(pool))
                if found:
                    yield batch(found)
            row += b.num_rows
        if found := rows(waiting.sequences()):
            yield batch(found)

    return docs.mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2048 ids: a row per piece, with a checksum in place of its ids."""
    packed = pack(read_table(spark, base, "documents"), vocabulary_path(), Limits(pieces=Limits().ids))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
