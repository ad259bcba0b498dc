"""Line deduplication with a log-template tree.

Lines are parsed as log parsers do: a tree of fixed depth sorts them by their
number of words and their first words, and the lines of one leaf are grouped
into templates, in which words that vary have become wildcards.  Words with a
digit are wildcards from the start.  A template that occurs in several
documents stays in the first of them and is dropped from the others.

Short lines, and lines of which most words are wildcards, such as the rows of a
table, say too little to be told from others by a template.  Each is a template
of its own, which only the same words match.

Equal lines are summed up before any leaf is gathered, and a leaf is read as a
sorted stream of which only its templates are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.columns import keeps_other_columns
from streamsight.llm.words import Texts, mix, split_words, text_slices
from streamsight.sources.tables import read_table

LEADING_WORDS = 3
LEAST_WORDS = 4
LIKENESS = 0.8

_WILD = np.uint64(0)


class Lines:
    """The lines of some texts that have words: first byte, byte after the last (without the line feed), row, number
    of words to compare, leaf of the tree, hash of the masked words; and all masked word codes.  Lines of fewer than
    ``least`` words or with more wildcards than other words are hashed as they are, capitals included, have a leaf of
    their own and no words to compare."""

    def __init__(self, texts: Texts, least: int):
        words, data = split_words(texts), texts.data
        digits = np.append(0, np.cumsum((data >= 48) & (data <= 57)))
        wild = digits[words.end] > digits[words.start]
        cuts = np.union1d(np.flatnonzero(data == 10) + 1, texts.offsets[:-1])
        line = np.searchsorted(cuts, words.start, "right") - 1
        self.first = first = np.flatnonzero(np.diff(line, prepend=-1))
        count = np.diff(np.append(first, len(line)))
        wilds = np.append(0, np.cumsum(wild))
        exact = (count < least) | (2 * (wilds[first + count] - wilds[first]) > count)
        as_is = np.repeat(exact, count)
        code = np.where(wild & ~as_is, _WILD, words.code)
        capital = np.flatnonzero((data >= 65) & (data <= 90))
        of = np.searchsorted(words.start, capital, "right") - 1
        capital, of = capital[as_is[of]], of[as_is[of]]
        np.add.at(code, of, mix((capital - words.start[of] + 1).astype(np.uint64)))
        place = np.arange(len(code)) - np.repeat(first, count)
        spread = mix(code + mix(place.astype(np.uint64)))
        self.code = np.add.reduceat(spread, first) if len(first) else spread
        leading = np.add.reduceat(np.where(place < LEADING_WORDS, spread, np.uint64(0)), first) if len(first) else spread
        self.leaf = np.where(exact, self.code, mix(leading + count.astype(np.uint64)))
        self.count = np.where(exact, 0, count)
        self.start = cuts[line[self.first]]
        self.end = np.append(cuts, len(data))[line[self.first] + 1]
        self.row = words.row[self.first]
        self.words = np.where(code == _WILD, 0, (code & np.uint64(0xFFFF)) | np.uint64(1)).astype(np.uint16)


def _lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for texts in text_slices(b.column(2)):
            x = Lines(texts, least)
            key = mix(x.code + mix(x.row.astype(np.uint64)))
            _, new = np.unique(key, return_index=True)
            new.sort()
            words = [x.words[a:a + n].tobytes() for a, n in zip(x.first[new].tolist(), x.count[new].tolist(), strict=True)]
            rows = pa.array(texts.first + x.row[new])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(rows), b.column(1).take(rows), pa.array(x.leaf[new].view(np.int64)), pa.array(x.code[new].view(np.int64)), pa.array(words, pa.binary())],
                ["doc_id", "key", "leaf", "line", "words"])


class Leaf:
    """The templates of one leaf, in the order in which lines began them.

    A line that is like a template differs from it in few words, so it has a whole stretch of words in common with it
    if there is one stretch more than words that may differ.  Templates are looked up by their stretches."""

    def __init__(self, length: int, likeness: float):
        self.likeness, self.size = likeness, 0
        self.words = np.zeros((4, length), np.uint16)
        stretches = int(length * (1 - likeness) + 1e-9) + 1
        first = min(LEADING_WORDS, length)  # lines of a leaf don't differ before
        edges = np.linspace(first, length, stretches + 1).astype(int).tolist() if stretches <= length - first else [0, 0]
        self.stretches = list(enumerate(zip(edges[:-1], edges[1:], strict=True)))
        self.having: defaultdict[tuple[int, bytes], list[int]] = defaultdict(list)

    def _keys(self, words: np.ndarray) -> list[tuple[int, bytes]]:
        return [(i, words[a:e].tobytes()) for i, (a, e) in self.stretches]

    def place(self, own: np.ndarray) -> tuple[int, bool]:
        """The template of a line's words, and whether the line began it."""
        keys = self._keys(own)
        found = [self.having[k] for k in keys if k in self.having]
        if found:
            few = 4 * sum(map(len, found)) < self.size
            near = np.array(sorted(set().union(*found))) if few else np.arange(self.size)
            same = (self.words[near] == own).mean(axis=1)
            best = int(same.argmax())
            at = int(near[best])
            shared = np.where(self.words[at] == own, own, 0)
            if same[best] >= self.likeness and 2 * np.count_nonzero(shared) >= len(own):
                for old, new in zip(self._keys(self.words[at]), self._keys(shared), strict=True):
                    if old != new:
                        self.having[new].append(at)
                self.words[at] = shared
                return at, False
        if self.size == len(self.words):
            self.words = np.concatenate([self.words, np.zeros_like(self.words)])
        self.words[self.size] = own
        for k in keys:
            self.having[k].append(self.size)
        self.size += 1
        return self.size - 1, True


def _templates(batches: Iterator[pa.RecordBatch], likeness: float) -> Iterator[pa.RecordBatch]:
    """Every line with the first document of its template; lines come sorted by leaf and by their first document."""
    leaf, templates, began = None, None, []
    for b in batches:
        leaves, words, first = b.column(0).to_numpy(), b.column(2), b.column(3)
        begins = np.diff(leaves, prepend=leaves[0] - 1) != 0
        alone = begins & np.append(begins[1:], False)
        alone[0] &= leaves[0] != leaf
        source, earlier = np.arange(b.num_rows), []
        for k in np.flatnonzero(~alone).tolist():
            own = np.frombuffer(words[k].as_py(), np.uint16)
            if leaves[k] != leaf:
                leaf, templates, began = leaves[k], Leaf(len(own), likeness), []
            at, new = templates.place(own)
            if new:
                began.append(first[k].as_py())
            else:
                source[k] = b.num_rows + len(earlier)
                earlier.append(began[at])
        if alone[-1]:
            leaf = None
        known = pa.concat_arrays([first, pa.array(earlier, first.type)])
        yield pa.RecordBatch.from_arrays([b.column(1), known.take(pa.array(source)), b.column(4)], ["line", "first", "last"])


def _document() -> Column:
    return F.struct("doc_id", "key")


@keeps_other_columns("doc_id", "text", "n_chars", "n_dropped")
def drop_recurring_lines(docs: DataFrame, least_words: int = LEAST_WORDS, likeness: float = LIKENESS) -> DataFrame:
    """``docs`` without the lines whose template an earlier document has (by ``doc_id``), with ``n_dropped``, the
    number of lines that went; ``n_chars``, if there, is that of the new text.

    Two lines share a template if they have equally many words, the same first words and at least ``likeness``
    of all words alike, half of them without being wildcards.  Lines of fewer than ``least_words`` words or with
    more wildcards than other words must have the same words, in case too.  Repeats within a document stay.  Null
    texts stay null.  Rows with equal ``doc_id`` and text count as one document.  A column ``n_dropped`` is
    replaced."""
    columns = [c for c in docs.columns if c != "n_dropped"]
    key = F.xxhash64("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", key.alias("key"), "text").mapInArrow(
        lambda batches: _lines(batches, least_words), f"doc_id {kind}, key long, leaf long, line long, words binary")
    distinct = lines.groupBy("leaf", "line").agg(F.first("words").alias("words"), F.min(_document()).alias("first"), F.max(_document()).alias("last"))
    ends = f"struct<doc_id:{kind},key:bigint>"
    named = distinct.repartition("leaf").sortWithinPartitions("leaf", "first", "line").select("leaf", "line", "words", "first", "last").mapInArrow(
        lambda batches: _templates(batches, likeness), f"line long, first {ends}, last {ends}")
    # A line that only the first document of its template has stays.
    recurring = named.where(F.col("first") != F.col("last")).select("line", "first")
    drops = (lines.select("doc_id", "key", "line").join(recurring, "line").where(_document() != F.col("first"))
             .groupBy(F.col("key").alias("_key")).agg(F.collect_set("line").alias("_drop")))
    joined = docs.select(*columns, key.alias("_key")).join(drops, "_key", "left").drop("_key")
    at = columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out, dropped, drop = [], np.zeros(b.num_rows, np.int64), b.column(len(columns))
            for texts in text_slices(b.column(at)):
                own = drop.slice(texts.first, texts.rows)
                if own.null_count == len(own):
                    out.append(b.column(at).slice(texts.first, texts.rows))
                    continue
                x, data = Lines(texts, least_words), texts.data
                gone = np.zeros(len(x.code), bool)
                bounds = np.searchsorted(x.row, np.arange(texts.rows + 1))
                for k in np.flatnonzero(own.is_valid()).tolist():
                    a, e = bounds[k:k + 2]
                    gone[a:e] = np.isin(x.code[a:e].view(np.int64), own[k].values.to_numpy())
                dropped[texts.first:texts.first + texts.rows] = np.bincount(x.row[gone], minlength=texts.rows)
                edge = np.zeros(len(data) + 1, np.int64)
                edge[x.start[gone]] += 1
                edge[x.end[gone]] -= 1
                stays = np.cumsum(edge[:-1]) == 0
                length = np.append(0, np.cumsum(stays))[texts.offsets]
                kept = data[stays].tobytes()
                for k, (s, e) in enumerate(zip(length[:-1].tolist(), length[1:].tolist(), strict=True)):
                    text = kept[s:e]
                    whole = texts.offsets[k] == texts.offsets[k + 1] or data[texts.offsets[k + 1] - 1] == 10
                    length_changed = e - s < texts.offsets[k + 1] - texts.offsets[k]
                    out.append(text[:-1] if length_changed and not whole and text.endswith(b"\n") else text)
            texts_out = []
            for x in out:
                texts_out += x.to_pylist() if isinstance(x, pa.Array) else [x.decode("utf-8", "replace")]
            nulls = b.column(at).is_valid().to_pylist()
            text = pa.array([t if v else None for t, v in zip(texts_out, nulls, strict=True)], b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*b.columns[:at], text, *b.columns[at + 1:len(columns)], pa.array(dropped)], [*b.schema.names[:len(columns)], "n_dropped"])

    fields = ", ".join(f"`{c.replace('`', '``')}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    cleaned = joined.mapInArrow(clean, f"{fields}, n_dropped long")
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else cleaned


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    return drop_recurring_lines(read_table(spark, base, "documents"))
