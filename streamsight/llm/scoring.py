"""Scoring texts with a language model learned from the corpus.

The model is the causal self-attention over subword ids of ``attention``.  It
gives each subword, and the end of the text, a probability after what stands
before it; a word's is the product over its subwords.  A word's plain share of
all words in the training documents smooths this with a small weight.

The attention model is learned from all training texts: a first model is fitted on
stretches of a bounded number of them, then every task continues it on its own
texts, from end to end, and the weights are averaged.  Texts are spelled once, and
kept beside their subword ids for training and scoring.

Frequent words are sent to every task, as a table of bounded size; the counts
of all others are joined.  Beside the model's score stands the plain score by
word counts as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm import attention
from streamsight.llm.subwords import vocabulary_path, word_encoder
from streamsight.llm.words import SLICE_BYTES, Texts, mix, split_words, text_slices
from streamsight.session import scratch_path
from streamsight.sources.tables import read_table

#: Number of documents for the first model, fewest words that it takes of each, and words that every task gets.
FIRST_DOCUMENTS, STRETCH_WORDS, SENT_WORDS = 4_000, 64, 500_000
#: Weight of a word's plain share of all words.
SMOOTHING = 0.1
#: Text that is spelled at once, and blocks of subwords that are read at once.
SPELLED_BYTES, READ_BLOCKS = SLICE_BYTES // 4, 2048
#: The code that the end of a text has among words.
END_WORD = -1
#: Weights with a row for every subword, and all others.
_BY_SUBWORD, _OTHERS = ("embed", "own"), ("query", "key", "value", "near", "out")


class Frequent(NamedTuple):
    """Sorted codes of frequent words and their counts."""

    codes: np.ndarray
    counts: np.ndarray

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether words are frequent, and where they are."""
        codes, of = np.unique(code, return_inverse=True)  # sorted look-ups stay in the cache
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return (self.codes[at] == codes)[of], at[of]


class Spelling(NamedTuple):
    """The rank of every subword id by frequency, and the weights of the attention model, which reads ranks."""

    rank: np.ndarray
    weights: dict[str, np.ndarray]


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Of every text ``size`` consecutive words, or all, at a place that its first and last words choose."""
    for b in batches:
        for texts in text_slices(b.column(0)):
            words = split_words(texts)
            count = np.bincount(words.row, minlength=texts.rows)
            has = np.flatnonzero(count)
            first, count = (np.cumsum(count) - count)[has], count[has]
            chance = mix(words.code[first] + mix(words.code[first + count - 1]))
            a = first + (chance % np.maximum(count - size + 1, 1).astype(np.uint64)).astype(np.int64)
            e = np.minimum(a + size, first + count) - 1
            data = texts.data.tobytes()
            text = [data[i:j].decode("utf-8", "replace") for i, j in zip(words.start[a].tolist(), words.end[e].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(text, pa.string())], ["text"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and ends of a few texts with their counts."""
    for b in batches:
        for texts in text_slices(b.column(0), 2 * SLICE_BYTES):
            code, n = np.unique(split_words(texts).code.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(code, END_WORD)), pa.array(np.append(n, texts.rows))], ["code", "n"])


def _spelled(texts: Texts, vocabulary: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids, how many each text has, and text and number of ids of every word between white space."""
    words, ids, length = word_encoder(vocabulary).encode_words(texts)
    count = np.bincount(words.row, weights=length, minlength=texts.rows).astype(np.int64)
    joins = np.zeros(len(words.start), bool)
    joins[1:] = (words.start[1:] == words.end[:-1]) & (words.row[1:] == words.row[:-1])
    first = np.flatnonzero(~joins)
    return ids.astype(np.int64), count, words.row[first], np.add.reduceat(length.astype(np.int64), first) if len(first) else first


def _joined(ids: np.ndarray, row: np.ndarray, length: np.ndarray, rows: int, size: int) -> pa.Array:
    """For each text its subword ids plus 1, with a 0 after every word; ``size`` is that of the vocabulary."""
    ends = np.cumsum(length + 1) - 1
    found = np.zeros(len(ids) + len(length), np.min_scalar_type(size))
    inside = np.ones(len(found), bool)
    inside[ends] = False
    found[inside] = ids + 1
    offsets = np.append(0, np.append(-1, ends)[np.cumsum(np.bincount(row, minlength=rows))] + 1) * found.itemsize
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found)])


def _parted(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_joined`` wrote: subword ids, how many each text has, and how many each word has."""
    kind = np.min_scalar_type(size)
    found = texts.data.view(kind)
    ends = np.flatnonzero(found == 0)
    bounds = texts.offsets // kind.itemsize
    return found[found != 0].astype(np.int64) - 1, np.diff(bounds - np.searchsorted(ends, bounds)), np.diff(ends, prepend=-1) - 1


def _spelled_slices(text: pa.Array, ids: pa.Array, size: int) -> Iterator[tuple[Texts, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Slices of texts as they were spelled, each with what ``_parted`` finds for it."""
    for texts in text_slices(text, SPELLED_BYTES):
        yield texts, _parted(next(text_slices(ids.slice(texts.first, texts.rows), ids.nbytes)), size)


def spelled_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, text, held_out`` with the subword ids of the text."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention.keep_freed_memory()
        size = word_encoder(vocabulary).tokenizer.get_vocab_size()
        for b in batches:
            for texts in text_slices(b.column(1), SPELLED_BYTES):
                ids, _, row, length = _spelled(texts, vocabulary)
                yield pa.RecordBatch.from_arrays([*b.slice(texts.first, texts.rows).columns, _joined(ids, row, length, texts.rows, size)], ["doc_id", "text", "held_out", "ids"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(spelled, "doc_id long, text string, held_out boolean, ids binary")


def frequent_words(counts: DataFrame) -> Frequent:
    """The ``SENT_WORDS`` most frequent words."""
    top = counts.where((F.col("code") != END_WORD) & (F.col("n") > 1)).orderBy(F.desc("n"), "code").limit(SENT_WORDS).toArrow().sort_by("code")
    return Frequent(top["code"].to_numpy(), top["n"].to_numpy()) if len(top) else Frequent(np.zeros(1, np.int64), np.zeros(1, np.int64))


def _as_rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of one width: one for every subword, then the others end to end."""
    own = np.column_stack([weights[k] for k in _BY_SUBWORD])
    rest = np.concatenate([weights[k].ravel() for k in _OTHERS])
    return np.concatenate([own, np.pad(rest, (0, -len(rest) % own.shape[1])).reshape(-1, own.shape[1])])


def _from_rows(rows: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    size, width = like["embed"].shape
    found = {"embed": rows[:size, :width], "own": rows[:size, width:]}
    ends = np.cumsum([like[k].size for k in _OTHERS])
    found |= {k: part.reshape(like[k].shape) for k, part in zip(_OTHERS, np.split(rows[size:].ravel(), ends), strict=False)}
    return {k: np.ascontiguousarray(found[k], np.float32) for k in like}


def fit_spelling(stretches: DataFrame, training: DataFrame, ends: float, vocabulary: str) -> Spelling:
    """The attention model, learned first from the stretches and then from all training texts, given with their ids;
    ``ends`` is the number of texts for each word."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention.keep_freed_memory()
        text = sorted(x for b in batches for x in b.column(0).to_pylist())
        text = [text[k] for k in np.random.default_rng(7).permutation(len(text))]
        parts = [_spelled(x, vocabulary) for x in text_slices(pa.array(text, pa.large_string()), SPELLED_BYTES)]
        if not parts:
            return
        ids, count, _, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        seen = np.bincount(ids, minlength=word_encoder(vocabulary).tokenizer.get_vocab_size())
        order = np.argsort(-seen, kind="stable")
        rank = np.argsort(order)
        x = attention.windows(rank[ids], count)
        x = x._replace(place=np.where(x.next == attention.EDGE, -1, x.place))  # a stretch ends anywhere
        weights = attention.train(attention.new_weights(np.append(ends * len(length), seen[order])), x, 0.01, epochs=4)
        yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in (rank, *weights.values())], pa.binary())], ["weights"])

    begun = [r[0] for r in stretches.repartition(1).mapInArrow(begin, "weights binary").collect()]
    size = word_encoder(vocabulary).tokenizer.get_vocab_size()
    start = attention.new_weights(np.zeros(size + 1))
    if not begun:
        return Spelling(np.arange(size), start)
    rank = np.frombuffer(begun[0], np.int64)
    start = {k: np.frombuffer(x, np.float32).reshape(v.shape) for (k, v), x in zip(start.items(), begun[1:], strict=True)}
    sent = stretches.sparkSession.sparkContext.broadcast(Spelling(rank, start))
    rows = _as_rows(start)
    names = [f"v{k}" for k in range(rows.shape[1])]

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's weights, times how often it met the subword, or any."""
        attention.keep_freed_memory()
        rank, weights = sent.value
        own, met = attention.Training(weights), np.zeros(size + 1)
        for b in batches:
            for texts, (ids, count, _) in _spelled_slices(b.column(0), b.column(1), size):
                x = attention.windows(rank[ids], count)
                for k in range(0, len(x.first), READ_BLOCKS):
                    own.learn(x.part(k, k + READ_BLOCKS), 0.003)
                met += np.bincount(rank[ids] + 1, minlength=size + 1)
                met[attention.EDGE] += texts.rows
        found = _as_rows(own.weights)
        met = np.append(met, np.full(len(found) - len(met), met.sum()))
        at = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(met[at]), *(pa.array(x) for x in (found[at] * met[at, None]).T)], ["at", "met", *names])

    found = training.mapInArrow(go_on, ", ".join(["at long", "met double", *(f"{k} double" for k in names)])).groupBy("at").agg(
        *((F.sum(k) / F.sum("met")).alias(k) for k in names)).toArrow()  # a row for every subword, and a few more
    rows[found["at"].to_numpy()] = np.column_stack([found[k].to_numpy() for k in names])
    return Spelling(rank, _from_rows(rows, start))


def spell(ids: np.ndarray, count: np.ndarray, length: np.ndarray, spelling: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of every word between white space when spelled out after all before it, and of every text's end.
    Texts have ``count`` subword ids each, words ``length``."""
    x, reader = attention.windows(spelling.rank[ids], count), attention.Reader(spelling.weights)
    value = np.zeros(len(ids) + len(count))
    for k in range(0, len(x.first), READ_BLOCKS):
        place, found = reader.log10_next(x.part(k, k + READ_BLOCKS))
        value[place] = found
    last = np.cumsum(count + 1) - 1
    total = np.append(0, np.cumsum(np.delete(value, last)))
    ends = np.cumsum(length)
    return total[ends] - total[ends - length], value[last]


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text, learned from the rows that are
    not ``held_out``; scores are log10 probabilities.

    Words are lower-cased in A-Z and separated by ASCII white space; a text's end counts as a word.  ``base_score``
    sums the log10 of (count + 1) / (words + distinct words + 1) over its words, ``n_known`` counts those seen in
    training.  Null texts count as empty; rows that repeat a ``doc_id`` are scored as one document; other columns
    are ignored."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("text")
    folder = scratch_path(spark, "scoring")
    training.mapInArrow(_counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    train_tokens, distinct, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("code") == END_WORD, F.col("n"))), F.lit(0))).first()
    some = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000 * FIRST_DOCUMENTS / max(1, ends))
    size = STRETCH_WORDS * max(1, FIRST_DOCUMENTS // max(1, ends))  # fewer documents give more of their words
    training.where(some).mapInArrow(lambda batches: _stretches(batches, size), "text string").write.parquet(f"{folder}/stretches")
    words = max(1, train_tokens)
    spelled_documents(docs, vocabulary).write.parquet(f"{folder}/spelled")
    texts = spark.read.parquet(f"{folder}/spelled")
    spelling = fit_spelling(spark.read.parquet(f"{folder}/stretches"), texts.where("not held_out").select("text", "ids"), ends / max(1, train_tokens - ends), vocabulary)
    sent = spark.sparkContext.broadcast((frequent_words(counts), spelling))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: totals over frequent words and its end, and its other words with their probability when spelled."""
        attention.keep_freed_memory()
        frequent, spelling = sent.value
        weight, share = np.log10(frequent.counts + 1.0), SMOOTHING * frequent.counts / words
        for b in batches:
            for texts, parts in _spelled_slices(b.column(1), b.column(2), len(spelling.rank)):
                found, (spelled, end) = split_words(texts), spell(*parts, spelling)
                spelled, end = ((1 - SMOOTHING) * 10 ** np.maximum(x, -300) for x in (spelled, end))
                row, code = found.row, found.code.view(np.int64)
                known, at = frequent.find(code)
                at = at[known]
                sums = [np.bincount(row[known], weights=x, minlength=texts.rows) for x in (weight[at], np.log10(share[at] + spelled[known]))]
                others = np.append(0, np.cumsum(np.bincount(row[~known], minlength=texts.rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(texts.first, texts.rows), pa.array(np.bincount(row, minlength=texts.rows) + 1), pa.array(np.bincount(row[known], minlength=texts.rows) + int(ends > 0)),
                    pa.array(sums[0] + np.log10(ends + 1)), pa.array(sums[1] + np.log10(SMOOTHING * ends / words + end)),
                    pa.ListArray.from_arrays(pa.array(others), pa.StructArray.from_arrays([pa.array(code[~known]), pa.array(spelled[~known])], ["code", "spelled"]))],
                    ["doc_id", "n_tokens", "n_known", "total", "score", "others"])

    texts.select("doc_id", "text", "ids").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, total double, score double, others array<struct<code:long,spelled:double>>").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    n, nothing = F.coalesce("n", F.lit(0)), F.lit(0).cast("long")
    rare = scored.select("doc_id", F.inline("others")).join(counts, "code", "left").select(
        "doc_id", nothing.alias("n_tokens"), (n > 0).cast("long").alias("n_known"), F.log10(n + 1).alias("total"), F.log10(n * (SMOOTHING / words) + F.col("spelled")).alias("score"))
    sums = scored.drop("others").unionByName(rare).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "total", "score")))
    size = F.log10(F.lit(float(train_tokens + distinct + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                       (F.col("total") - F.col("n_tokens") * size).alias("base_score"), "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """All documents scored by a model that has not seen those marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_documents(read_table(spark, base, "documents"), held_out, vocabulary_path())
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
