"""Language identification by words first, then by shorter and shorter character n-grams.

A word seen in training scores its log frequency in each language.  An unseen
word falls back to its longest n-grams that were seen.  A text's language is
the one with the highest mean over its words.

The model is fitted on a bounded, hash-chosen sample of labelled documents and
holds a bounded number of words, so it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.llm.words import LETTERS, mix, split_words, text_slices
from streamsight.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 4_000
WORDS_PER_LANGUAGE = 30_000
LONGEST = 5
CACHED_WORDS = 1_000_000


@dataclass
class Scores:
    """Sorted hashes and, for each, a log frequency in every language."""

    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, code: np.ndarray, language: np.ndarray, count: np.ndarray, languages: int) -> Scores:
        codes, at = np.unique(code, return_inverse=True)
        table = np.zeros((len(codes), languages))
        np.add.at(table, (at, language), count)
        total = table.sum(axis=0)
        return cls(codes, np.log((table + 0.5) / (total + 0.5 * len(codes))).astype(np.float32))

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which codes are known, and the positions of those."""
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known = self.codes[at] == code
        return known, at[known]


def _ngrams(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of space-padded words, and the word of each."""
    padded = [f" {w} " for w in words]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, padded), np.int64, len(words)))
    n = max(len(points) - size + 1, 0)
    code = np.full(n, size, np.uint64)
    for k in range(size):
        code = code * np.uint64(0x100000001B3) + points[k:k + n] + np.uint64(1)
    whole = word[:n] == word[len(word) - n:]
    return mix(code[whole]), word[:n][whole]


class LanguageModel:
    """``languages`` in sorted order; word scores, and n-gram scores from the longest to single characters."""

    def __init__(self, languages: list[str], word: list[str], code: np.ndarray, language: np.ndarray, count: np.ndarray):
        self.languages = languages
        self.words = Scores.of(code, language, count, len(languages))
        self.ngrams = []
        for size in range(LONGEST, 0, -1):
            gram, of = _ngrams(word, size)
            self.ngrams.append((size, Scores.of(gram, language[of], count[of], len(languages))))

    def score_words(self, code: np.ndarray, word: list[str]) -> np.ndarray:
        """A log frequency in each language for every word."""
        out = np.zeros((len(code), len(self.languages)), np.float32)
        known, at = self.words.find(code)
        out[known] = self.words.values[at]
        rest = np.flatnonzero(~known)
        for size, scores in self.ngrams:
            if not len(rest):
                break
            gram, of = _ngrams([word[i] for i in rest.tolist()], size)
            seen, at = scores.find(gram)
            hits = np.bincount(of[seen], minlength=len(rest))
            for k in range(len(self.languages)):
                total = np.bincount(of[seen], weights=scores.values[at, k], minlength=len(rest))
                out[rest[hits > 0], k] = total[hits > 0] / hits[hits > 0]
            rest = rest[hits == 0]
        return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: the words of a few documents with their counts."""
    for b in batches:
        langs, of = np.unique(np.array(b.column(0).to_pylist(), object).astype(str), return_inverse=True)
        for texts in text_slices(b.column(1)):
            words = split_words(texts, LETTERS)
            key = mix(words.code + of[texts.first + words.row].astype(np.uint64))
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            data = texts.data.tobytes()
            text = [data[a:e].decode("utf-8", "replace") for a, e in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[of[texts.first + words.row[first]]].tolist(), pa.string()), pa.array(words.code[first].view(np.int64)), pa.array(text, pa.string()), pa.array(count)],
                ["lang", "code", "word", "n"])


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, words: int = WORDS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from the columns ``doc_id, text, lang``.  Rows without text or language are left out.  About
    ``per_language`` documents of each language, chosen by a hash of their id, and the ``words`` most frequent
    words of each are used.  None if nothing is labelled."""
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    counts = (labelled.where(place < share).select("lang", "text").mapInArrow(_count_words, "lang string, code long, word string, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n"), F.min(F.lower("word")).alias("word")))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= words).drop("rank").toArrow()
    if not len(rows):
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    language = pc.index_in(rows["lang"], pa.array(languages)).to_numpy().astype(np.int64)
    return LanguageModel(languages, rows["word"].to_pylist(), rows["code"].to_numpy().view(np.uint64), language, rows["n"].to_numpy())


class _Reader:
    """A worker's scores of the words met so far."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = Scores(np.zeros(0, np.uint64), np.zeros((0, len(model.languages)), np.float32))

    def word_scores(self, data: bytes, words) -> np.ndarray:
        codes, first, of = np.unique(words.code, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known.codes, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.known.codes)
        new[inside] = self.known.codes[at[inside]] != codes[inside]
        if new.any():
            pick = first[new]
            text = [data[a:e].decode("utf-8", "replace").lower() for a, e in zip(words.start[pick].tolist(), words.end[pick].tolist(), strict=True)]
            values = self.model.score_words(codes[new], text)
            self.known = Scores(np.insert(self.known.codes, at[new], codes[new]), np.insert(self.known.values, at[new], values, axis=0))
            at = np.searchsorted(self.known.codes, codes)
        scores = self.known.values[at][of]
        if len(self.known.codes) > CACHED_WORDS:
            self.known = Scores(self.known.codes[:0], self.known.values[:0])
        return scores


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from ``text`` alone; columns of these names are replaced.
    A text that is null or has no letter gets ``und`` and 0, as does every text if there is no model.
    ``score`` is the share of the best language among the mean likelihoods per word."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(sent.value)
        languages = np.array([*sent.value.languages, UNDETERMINED], object)
        for b in batches:
            best, score = np.full(b.num_rows, len(languages) - 1), np.zeros(b.num_rows)
            for texts in text_slices(b.column(at)):
                words, data = split_words(texts, LETTERS), texts.data.tobytes()
                if not len(words.code):
                    continue
                scores = reader.word_scores(data, words)
                count = np.bincount(words.row, minlength=texts.rows)
                mean = np.stack([np.bincount(words.row, weights=s, minlength=texts.rows) for s in scores.T], axis=1) / np.maximum(count, 1)[:, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                ascii_letters = np.add.reduceat(np.append(LETTERS[texts.data] & (texts.data < 128), False).astype(np.int64), texts.offsets[:-1]) > 0
                for k in np.flatnonzero((count > 0) & ~ascii_letters).tolist():
                    count[k] *= any(map(str.isalpha, data[texts.offsets[k]:texts.offsets[k + 1]].decode("utf-8", "replace")))
                rows = np.flatnonzero((count > 0) & (np.diff(texts.offsets) > 0))
                best[texts.first + rows] = share[rows].argmax(axis=1)
                score[texts.first + rows] = share[rows].max(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(languages[best].tolist(), pa.string()), pa.array(score)], [*b.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model that has not seen the documents marked ``held_out``."""
    docs = read_table(spark, base, "documents")
    model = fit(docs.where(~_held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.0) -> DataFrame:
    """The documents whose language the model can tell, with the columns they had.  Without a model no language can
    be ruled out, so every document with a letter stays."""
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs.drop("lang_pred", "score"), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(*docs.columns)
