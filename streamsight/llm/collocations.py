"""Phrases whose words stand together more often than chance would have it.

The counts of all phrases come from suffix trees that are partitioned vertically
(E. Mansour et al., "ERA", 2011).  Every word begins a suffix, cut to the length
of the longest phrase.  Suffixes are dealt to groups by their first word; a word
that begins more suffixes than fit is extended by the word after it, and so on,
until each prefix fits the memory of a task.  A group sorts its suffixes, which
are the leaves of its subtree, and sums their counts for every node above them.
Nodes over prefixes that were dealt out are summed over groups.

A language is the root of a tree of its own.  Words travel as 64-bit hashes and
are spelled out only in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.llm.words import LOWER, Texts, Words, mix, split_words, text_slices
from streamsight.session import scratch_path
from streamsight.sources.tables import read_table

_BYTES = np.arange(256)
#: Bytes that end a piece of text, which no phrase crosses: ``. , ; : ! ?`` and line feed to carriage return.
PIECE_ENDS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
#: Bytes of words; space and tab separate the words of a piece.
WORD = ~PIECE_ENDS & (_BYTES != 32) & (_BYTES != 9)
#: Suffixes that a task sorts at once.
GROUP_SUFFIXES = 1_000_000
#: Suffixes that a task sums up before it deals them to groups.
DEALT_SUFFIXES = 400_000
#: No more prefixes than this are told to all tasks; beyond it, groups grow instead.
MOST_PREFIXES = 1_000_000


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Words as lower-case strings."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[data[at]])])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        roots = b.column(1).to_numpy()
        for texts in text_slices(b.column(2)):
            words = split_words(texts, WORD)
            root = roots[texts.first + words.row]
            _, at, n = np.unique(mix(words.code + mix(root.view(np.uint64))), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(texts.first + words.row[at])), pa.array(root[at]), pa.array(words.code[at].view(np.int64)),
                 _spelled(texts.data, words.start[at], words.end[at]), pa.array(n)], ["lang", "root", "code", "word", "f"])


def _suffixes(texts: Texts, words: Words, roots: np.ndarray, length: int) -> np.ndarray:
    """A column for each word: its root and the codes of the next ``length`` words, 0 after the end of the piece."""
    ends = np.flatnonzero(PIECE_ENDS[texts.data])
    piece = np.searchsorted(ends, words.start) + words.row  # both rise, so a change of either shows in the sum
    path = np.zeros((length + 1, len(piece)), np.uint64)
    path[0] = roots[texts.first + words.row].view(np.uint64)
    for k in range(length):
        own = piece[k:] == piece[:len(piece) - k]
        path[k + 1, :len(own)][own] = words.code[k:][own]
    return path


def _prefixes(path: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the prefixes of one word, two words and so on."""
    code = mix(path[0])
    for word in path[1:]:
        code = mix(code + word)
        yield code


def _among(code: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each code is in the ascending array ``known``."""
    return known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code if len(known) else np.zeros(len(code), bool)


def _extensions(batches: Iterator[pa.RecordBatch], large: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """How often the prefixes of ``length`` words occur that extend one of the ``large`` prefixes."""
    for b in batches:
        roots = b.column(0).to_numpy()
        for texts in text_slices(b.column(1)):
            *_, shorter, code = _prefixes(_suffixes(texts, split_words(texts, WORD), roots, length))
            code, n = np.unique(code[_among(shorter, large)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["prefix", "f"])


def _groups(path: np.ndarray, large: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix, told by its shortest prefix that isn't large."""
    chosen, longer = None, np.ones(path.shape[1], bool)
    for code in _prefixes(path):
        chosen = code if chosen is None else np.where(longer, code, chosen)
        longer &= _among(code, large)
    return (chosen % np.uint64(groups)).astype(np.int64)


def _merged(path: np.ndarray, n: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in ``order``, equal neighbours as one with their counts summed, and the place of each before that."""
    new = np.zeros(len(order), bool)
    new[0] = True
    for row in path:
        new[1:] |= np.diff(row[order]) != 0
    first = np.flatnonzero(new)
    return path[:, order[first]], np.add.reduceat(n[order], first), order[first]


def _dealt(batches: Iterator[pa.RecordBatch], large: np.ndarray, groups: int, length: int) -> Iterator[pa.RecordBatch]:
    """Counted suffixes, those of a group packed into one value: the rows of the path, then the counts."""

    def packed(paths: list[np.ndarray]) -> pa.RecordBatch:
        path = np.concatenate(paths, axis=1)
        group = _groups(path, large, groups)
        *_, whole = _prefixes(path)
        path, n, at = _merged(path, np.ones(path.shape[1], np.uint32), np.lexsort((whole, path[1], group)))
        group = group[at]
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(n)).tolist()
        values = [path[:, a:e].tobytes() + n[a:e].astype(np.uint32).tobytes() for a, e in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]]), pa.array(values, pa.binary())], ["grp", "suffixes"])

    held = []
    for b in batches:
        roots = b.column(0).to_numpy()
        for texts in text_slices(b.column(1)):
            words = split_words(texts, WORD)
            if len(words.code):
                held.append(_suffixes(texts, words, roots, length))
            if sum(p.shape[1] for p in held) >= DEALT_SUFFIXES:
                yield packed(held)
                held = []
    if held:
        yield packed(held)


def _nodes(path: np.ndarray, n: np.ndarray, large: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """The nodes over sorted leaves with at least ``least`` occurrences, and all that may have more in other groups."""
    begins = np.append(True, path[0, 1:] != path[0, :-1])
    for k, code in enumerate(_prefixes(path), 1):
        begins[1:] |= path[k, 1:] != path[k, :-1]
        first = np.flatnonzero(begins)
        total = np.add.reduceat(n, first)
        kept = (path[k, first] != 0) & ((total >= least) | _among(code[first], large))
        first, total = first[kept], total[kept]
        phrases = pa.FixedSizeListArray.from_arrays(pa.array(path[1:k + 1, first].T.ravel().view(np.int64)), k).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(path[0, first].view(np.int64)), phrases, pa.array(total)], ["root", "phrase", "f"])


def _subtrees(batches: Iterator[pa.RecordBatch], large: np.ndarray, least: int, length: int) -> Iterator[pa.RecordBatch]:
    """Build the subtree of every group; the values of a group come one after the other."""
    group, paths, counts, unsorted = None, [], [], 0

    def leaves() -> tuple[np.ndarray, np.ndarray]:
        path = np.concatenate(paths, axis=1)
        return _merged(path, np.concatenate(counts), np.lexsort(path[::-1]))[:2]

    for b in batches:
        for own, value in zip(b.column(0).to_pylist(), b.column(1), strict=True):
            if own != group and paths:
                yield from _nodes(*leaves(), large, least)
                paths, counts, unsorted = [], [], 0
            group, data = own, value.as_buffer()
            size = len(data) // (8 * (length + 1) + 4)
            paths.append(np.frombuffer(data, np.uint64, size * (length + 1)).reshape(length + 1, size))
            counts.append(np.frombuffer(data, np.uint32, size, 8 * size * (length + 1)).astype(np.int64))
            unsorted += size
            if unsorted > GROUP_SUFFIXES:  # suffixes that many texts share are summed before the rest comes
                path, n = leaves()
                paths, counts, unsorted = [path], [n], 0
    if paths:
        yield from _nodes(*leaves(), large, least)


def phrase_counts(texts: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    """``root, phrase, f`` for every phrase of up to ``length`` words that occurs ``least`` times or more under a root.

    ``texts`` has the columns ``root, text``; ``words`` is the count ``f`` of every word, ``code``, under a root.  A
    phrase is an array of word codes."""
    total = words.agg(F.sum("f")).first()[0] or 0
    most = max(GROUP_SUFFIXES // 8, total // MOST_PREFIXES)
    groups = max(1, 2 * total // GROUP_SUFFIXES)
    found = words.where(F.col("f") > most).select("root", "code").toPandas()
    path = found.to_numpy(np.int64).T.copy().view(np.uint64)
    large = np.sort(next(_prefixes(path)))
    newest, size = large, 2
    while len(newest) and size < length:
        extended = texts.mapInArrow(lambda batches, known=newest, n=size: _extensions(batches, known, n), "prefix long, f long")
        newest = np.sort(extended.groupBy("prefix").agg(F.sum("f").alias("f")).where(F.col("f") > most).toPandas()["prefix"].to_numpy(np.int64).view(np.uint64))
        large, size = np.sort(np.concatenate([large, newest])), size + 1
    dealt = texts.mapInArrow(lambda batches: _dealt(batches, large, groups, length), "grp long, suffixes binary")
    nodes = dealt.repartition("grp").sortWithinPartitions("grp").mapInArrow(
        lambda batches: _subtrees(batches, large, least, length), "root long, phrase array<long>, f long")
    return nodes.groupBy("root", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def collocations(docs: DataFrame, length: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``length`` words of every language by how firmly their words belong together.

    A phrase with ``a`` occurrences is cut in two where its parts, with ``l`` and ``r`` occurrences, say least for it:
    ``score`` is the smallest ``1000000 * a * a / (l * r)``, rounded down, and of equal cuts the first counts.  Phrases
    of fewer than ``least`` occurrences are left out, and so are those of which a longer phrase holds ``covered``
    percent or more.  ``n`` is the number of words of the language.  Equal scores go by ``a``, then by phrase.

    ``docs`` has the columns ``lang, text``; others are ignored.  A null ``lang`` is ``und``, null texts have no words,
    and repeated rows count each time.  No phrase crosses a line end or one of ``. , ; : ! ?``."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "collocations")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("root"), F.col("text"))
    (texts.mapInArrow(_word_counts, "lang string, root long, code long, word string, f long")
     .groupBy("lang", "root", "code", "word").agg(F.sum("f").alias("f")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    phrase_counts(texts.select("root", "text"), words, length, least).write.parquet(f"{folder}/phrases")
    counts = spark.read.parquet(f"{folder}/phrases")

    def part(first: Column, n: Column) -> Column:
        return F.slice("phrase", first, n)

    size = F.size("phrase")
    cut = counts.where(size > 1).select("root", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, size - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("root", F.col("phrase").alias(side), F.col("f").alias(name)), ["root", side])
    score = F.expr("(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cut.groupBy("root", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = counts.where(size > 2).select("root", "f", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
    longer = longer.groupBy("root", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, ["root", "phrase"], "left").where(f"longer is null or 100 * longer < {int(covered)} * a")
    order = [F.desc("cut.score"), F.desc("a")]
    best = kept
    for parts in (4096, 64, 1):  # the best of many parts first, so that no task sorts all phrases of a language
        within = Window.partitionBy("root", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
        best = best.withColumn("place", F.rank().over(within)).where(F.col("place") <= top)

    spelled = (best.select("root", "phrase", F.posexplode("phrase").alias("at", "code")).join(words.where(F.col("f") >= least).select("root", "code", "word"), ["root", "code"])
               .groupBy("root", "phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    names = words.groupBy("root", "lang").agg(F.sum("f").alias("n"))
    text = F.array_join(F.col("words.word"), " ")
    named = best.join(spelled, ["root", "phrase"]).join(names, "root").select("lang", text.alias("phrase"), "a", "cut", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The firmest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, base, "documents"))
