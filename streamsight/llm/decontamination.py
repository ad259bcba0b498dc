"""Finding and removing benchmark passages in training documents.

Every run of ``size`` words of a benchmark item is a window; an item of fewer
words is one window.  The windows are hashed and sent to all tasks, which look up
the hash of every run of words in their documents and compare the words
themselves on a hit.  The texts are read and split once and never shuffled: only
hits and one small row per document leave the scan.  A benchmark of more than
``SENT_WINDOWS`` windows is sent in parts, with one scan each, so what every task
holds is bounded.

Everything on the way is a built-in SQL function.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.session import scratch_path
from streamsight.sources.tables import read_table

#: Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most windows that are sent to the tasks at once.
SENT_WINDOWS = 400_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other characters stay."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """The lower-cased words of ``text``; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def benchmark_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """``window`` (its words), ``items`` (sorted ids, as text, of all that hold it) and ``owners``, a digest of them."""
    n, words = F.size("words"), items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = words.where(n > 0).select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))).alias("at"))
    held = starts.select("item", F.slice("words", F.col("at"), size).alias("window")).groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return held.withColumn("owners", F.sha2(F.concat_ws(",", "items"), 256))


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Hits of ``windows`` in ``docs``, and for every document a row for its first place, hit or not."""
    n = F.size("words")
    split = docs.select("doc_id", F.xxhash64("text").alias("text_code"), words_of(F.col("text")).alias("words"))
    places = split.select("doc_id", "text_code", "words", n.alias("n_words"), F.explode(F.sequence(F.lit(0), F.greatest(n - min(lengths), F.lit(0)))).alias("at"))
    if len(lengths) == 1:
        coded = places.select("*", F.lit(lengths[0]).alias("size"), F.xxhash64(F.slice("words", F.col("at") + 1, lengths[0])).alias("code"))
    else:
        each = [F.struct(F.lit(s).alias("size"), F.xxhash64(F.slice("words", F.col("at") + 1, s)).alias("code")) for s in lengths]
        coded = places.select("*", F.inline(F.array(*each)))
    sought = windows.select("window", "owners", F.xxhash64("window").alias("sought"))
    found = coded.join(F.broadcast(sought), F.col("code") == F.col("sought"), "left").where("sought is not null or at = 0")
    # Words are compared after the join: as a condition of it they would be cut out at every place.
    # The last words of a document are fewer than a window's and may equal a shorter one, which has a size of its own.
    same = (F.size("window") == F.col("size")) & (F.col("window") == F.slice("words", F.col("at") + 1, F.col("size")))
    place = F.when(same, F.struct(F.col("at").alias("first"), (F.col("at") + F.col("size") - 1).alias("last")))
    return found.select("doc_id", "text_code", "n_words", place.alias("place"), F.when(same, F.col("owners")).alias("owners"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, sent: int = SENT_WINDOWS) -> DataFrame:
    """Which words of ``docs`` (``doc_id, text``) lie in windows of ``items`` (``item_id, text``).

    Returns ``doc_id, text_code, n_words, hit_words`` (ascending places from 0), ``items`` (sorted ids, as text).
    Null texts have no words and items without words or id match nothing.  Rows alike in ``doc_id`` and text give
    one row; other columns are ignored."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "decontamination")
    benchmark_windows(items, size).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    lengths = {r[0]: r[1] for r in windows.groupBy(F.size("window")).count().collect()}  # at most ``size`` rows
    parts = max(1, -(-sum(lengths.values()) // sent))
    scans = [_scan(docs, windows if parts == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part), sorted(lengths) or [size])
             for part in range(parts)]
    places = F.array_distinct(F.flatten(F.transform(F.collect_set("place"), lambda p: F.sequence(p["first"], p["last"]))))
    reduce(DataFrame.unionAll, scans).groupBy("doc_id", "text_code", "n_words").agg(
        F.array_sort(places).alias("hit_words"), F.array_sort(F.collect_set("owners")).alias("owners")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    # Documents that quote the same passages share their list of items, so it is put together once for all of them.
    ids = windows.select("owners", "items").distinct()
    lists = (found.where(F.size("owners") > 0).select(F.col("owners").alias("all_owners")).distinct()
             .select("all_owners", F.explode("all_owners").alias("owners")).join(ids, "owners")
             .select("all_owners", F.explode("items").alias("item")).groupBy("all_owners").agg(F.array_sort(F.collect_set("item")).alias("items")))
    own = ["doc_id", "text_code", "n_words", "hit_words"]
    clean = found.where(F.size("owners") == 0).select(*own, F.array().cast("array<string>").alias("items"))
    return found.join(lists, F.col("owners") == F.col("all_owners")).select(*own, "items").unionAll(clean)


def without_passages(docs: DataFrame, items: DataFrame, size: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without the words that ``find_passages`` finds and what follows them up to the next word, or, if
    ``whole``, without the documents that have any.

    All rows and columns of other documents stay as they are, null texts too."""
    found = find_passages(docs.select("doc_id", "text"), items, size).where(F.size("hit_words") > 0)
    hits = found.select(F.struct("doc_id", "text_code").alias("key"), F.struct("n_words", "hit_words").alias("hits"))
    given, doc, hit = F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.col("doc"), F.col("hits.hit_words")
    keyed = docs.select(given.alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_code")).alias("own"))
    match = F.col("own").eqNullSafe(F.col("key"))
    if whole:
        return keyed.join(hits, match, "left_anti").select("doc.*")
    # A token is a word with all up to the next one; tokens between two spans of hit words stay.
    word = BETWEEN_WORDS.replace("[", "[^")
    tokens = F.regexp_extract_all(doc["text"], F.lit(word + BETWEEN_WORDS.replace("+", "*")), F.lit(0))
    starts = F.filter(hit, lambda x, i: F.coalesce(F.get(hit, i - 1) < x - 1, F.lit(True)))
    ends = F.filter(hit, lambda x, i: F.coalesce(F.get(hit, i + 1) > x + 1, F.lit(True)))
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x + 1)).alias("first"), F.concat(starts, F.array("hits.n_words")).alias("end"))
    kept = F.array_join(F.transform(gaps, lambda g: F.array_join(F.slice(F.col("tokens"), g["first"] + 1, g["end"] - g["first"]), "")), "")
    before = F.regexp_extract(doc["text"], "^" + BETWEEN_WORDS.replace("+", "*"), 0)
    cut = keyed.join(hits, match, "left").select("doc", "hits", F.when(F.col("hits").isNotNull(), tokens).alias("tokens"))
    text = F.when(F.col("hits").isNull(), doc["text"]).otherwise(F.concat(before, kept))
    return cut.select(*(text.alias(c) if c == "text" else doc[c].alias(c) for c in docs.columns))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    hit = F.size("hit_words").cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
