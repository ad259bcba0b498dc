"""Operators over texts against plain Python, on small documents made up here."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamsight.llm import fingerprints, language, licences, linededup, mixing, packing, scoring, sharding
from streamsight.llm.subwords import vocabulary_path, word_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat and the dog went to town with their friend on that day".split()
GERMAN = "der Hund und die Katze gehen mit dem Freund an diesem Tag über den Markt".split()


def made_up(n=60):
    chance = random.Random(1)
    rows = []
    for k in range(n):
        words = (ENGLISH, GERMAN)[k % 3 == 0]
        text = "\n".join(" ".join(chance.choice(words) for _ in range(chance.randrange(1, 30))) + "." for _ in range(chance.randrange(1, 6)))
        rows.append((k, text, "de" if k % 3 == 0 else "en", "ab"[k % 4 > 0], len(text)))
    odd = [None, "", "...", "É", "x", "don't, stop. <|endoftext|>", "word " * 4000, rows[1][1], "\n\n"]
    return rows + [(n + k, t, None, None, None) for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).withColumn("slot", F.lit("x")).persist()


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    limits = packing.Limits(64, 8, 48)
    rows = packing.pack(docs.withColumn("prompt_tokens", F.lit(10)), vocabulary_path(), limits).collect()
    ids, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length, max(0, r.start + r.length - max(r.start, 10))))
    for k, text, *_ in made_up():
        joined = [i for _, part in sorted(ids[k].items()) for i in part]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 64 and len(pieces) <= 8 and sum(p[2] for p in pieces) <= 48
    assert packing.pack(docs.limit(0), vocabulary_path()).count() == 0


def test_languages(docs):
    model = language.fit(docs.where("doc_id % 5 != 0"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang, *_ in made_up() if lang and k % 5 == 0)
    assert [found[60 + k].lang_pred == "und" for k in range(9)] == [True, True, True, False, False, False, False, False, True]
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(found) - 4
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_recurring_lines(spark):
    rows = [(1, "Page 1 of the small report\nown words stand here alone"), (2, "Page 27 of the small report\nother words are over there now\n"),
            (3, "own words stand here alone"), (4, "a b\nc"), (5, "a b\nc"), (6, None), (7, ""), (8, "same line twice in here\nsame line twice in here")]
    found = {r.doc_id: r for r in linededup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.text for k, r in found.items()} == dict(rows) | {2: "other words are over there now\n", 3: "", 5: ""}
    assert {k for k, r in found.items() if r.n_dropped} == {2, 3, 5}


def test_short_lines_recur_word_for_word(spark):
    rows = [(1, "All rights reserved.\nPage 1\n\u7248\u6b0a\u6240\u6709\nUS"), (2, "All rights reserved.\nPage 2\n\n\u7248\u6b0a\u6240\u6709\nus"), (3, "All rights\nPage 2")]
    found = {r.doc_id: r.text for r in linededup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Page 2\n\nus", 3: "All rights"}


def test_rows_of_figures_stay(spark):
    rows = [(1, "12 3.5 7 2020\nApples 1.20 3.40 5.60 7\nab1 AB2 c3 d4"), (2, "13 4.5 8 2021\nApples 1.30 3.10 5.20 8\nAB1 AB2 c3 d4"), (3, "9 9 9 9\n12 3.5 7 2020")]
    found = {r.doc_id: r.text for r in linededup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {3: "9 9 9 9"}


def test_fingerprints(docs):
    texts = [t or "" for _, t, *_ in made_up()]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for k, text in enumerate(texts):
        after, n = texts[(k + 1) % len(texts)], len(text) // 4
        assert found[k].edited_sha256 == hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest()
        assert found[k].n_chars == len(text) and 0 <= found[k].near_next <= 1
    assert found[1].fingerprint == found[67].fingerprint  # the same text
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_ranges_of_documents_are_even_however_ids_are_spread(spark):
    """Made-up ids: most close together, one far off, some missing."""
    ids = [None, None, *range(9000), 1 << 60]
    found = fingerprints.with_next(spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")).toPandas()
    own = found[~found.guest]
    assert len(own) == len(ids) and own.groupby("range").size().max() < 3000 and own.range.nunique() >= 4
    for _, part in own.groupby("range"):
        assert part.doc_id.max() - part.doc_id.min() < 3000 or (1 << 60) in part.doc_id.values
    guests = found[found.guest].set_index("range").doc_id
    firsts = own.groupby("range").doc_id.apply(lambda x: x.iloc[0])
    assert [guests[k] for k in firsts.index[:-1]] == list(firsts.iloc[1:])


def test_licences(spark):
    rows = [(1, "All rights reserved. Some text. ALL RIGHTS RESERVED"), (2, "cc by-nc and cc cc by"), (3, "rights reserved"), (4, None),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation files")]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = {k: [(p.label, p.first_word, p.last_word) for p in r.phrases] for k, r in found.items()}
    assert places == {1: [("reserved", 0, 2), ("reserved", 5, 7)], 2: [("cc-by", 0, 1), ("cc-by", 5, 6)], 3: [], 4: [], 5: []}
    assert [s.label for s in found[5].spans] == ["mit"] and found[4].n_words == 0


def test_licences_of_any_version(spark):
    notices = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 3.0": "cc-by-sa", "Licensed under CC BY-NC 2.5": "cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        "Licensed under the Apache License, Version 1.1": "apache", "Licensed under the ISC License": "isc", "Licensed under the Eclipse Public License 2.0": "epl",
        "Licensed under the GNU General Public License v2": "gpl", "Licensed under the GNU Lesser General Public License 2.1": "lgpl",
        "Licensed under the GNU Affero General Public License": "agpl"}
    rows = [(k, f"Some text. {text}. More text.") for k, text in enumerate(notices)]
    found = {r.doc_id: [s.label for s in r.spans] for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: [label] for k, label in enumerate(notices.values())}


def test_automaton_gives_the_longest_match():
    chance = random.Random(2)
    templates = [[chance.randrange(3) for _ in range(12)] for _ in range(4)]
    text = np.array([chance.randrange(3) for _ in range(300)])
    _, length = licences.Automaton(templates, 3).match(text, np.array([0, 150]))
    parts = {tuple(t[a:b]) for t in templates for a in range(12) for b in range(a + 1, 13)}
    for k in range(300):
        first = 0 if k < 150 else 150
        assert length[k] == max(n for n in range(0, min(12, k + 1 - first) + 1) if not n or tuple(text[k + 1 - n:k + 1]) in parts)


def test_sharding(docs):
    placed = sharding.reshard(docs.select("doc_id", F.length("text").alias("size"), (F.col("doc_id") % 3 * 5).alias("old_shard"), "slot"), 7).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 69 and set(slots) == set(range(7)) and {len(s) for s in slots.values()} <= {9, 10}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One shard has ten rows too many; the lightest of them move.
    assert sorted(sharding.transfers([(0, 1, 10, 10), (0, 9, 10, 9000)], [10, 10])) == [(0, 1, 1, 10), (0, 9, 0, 10)]


def test_mixing(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"))
    mixed = mixing.replicate(rows)
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 250 for n in counts.values()) and set(counts) == {None, "big"}
    assert mixed.exceptAll(mixing.replicate(rows)).isEmpty()
    low, at_most = mixing.poisson_table(3.0)
    assert low == 0 and at_most[2] == pytest.approx(math.exp(-3) * (1 + 3 + 4.5)) and at_most[-1] == pytest.approx(1)
    assert mixing.replicate(rows.limit(0)).count() == 0


def test_the_only_document_of_a_source_is_copied_thousands_of_times(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") > 0, "big").otherwise("small").alias("source"))
    numbers = sorted(r[0] for r in mixing.replicate(rows).where("source = 'small'").select("copy").collect())
    assert 2700 < len(numbers) < 3300 and numbers == list(range(1, len(numbers) + 1))


def test_scores(docs):
    found = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") % 7 == 2, vocabulary_path()).collect()}
    words = {k: (t or "").split() + [None] for k, t, *_ in made_up()}
    count = collections.Counter(w.lower() if w and w.isascii() else w for k, own in words.items() if k % 7 != 2 for w in own)
    total = math.log10(sum(count.values()) + len(count) + 1)
    for k, own in words.items():
        seen = [count[w.lower() if w and w.isascii() else w] for w in own]
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(c > 0 for c in seen))
        assert found[k].base_score == pytest.approx(sum(math.log10(c + 1) - total for c in seen)) and found[k].score < 0
    held_out = [r for k, r in found.items() if k % 7 == 2 and k < 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_learn_from_whole_texts(spark):
    chance = random.Random(5)
    parts = ["".join(chance.choice("bdfgklmnprstvz") + chance.choice("aeiou") for _ in range(2)) for _ in range(40)]
    long, new = (" ".join("".join(chance.choice(parts) for _ in range(4)) for _ in range(n)) for n in (20_000, 200))
    docs = spark.createDataFrame([(1, long), (2, new)], "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") == 2, vocabulary_path()).collect()}
    assert found[2].score / found[2].n_tokens > -20  # a stretch of 64 words teaches too few subwords: -28


def test_spelled_texts_are_kept_whole(spark):
    text = ["", None, " a b. c,d e", "ünï 漢字 x\n\ny", "", "\x00 \x01 z" * 30, None]
    docs = spark.createDataFrame([(k, t, False) for k, t in enumerate(text)], "doc_id long, text string, held_out boolean").coalesce(1)
    kept = scoring.spelled_documents(docs, vocabulary_path()).toArrow().combine_chunks()
    tokenizer = word_encoder(vocabulary_path()).tokenizer
    [(_, (ids, count, length))] = scoring._spelled_slices(kept["text"].chunk(0), kept["ids"].chunk(0), tokenizer.get_vocab_size())
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in text]
    assert ids.tolist() == sum(wanted, []) and count.tolist() == [len(x) for x in wanted]
    assert length.sum() == len(ids) and len(length) == sum(len(re.findall(r"[^ \t-\r]+", t or "")) for t in text)


def test_scores_tell_the_order_of_words(spark):
    words = "the house stands near water and many people walk there".split()
    forth, back = " ".join(words * 20), " ".join(words[::-1] * 20)
    docs = spark.createDataFrame([*((k, forth) for k in range(200)), (1000, forth), (1001, back)], "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") >= 1000, vocabulary_path()).collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert (found[1000].score - found[1001].score) / found[1000].n_tokens > 0.5
