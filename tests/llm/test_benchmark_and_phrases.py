"""Benchmark passages, phrase collocations and ranked search against plain Python on small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from streamsight.llm import collocations, search
from streamsight.llm.decontamination import find_passages, without_passages

ALNUM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ITEM = "Seven tall ships left the old harbour before dawn, and twelve gulls followed."
DOCS = [
    (1, "Intro. seven TALL ships left the old harbour before dawn and twelve gulls followed! The end."),
    (2, "seven tall ships left the old harbour before noon"),
    (3, "Été: short item."), (4, None), (5, ""), (6, "...!"), (7, "short item short item été"),
    (8, "the the the the the old old the"), (8, "a second row of the same id"), (9, "seven " * 3000 + ITEM),
]
ITEMS = [("a", ITEM), ("b", "short item"), ("c", None), ("d", "..."), (None, "the end"), ("e", ITEM), ("f", "the old the")]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, rows, names, extra=()):
    kinds = {"doc_id": "long", "n_extra": "int"}
    return spark.createDataFrame([(*r, *([7] * len(extra))) for r in rows], ", ".join(f"`{n}` {kinds.get(n, 'string')}" for n in names) + "".join(f", `{n}` int" for n in extra))


def hits(text, items, size=10):
    words, hit, held = re.findall(ALNUM, low(text)), set(), set()
    for item, own in items:
        own = re.findall(ALNUM, low(own))
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n and item else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                held.add(item)
    return len(words), sorted(hit), sorted(held)


@pytest.mark.parametrize("sent", [400_000, 3])
def test_passages_are_found_wherever_a_window_stands(spark, sent):
    found = find_passages(frame(spark, DOCS, ("doc_id", "text"), ("words", "window", "at")), frame(spark, ITEMS, ("item_id", "text"), ("items",)), sent=sent)
    got = sorted((r.doc_id, r.n_words, r.hit_words, r["items"]) for r in found.collect())
    assert got == sorted((d, *hits(t, ITEMS)) for d, t in DOCS)


def test_passages_are_removed_and_the_rest_stays(spark):
    docs, items = frame(spark, DOCS, ("doc_id", "text"), ("key", "hits", "own")), frame(spark, ITEMS, ("item_id", "text"))
    cut = without_passages(docs, items)
    assert cut.columns == docs.columns
    texts = defaultdict(list)
    for r in cut.collect():
        texts[r.doc_id].append(r.text)
    assert texts[1] == ["Intro. The end."] and texts[2] == [DOCS[1][1]] and texts[4] == [None]
    assert find_passages(cut, items).where("size(hit_words) > 0").count() == 0
    whole = {r.doc_id for r in without_passages(docs, items, whole=True).collect()}
    assert whole == {d for d, t in DOCS if not hits(t, ITEMS)[1]}


def firm_phrases(rows, length, least, top):
    count, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, length + 1) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        phrases = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {q[i:i + k] for q, a in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 2 * a >= f[q[i:i + k]]}
        scored = []
        for p in phrases.keys() - covered:
            score, k = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("length", "memory"), [(3, None), (4, None), (3, 40), (4, 24)])
def test_collocations_equal_plain_counts(spark, monkeypatch, length, memory):
    if memory:  # so little that frequent words are extended by those after them
        monkeypatch.setattr(collocations, "GROUP_SUFFIXES", memory)
        monkeypatch.setattr(collocations, "DEALT_SUFFIXES", memory)
    rows = [("en", "New York is big. New York\tis old, new york was small; the big apple"), ("en", "the the the the the the"), (None, "Ünder Über ünder"),
            ("und", "Ünder Über ünder\nünder"), ("de", None), ("de", ""), ("de", " . ,"), ("en", "a b c d a b c d a b c e a b")] * 2
    got = collocations.collocations(frame(spark, rows, ("lang", "text"), ("root", "phrase", "f", "a")), length, least=3, top=9)
    assert sorted(map(tuple, got.collect())) == firm_phrases(rows, length, 3, 9)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(frame(spark, [], ("lang", "text"))).count() == 0


def ranking(docs, items, most):
    texts = [(d, Counter(w), len(w)) for d, t in docs for w in [re.findall(ALNUM, low(t))] if w]
    total, held, out = sum(n for *_, n in texts), Counter(w for _, c, _ in texts for w in c), []
    for item, text in items:
        wanted, scores = Counter(re.findall(ALNUM, low(text))), []
        for d, count, n in texts:
            m = 25 + 75 * n * len(texts) // total
            scores.append((-sum(r * math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * held[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 8 * m))
                                for w, r in wanted.items() if w in count), d))
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0])[:most], 1) if item]
    return sorted(out)


@pytest.mark.parametrize(("entries", "first", "sent"), [(1_000_000, 64, 1_000_000), (5, 1, 4)])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, entries, first, sent):
    for name, value in (("BLOCK_ENTRIES", entries), ("FIRST_ENTRIES", first), ("SENT_TERMS", sent)):
        monkeypatch.setattr(search, name, value)
    docs = DOCS + [(20 + k, f"old ships {'old ' * (k % 3)} number {k % 4}") for k in range(30)]
    got = search.search(frame(spark, docs, ("doc_id", "text"), ("n", "terms", "score")), frame(spark, [*ITEMS, ITEMS[0], ("g", "old ships 2 number")], ("item_id", "text"), ("query", "rank")), 4)
    assert sorted(map(tuple, got.collect())) == ranking(docs, [*ITEMS, ("g", "old ships 2 number")], 4)


def test_search_of_nothing(spark):
    docs, items = frame(spark, DOCS, ("doc_id", "text")), frame(spark, ITEMS, ("item_id", "text"))
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


