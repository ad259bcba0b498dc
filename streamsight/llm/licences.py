"""Licence scans with a generalised suffix automaton over the words of licence notices.

The automaton of all templates gives, at every word of a text, the longest
stretch ending there that some template contains (its matching statistics).
Long stretches of one template that follow each other are chained into spans,
and a template whose words are largely covered by a span gives its label.
Numbers in notices vary with the version and aren't compared.  Where notices
overlap, the one with the most words found counts, so that a licence isn't taken
for one with fewer restrictions or more.
Short phrases are templates too, and each place of theirs counts.

Texts are streamed through precomputed transition tables, many stretches of
licence words at once; words that no template has never enter the automaton.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.llm.words import ALNUM, split_words, text_slices
from streamsight.sources.tables import read_table

#: Phrases of which every place counts, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
_FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_CC = "This work is licensed under a Creative Commons {}"
#: Usual notices, openings of long licences and terms of short ones, with their labels.
NOTICES = [
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("agpl", _FREE.format("Affero General Public License")),
    ("agpl", "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution"),
    ("bsd", "Licensed under the BSD License"),
    ("bsd", _BSD),
    ("bsd", _BSD + """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", _CC.format("Attribution 4.0")),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", _CC.format("Attribution-NonCommercial 4.0")),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by-nc-nd", _CC.format("Attribution-NonCommercial-NoDerivatives 4.0")),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-sa", _CC.format("Attribution-NonCommercial-ShareAlike 4.0")),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nd", _CC.format("Attribution-NoDerivatives 4.0")),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", _CC.format("Attribution-ShareAlike 4.0")),
    ("epl", "Licensed under the Eclipse Public License"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("epl", "The accompanying program is provided under the terms of this Eclipse Public License"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", _FREE.format("General Public License")),
    ("gpl", "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("isc", "Licensed under the ISC License"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("lgpl", _FREE.format("Lesser General Public License")),
    ("lgpl", "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", _MIT),
    ("mit", _MIT + """ (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software."""),
    ("mpl", "Licensed under the Mozilla Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Words that a stretch must have to enter a span, that may lie between two of them, and the share of a notice to cover.
LEAST_MATCH, WIDEST_GAP, LEAST_COVER = 3, 5, 0.8


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(next(text_slices(pa.array(texts))), ALNUM)
    return words.row, words.code


class Automaton:
    """The suffix automaton of several word sequences, as tables over states and word numbers."""

    def __init__(self, sequences: list[list[int]], words: int):
        self.length, self.link, self.next = [0], [-1], [{}]
        ends = defaultdict(set)  # where the longest stretch of a state ends: (sequence, words up to there)
        for k, sequence in enumerate(sequences):
            last = 0
            for n, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                ends[last].add((k, n))
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for v in reversed(order):
            ends[self.link[v]] |= ends[v]
        self.ends = ends
        # For a state and the next word: the state reached, and the length to which a shorter suffix limits the match.
        self.to = np.zeros((len(self.length), words), np.int32)
        self.limit = np.zeros((len(self.length), words), np.int32)
        for v in [0, *order]:
            if v:
                self.to[v], self.limit[v] = self.to[self.link[v]], self.limit[self.link[v]]
            for word, w in self.next[v].items():
                self.to[v, word], self.limit[v, word] = w, self.length[v] + 1

    def _state(self, length: int, link: int, onward: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(onward)
        return len(self.length) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for exactly the stretches of ``p`` with ``word`` after them."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word], p = clone, self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word], p = new, self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def match(self, word: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State and match length after every word; the automaton starts anew at ``begins``."""
        state, length = np.zeros(len(word), np.int32), np.zeros(len(word), np.int32)
        at, ends = begins, np.append(begins[1:], len(word))
        v = n = np.zeros(len(at), np.int32)
        while len(at):
            limit = self.limit[v, word[at]]
            v, n = self.to[v, word[at]], np.minimum(n + 1, limit)
            state[at], length[at] = v, n
            going = at + 1 < ends
            at, ends, v, n = at[going] + 1, ends[going], v[going], n[going]
        return state, length


class Scanner:
    """Phrases and notices made ready to scan texts."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.phrases = len(phrases)
        row, code = _words([*phrases, *(re.sub(r"\b[0-9]+\b", " ", text) for _, text in notices)])
        self.codes, number = np.unique(code, return_inverse=True)
        sequences = [number[row == k].tolist() for k in range(len(self.labels))]
        self.sizes = np.array(list(map(len, sequences)))
        self.automaton = Automaton(sequences, len(self.codes))
        # Whether a state's stretches end with a whole phrase, wherever they stand.
        self.closes = np.zeros((len(self.automaton.length), self.phrases), bool)
        for k in range(self.phrases):
            v = 0
            for word in sequences[k]:
                v = self.automaton.to[v, word]
            self.closes[v, k] = True
        for v in sorted(range(1, len(self.closes)), key=self.automaton.length.__getitem__):
            self.closes[v] |= self.closes[self.automaton.link[v]]

    def scan(self, texts) -> tuple[np.ndarray, tuple, dict[int, list]]:
        """Words per row; places of phrases as ``row, first word, phrase``; spans of notices by row as
        ``(label, first word, last word, share covered)``."""
        words = split_words(texts, ALNUM)
        count = np.bincount(words.row, minlength=texts.rows)
        place = np.arange(len(words.code)) - np.repeat(np.cumsum(count) - count, count)
        number = np.minimum(np.searchsorted(self.codes, words.code), len(self.codes) - 1)
        at = np.flatnonzero(self.codes[number] == words.code)
        begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (place[at] == 0))
        state, length = self.automaton.match(number[at], begins)
        where, phrase = np.nonzero(self.closes[state] & (length[:, None] >= self.sizes[None, :self.phrases]))
        found = words.row[at[where]], place[at[where]] + 1 - self.sizes[phrase], phrase
        # A match that the next word prolongs is part of a longer one.
        grown = np.append(length[1:] == length[:-1] + 1, False)
        grown[begins[1:] - 1] = False
        matches = defaultdict(list)
        for k in np.flatnonzero((length >= LEAST_MATCH) & ~grown).tolist():
            matches[int(words.row[at[k]])].append((int(place[at[k]]), int(length[k]), int(state[k])))
        return count, found, {row: spans for row, own in matches.items() if (spans := self._chain(own))}

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join matches that follow each other both in the text and in a notice."""
        chains: dict[int, list] = defaultdict(list)
        for end, length, state in matches:
            for notice, upto in sorted(self.automaton.ends[state]):
                if notice < self.phrases:
                    continue
                begin, own = end - length + 1, chains[notice]
                before = own[-1] if own else None
                if before and 0 < begin - before[1] <= WIDEST_GAP + 1 and upto - length >= before[2]:
                    before[1:] = [end, upto, before[3] + length]
                else:
                    own.append([begin, end, upto, length])
        spans = [(c[3], c[3] / float(self.sizes[k]), self.labels[k], c[0], c[1]) for k, own in chains.items() for c in own]
        kept: list[tuple[str, int, int, float]] = []  # by place, without overlaps
        for _, cover, label, first, last in sorted((s for s in spans if s[1] >= LEAST_COVER), key=lambda s: (-s[0], -s[1], *s[2:])):
            at = bisect_left(kept, first, key=lambda s: s[2])
            if at == len(kept) or kept[at][1] > last:
                kept.insert(at, (label, first, last, cover))
        return kept


SPAN = "struct<label:string,first_word:bigint,last_word:bigint,cover:double>"


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, n_words, phrases, spans`` for every row of ``doc_id, text``: the places of phrases and the spans of
    notices, with their labels and first and last words (from 0), ordered by place.  Words are runs of ASCII
    letters, digits and characters beyond ASCII; case counts beyond ASCII only.  A null text counts as empty;
    repeated rows are scanned each; other columns are ignored."""
    phrases, notices = phrases or PHRASES, notices or NOTICES
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        fields = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())]))
        for b in batches:
            for texts in text_slices(b.column(1)):
                count, (row, first, phrase), spans = scanner.scan(texts)
                places = [[] for _ in range(texts.rows)]
                for r, f, p in sorted(zip(row.tolist(), first.tolist(), phrase.tolist(), strict=True)):
                    places[r].append((scanner.labels[p], f, f + int(scanner.sizes[p]) - 1, 1.0))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(texts.first, texts.rows), pa.array(count), pa.array(places, fields), pa.array([spans.get(k, []) for k in range(texts.rows)], fields)],
                    ["doc_id", "n_words", "phrases", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, phrases array<{SPAN}>, spans array<{SPAN}>")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names."""
    found = scan_licences(read_table(spark, base, "documents"))
    label, both = (lambda s: s["label"]), F.concat("phrases", "spans")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda s: s["first_word"])).alias("first_word"), F.array_max(F.transform("phrases", lambda s: s["first_word"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", label))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(both, label))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda s: s["cover"])), F.lit(0.0)).alias("score"), "spans")
