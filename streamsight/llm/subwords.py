"""Subword ids of whole texts, by way of a cache of words.

The vocabulary's pre-tokenizer never joins text across white space, so a text's
ids are the ids of its words end to end.  Each distinct word is encoded once
per Python worker; texts are then assembled by numpy lookups.
"""

from __future__ import annotations

import os

import numpy as np

from streamsight.llm.words import Texts, Words, split_words

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
CACHED_WORDS = 2_000_000
_encoders: dict[str, "WordEncoder"] = {}


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of all ranges, end to end."""
    length = length.astype(np.int64)
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(first - before, length)


class WordEncoder:
    """Word hashes and, for each, where its ids lie in ``ids``.  Starts afresh beyond ``CACHED_WORDS`` words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.length = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((i for x in encoded for i in x), np.uint32, int(length.sum())), length

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of letters alone: each ends at the only id that closes a word, so one call takes them all."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0)

    def _learn(self, words: list[str], codes: np.ndarray) -> None:
        plain = np.fromiter((w.lower().isalpha() for w in words), bool, len(words))
        parts = [encode([w for w, p in zip(words, plain, strict=True) if p == joined])
                 for joined, encode in ((True, self._encode_joined), (False, self._encode_each)) if (plain == joined).any()]
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        ids, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        first = (self.used + np.cumsum(length) - length)[order]
        length = length[order]
        at = np.searchsorted(self.known, codes)
        self.known = np.insert(self.known, at, codes)
        self.first = np.insert(self.first, at, first.astype(np.uint32))
        self.length = np.insert(self.length, at, length.astype(np.uint32))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows end to end, and how many each row has."""
        words, ids, length = self.encode_words(texts)
        return ids, np.bincount(words.row, weights=length, minlength=texts.rows).astype(np.int64)

    def encode_words(self, texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words, of which a lone full stop or comma is one, all their ids end to end, and how many each has."""
        words = split_words(texts, lone_stops=True)
        codes, sample, of = np.unique(words.code, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self.known, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != codes[inside]
        if new.any():
            data = texts.data.tobytes()
            pick = sample[new]
            self._learn([data[a:b].decode("utf-8", "replace") for a, b in zip(words.start[pick].tolist(), words.end[pick].tolist(), strict=True)], codes[new])
            at = np.searchsorted(self.known, codes)
        at = at[of]
        length = self.length[at]
        return words, self.ids[spread(self.first[at], length)], length


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the vocabulary file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
