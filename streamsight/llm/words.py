"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as the UTF-8 bytes that Arrow already holds: every separator
used here is an ASCII character, and ASCII bytes never occur inside a longer
UTF-8 character, so splitting bytes is splitting characters.  A word becomes a
64-bit hash of its bytes (A-Z folded to a-z); whole batches are split and
hashed by a few numpy passes, without a Python step per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that white space (space, tab, line feed, vertical tab, form feed, carriage return) separates.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of ASCII digits, ASCII letters and everything beyond ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
#: The same without digits.
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser), so that any bits of the result may be used."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


def _power_table(n: int, base: np.uint64) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(n + n // 4, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


class Texts(NamedTuple):
    """Some consecutive rows of a text column: their bytes, end to end, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: first byte, byte after the last, row (from 0 within the slice), hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column of texts or bytes between rows into slices of about ``limit`` bytes; a null counts as empty.
    A longer text is a slice of its own, never cut; ``split_words`` takes it a stretch at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(texts: Texts, members: np.ndarray = NOT_SPACE, lone_stops: bool = False) -> Words:
    """Words are the longest runs of ``members`` bytes within a row.  With ``lone_stops`` a full stop or comma
    between an ASCII letter and white space (or the end) is a word of its own."""
    if texts.rows == 1 and len(texts.data) > SLICE_BYTES:
        found = [Words(w.start + at, w.end + at, w.row, w.code)
                 for at, part in _stretches(texts.data, members) for w in [_split(Texts(0, part, np.array([0, len(part)])), members, lone_stops)]]
        return Words(*map(np.concatenate, zip(*found, strict=True)))
    return _split(texts, members, lone_stops)


def _stretches(data: np.ndarray, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a long text after bytes between words, about every ``SLICE_BYTES``; with each stretch, where it starts."""
    between = ~members
    between[[44, 46]] = False  # a full stop or comma may be a word, which depends on the byte after it
    first = 0
    while first < len(data):
        last = first + SLICE_BYTES
        while last < len(data) and not len(cuts := np.flatnonzero(between[data[last - SLICE_BYTES:last]])):
            last += SLICE_BYTES
        last = last - SLICE_BYTES + int(cuts[-1]) + 1 if last < len(data) else len(data)
        yield first, data[first:last]
        first = last


def _split(texts: Texts, members: np.ndarray, lone_stops: bool) -> Words:
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = np.zeros(n + 1, bool)
    inside[:n] = members[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < n]
    begins[cuts] = inside[cuts]
    if lone_stops:
        last = ~inside[1:]
        last[offsets[1:][offsets[1:] > 0] - 1] = True
        stop = ((data == 46) | (data == 44)) & last
        letter = (LOWER[data] >= 97) & (LOWER[data] <= 122)
        stop[1:] &= letter[:-1]
        stop[0] = False
        begins |= stop & ~begins
    start = np.flatnonzero(begins)
    # A word ends at the first byte outside, or where the next word begins.
    ends = ~inside[1:]
    ends[:-1] |= begins[1:]
    ends[cuts[cuts > 0] - 1] = True
    end = np.flatnonzero(ends & inside[:n]) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(n, _ODD), out=total[1:])
    code = mix((total[end] - total[start]) * _power_table(n, _INVERSE)[start])
    return Words(start, end, row, code)


def shingles(words: Words, rows: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``row, code`` of every run of ``size`` words within a row, repeats included; a row of fewer words has
    its whole sequence as its only shingle, a row without words none."""
    n = len(words.code)
    count = np.bincount(words.row, minlength=rows)
    first = np.cumsum(count) - count
    factor = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    code = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        code += words.code[k:k + len(code)] * factor[k]
    whole = words.row[:len(code)] == words.row[size - 1:] if len(code) else np.zeros(0, bool)
    row, code = words.row[:len(code)][whole], code[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            own[has] += words.code[first[short[has]] + k] * factor[k]
        row, code = np.concatenate([row, short]), np.concatenate([code, own])
        order = np.argsort(row, kind="stable")
        row, code = row[order], code[order]
    return row, mix(code)


def distinct_sets(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the codes of each row and drop repeats; ``row`` must be ascending."""
    if not len(row):
        return row, code
    bounds = np.flatnonzero(np.diff(row, prepend=-1))
    code = code.copy()
    for a, b in zip(bounds, [*bounds[1:], len(row)], strict=True):
        code[a:b].sort()
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return row[new], code[new]
