"""A small causal self-attention model over subword ids, trained and applied in numpy.

One attention head reads up to ``2 * HALF`` subwords: texts are cut into blocks of
``HALF``, and a subword attends to those before it in its own block and to the block
before.  What it gathers predicts the id of the next subword.

Ids are ranks, the most frequent first.  So that not every id has to be weighed
each time, the model first predicts one of ``CLASSES`` classes and then the id in
it, both from what was gathered.  Frequent ids are classes of their own; the others
share classes that grow with the rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

HALF, WIDTH, ALONE, CLASSES = 8, 16, 12, 36
#: What stands before a text and follows it; subword ids come after it.
EDGE = 0
#: First ids of the classes; each shared class is about 1.4 times as large as the one before, the last takes all others.
FIRSTS = np.append(np.arange(ALONE), np.round(ALONE * 2 ** (np.arange(CLASSES - ALONE) / 2)).astype(np.int64))
#: Probabilities that are held at once for the ids of a class.
_HELD = 1 << 20
_DISTANCE = HALF + np.arange(HALF)[:, None] - np.arange(2 * HALF)[None]
_SCALE = np.float32(1 / np.sqrt(WIDTH))


def keep_freed_memory() -> None:
    """Have this process use freed memory again instead of returning it.  The C library starts to do so for arrays of up to
    the size of the largest one freed, at most 32 MB; fetching pages anew takes a third of the time of a training step."""
    np.empty(31 << 20, np.uint8)


class Windows(NamedTuple):
    """Blocks in text order: ids ``seen``, with one block more in front, whether a block is the ``first`` of its text,
    the ``next`` ids, and where those are in the sequence, or -1."""

    seen: np.ndarray
    first: np.ndarray
    next: np.ndarray
    place: np.ndarray

    def part(self, a: int, e: int) -> Windows:
        return Windows(self.seen[a:e + 1], self.first[a:e], self.next[a:e], self.place[a:e])


def windows(ids: np.ndarray, count: np.ndarray) -> Windows:
    """Blocks of texts given end to end, ``count`` subwords each; each text is followed by its end, whose
    place is that of the last subword plus the number of texts before, plus 1."""
    number = count // HALF + 1
    start = (np.cumsum(number) - number) * HALF
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(ids)) + (start - (np.cumsum(count) - count))[text]
    size = int(number.sum()) * HALF
    following, place, seen = np.full(size, EDGE, np.int64), np.full(size, -1), np.full(size + HALF, EDGE, np.int64)
    following[at], place[at] = ids + 1, np.arange(len(ids)) + text
    place[start + count] = np.cumsum(count + 1) - 1
    seen[at + HALF + 1] = ids + 1
    first = np.zeros(size // HALF, bool)
    first[start // HALF] = True
    return Windows(seen.reshape(-1, HALF), first, following.reshape(-1, HALF), place.reshape(-1, HALF))


def new_weights(counts: np.ndarray | None = None, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights that predict every id by its share; ``counts`` has how often texts end and then how often each id occurs."""
    share = np.ones(CLASSES + 1) if counts is None else counts + max(1, (counts == 1).sum()) / len(counts)
    chance, size = np.random.default_rng(seed), len(share)
    of = np.searchsorted(FIRSTS, np.arange(size), "right") - 1
    whole = np.bincount(of, weights=share, minlength=CLASSES) + 1e-3
    spread = {"embed": (size, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH + 1, CLASSES), "own": (size, WIDTH + 1)}
    found = {k: chance.normal(0, 0.1 if k in ("out", "own") else 0.3, s).astype(np.float32) for k, s in spread.items()}
    found["out"][WIDTH], found["own"][:, WIDTH] = np.log(whole / whole.sum()), np.log(share / whole[of])
    return found | {"near": np.zeros(2 * HALF, np.float32)}


class Gathered(NamedTuple):
    """The subwords' vectors, what they ask of those in their reach and how strongly they attend to them, the mean vector
    that they find there, and what they gather, followed by a 1 that carries how usual an id is."""

    vectors: np.ndarray
    asked: np.ndarray
    share: np.ndarray
    mean: np.ndarray
    hidden: np.ndarray


def _in_reach(vectors: np.ndarray) -> np.ndarray:
    """For every block, the vectors of its subwords after those of the block before, without a copy."""
    block, row, item = vectors.strides
    return as_strided(vectors, (len(vectors) - 1, 2 * HALF, WIDTH), (block, row, item), writeable=False)


def _gather(w: dict, x: Windows) -> Gathered:
    vectors = w["embed"].take(x.seen, axis=0)
    own, reach = vectors[1:].reshape(-1, WIDTH), _in_reach(vectors)
    asked = (own @ (w["query"] @ w["key"].T * _SCALE)).reshape(-1, HALF, WIDTH)  # keys needn't be worked out
    share = asked @ reach.transpose(0, 2, 1)
    np.exp(np.minimum(share, 60, out=share), out=share)
    share *= np.where(_DISTANCE >= 0, np.exp(w["near"])[np.abs(_DISTANCE)], 0).astype(share.dtype)
    share[x.first, :, :HALF] = 0
    share /= (share @ np.ones(2 * HALF, share.dtype))[:, :, None]
    mean = (share @ reach).reshape(-1, WIDTH)
    hidden = np.ones((len(own), WIDTH + 1), share.dtype)
    np.add(mean @ w["value"], own, out=hidden[:, :WIDTH])
    return Gathered(vectors, asked, share, mean, hidden)


def _chances(logits: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the exponentials of each row, which take the place of the logits, and the log of the right one's share."""
    if logits.max(initial=0) > 60:
        logits -= logits.max(axis=1, keepdims=True)
    own = logits.ravel().take(np.arange(len(logits)) * logits.shape[1] + right)
    total = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    return total, own - np.log(total)


def _errors(logits: np.ndarray, right: np.ndarray, each: np.float32) -> np.ndarray:
    """The gradient of the loss by the logits, in their place, if every row weighs ``each``."""
    if logits.max(initial=0) > 60:
        logits -= logits.max(axis=1, keepdims=True)
    total = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    logits *= (each / total)[:, None]
    logits.ravel()[np.arange(len(logits)) * logits.shape[1] + right] -= each
    return logits


def _by_class(w: dict, x: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where next ids are to be predicted, ordered by their class; these ids, their classes, and where each class ends."""
    of = _class_of(len(w["own"])).take(x.next.ravel())
    of[x.place.ravel() < 0] = CLASSES
    order, ends = np.argsort(of, kind="stable"), np.cumsum(np.bincount(of, minlength=CLASSES)[:CLASSES])
    order = order[:ends[-1]]
    return order, x.next.ravel().take(order), of.take(order), ends


def _shared(w: dict, ends: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """For ids that share a class, some rows of one class at a time, and the ids of the class."""
    for c in range(ALONE, CLASSES):
        own = slice(FIRSTS[c], FIRSTS[c + 1] if c + 1 < CLASSES else len(w["own"]))
        step = max(1, _HELD // max(1, own.stop - own.start))
        for a in range(ends[c - 1], ends[c], step):
            yield slice(a, min(a + step, ends[c])), own


class Reader:
    """Weights ready for use."""

    def __init__(self, w: dict[str, np.ndarray]):
        self.weights = w

    def log10_next(self, x: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Places and log10 probabilities of all next ids."""
        w, (order, ids, of, ends) = self.weights, _by_class(self.weights, x)
        hidden = _gather(w, x).hidden.take(order, axis=0)
        _, found = _chances(hidden @ w["out"], of)
        for rows, own in _shared(w, ends):
            found[rows] += _chances(hidden[rows] @ w["own"][own].T, ids[rows] - own.start)[1]
        return x.place.ravel().take(order), found / np.float32(np.log(10))


_classes: dict[int, np.ndarray] = {}


def _class_of(size: int) -> np.ndarray:
    if size not in _classes:
        _classes[size] = (np.searchsorted(FIRSTS, np.arange(size), "right") - 1).astype(np.uint8)
    return _classes[size]


def _slopes(w: dict, x: Windows) -> Iterator[tuple[str, slice | np.ndarray, np.ndarray]]:
    """Gradients of the mean negative log likelihood of the next ids: of which weights, of which of their rows, and the
    values.  Rows that are left out have none."""
    got, (order, ids, of, ends) = _gather(w, x), _by_class(w, x)
    hidden, each, everything = got.hidden.take(order, axis=0), np.float32(1 / max(1, len(ids))), slice(None)
    wrong = _errors(hidden @ w["out"], of, each)
    yield "out", everything, hidden.T @ wrong
    found = wrong @ w["out"][:WIDTH].T
    last, slope = None, None
    for rows, own in _shared(w, ends):
        wrong = _errors(hidden[rows] @ w["own"][own].T, ids[rows] - own.start, each)
        found[rows] += wrong @ w["own"][own, :WIDTH]
        if last is not None and own != last:
            yield "own", last, slope
        slope = wrong.T @ hidden[rows] + slope if own == last else wrong.T @ hidden[rows]
        last = own
    if last is not None:
        yield "own", last, slope

    back = np.zeros((len(got.hidden), WIDTH), found.dtype)
    back[order] = found
    yield "value", everything, got.mean.T @ back
    reach, own = _in_reach(got.vectors), got.vectors[1:].reshape(-1, WIDTH)
    to_mean = (back @ w["value"].T).reshape(-1, HALF, WIDTH)
    to_share = to_mean @ reach.transpose(0, 2, 1)
    to_share -= ((got.share * to_share) @ np.ones(2 * HALF, to_share.dtype))[:, :, None]
    to_share *= got.share
    yield "near", everything, np.bincount(np.abs(_DISTANCE).ravel(), weights=to_share.sum(axis=0).ravel(), minlength=2 * HALF).astype(to_share.dtype)
    to_asked = (to_share @ reach).reshape(-1, WIDTH)
    both = own.T @ to_asked * _SCALE
    yield "query", everything, both @ w["key"]
    yield "key", everything, both.T @ w["query"]
    to_reach = np.concatenate([got.share, to_share], axis=1).transpose(0, 2, 1) @ np.concatenate([to_mean, got.asked], axis=1)
    to_vectors = np.zeros_like(got.vectors)
    np.add(back, to_asked @ (w["key"] @ w["query"].T * _SCALE), out=to_vectors[1:].reshape(-1, WIDTH))
    to_vectors[:-1] += to_reach[:, :HALF]
    to_vectors[1:] += to_reach[:, HALF:]
    seen = x.seen.ravel()
    order = np.argsort(seen.astype(np.uint16) if len(w["embed"]) <= 1 << 16 else seen, kind="stable")
    seen = seen.take(order)
    first = np.flatnonzero(np.diff(seen, prepend=-1))
    yield "embed", seen[first], np.add.reduceat(to_vectors.reshape(-1, WIDTH).take(order, axis=0), first, axis=0)


def gradients(w: dict, x: Windows) -> dict[str, np.ndarray]:
    """Of the mean negative log likelihood of the next ids."""
    found = {k: np.zeros_like(v) for k, v in w.items()}
    for k, rows, slope in _slopes(w, x):
        found[k][rows] = slope
    return found


class Training:
    """Weights under training.  A step is as long for rows with steep gradients as for others; rows without one rest."""

    def __init__(self, w: dict[str, np.ndarray]):
        self.weights = {k: v.copy() for k, v in w.items()}
        self.square = {k: np.zeros(len(v), np.float32) for k, v in w.items()}
        self.steps = 0

    def learn(self, x: Windows, rate: float) -> None:
        self.steps += 1
        for k, rows, slope in list(_slopes(self.weights, x)):
            now = slope * slope if slope.ndim == 1 else np.einsum("ij,ij->i", slope, slope) / np.float32(slope.shape[1])
            square = self.square[k][rows]
            self.square[k][rows] = square = square + np.float32(0.05) * (now - square)
            step = np.float32(rate) / (np.sqrt(square / np.float32(1 - 0.95 ** self.steps)) + np.float32(1e-8))
            slope *= step if slope.ndim == 1 else step[:, None]
            self.weights[k][rows] -= slope


def train(w: dict, x: Windows, rate: float, batch: int = 256, epochs: int = 1) -> dict[str, np.ndarray]:
    """Weights after steps over the blocks, ``batch`` neighbours at a time, in a fixed random order."""
    training, chance = Training(w), np.random.default_rng(5)
    for _ in range(epochs):
        for k in chance.permutation(-(-len(x.first) // batch)):
            training.learn(x.part(k * batch, (k + 1) * batch), rate)
    return training.weights
