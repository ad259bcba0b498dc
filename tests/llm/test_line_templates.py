"""Line templates looked up by stretches of words are those that a comparison with every template gives."""

from __future__ import annotations

import numpy as np
import pytest

from streamsight.llm.linededup import LEADING_WORDS, Leaf


def _plain(lines: np.ndarray, likeness: float) -> list[int]:
    templates, found = [], []
    for own in lines:
        same = [(t == own).mean() for t in templates]
        best = int(np.argmax(same)) if same else -1
        shared = np.where(templates[best] == own, own, 0) if same else own
        if same and same[best] >= likeness and 2 * np.count_nonzero(shared) >= len(own):
            templates[best] = shared
        else:
            best = len(templates)
            templates.append(own)
        found.append(best)
    return found


@pytest.mark.parametrize("length", [1, 3, 4, 5, 7, 10, 16, 40])
@pytest.mark.parametrize("likeness", [0.5, 0.8, 1.0])
def test_places_equal_a_plain_comparison(length, likeness):
    rng = np.random.default_rng(length)
    kinds = rng.integers(1, 60, (12, length)).astype(np.uint16)
    lines = kinds[rng.integers(0, len(kinds), 600)]
    changed = rng.random(lines.shape) < rng.choice([0, 0.05, 0.2, 0.5], (len(lines), 1))
    lines = np.where(changed, rng.integers(0, 60, lines.shape), lines).astype(np.uint16)
    lines[:, :LEADING_WORDS] = lines[0, :LEADING_WORDS]
    leaf = Leaf(length, likeness)
    assert [leaf.place(own)[0] for own in lines] == _plain(lines, likeness)


def test_places_in_a_large_leaf_stay_few_comparisons():
    rng = np.random.default_rng(0)
    lines = rng.integers(1, 60_000, (30_000, 12)).astype(np.uint16)
    lines[:, :LEADING_WORDS] = 1
    leaf = Leaf(12, 0.8)
    assert all(leaf.place(own)[1] for own in lines)
    assert max(map(len, leaf.having.values())) < 100
