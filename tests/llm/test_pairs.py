"""Near-duplicate search over vectors and documents against brute force, on small rows made up here."""

from __future__ import annotations

import random
import resource

import numpy as np

from streamsight.llm import attention, embeddings, neardup

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ke") for b in ("lan", "mor", "nis", "pet", "rus", "tov", "wex")]


def roots(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_vectors(spark):
    chance = np.random.default_rng(4)
    base = chance.normal(size=(30, 16))
    vectors = [(base[k % 30] + chance.normal(scale=0.03, size=16)).tolist() for k in range(240)]
    rows = [(k, v, k % 30 % 3) for k, v in enumerate(vectors)]
    rows += [(900 + k, vectors[0], 0) for k in range(5)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, vectors[0], None), (1005, [], 0), (1006, vectors[0][:8], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, n_links string")
    found = {r.vec_id: r for r in embeddings.link_vectors(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = roots(unit, linked)
    assert len(found) == len(rows) + len(odd) and len(linked) > 500
    for i in unit:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(i in x for x in linked), root[i], root[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)
    assert embeddings.link_vectors(frame.limit(0)).count() == 0


def shingled(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_documents(spark):
    chance = random.Random(3)
    texts = []
    for _ in range(12):
        own = [chance.choice(WORDS) for _ in range(chance.choice([8, 60, 150]))]
        for _ in range(12):
            copy = list(own)
            for _ in range(chance.choice([0, 0, 1, 1, 2, 3])):
                copy[chance.randrange(len(copy))] = chance.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one  TWO", "a b c d e", "word " * 5000]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in neardup.near_duplicates(frame).collect()}
    sets = [shingled(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = roots(range(len(sets)), linked)
    assert [(found[k].n_shingles, found[k].component_id, found[k].kept) for k in range(len(sets))] == [(len(s), root[k], root[k] == k) for k, s in enumerate(sets)]
    kept = neardup.without_near_duplicates(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {k for k in root if root[k] == k}
    assert neardup.near_duplicates(frame.limit(0)).count() == 0


def test_training_steps_use_memory_again():
    attention.keep_freed_memory()
    x = attention.windows(np.random.default_rng(2).integers(0, attention.CLASSES, 16_000), np.array([16_000]))
    training = attention.Training(attention.new_weights())
    pages = []
    for _ in range(6):
        before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        training.learn(x, 0.003)
        pages.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
    assert min(pages) < 500  # thousands if every step fetches its pages anew


def test_attention_learns_and_its_gradient_is_right():
    chance = np.random.default_rng(0)
    count = np.array([5, 17, 0, 9])
    x = attention.windows(chance.integers(0, attention.CLASSES, count.sum()), count)
    w = {k: v.astype(float) for k, v in attention.new_weights().items()}

    def loss():
        place, found = attention.Reader(w).log10_next(x)
        assert sorted(place) == list(range(count.sum() + len(count)))  # each subword and end once
        return -found.mean() * np.log(10)

    for k, g in attention.gradients(w, x).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, values = w[k][at], []
        for step in (1e-4, -1e-4):
            w[k][at] = before + step
            values.append(loss())
        w[k][at] = before
        assert abs((values[0] - values[1]) / 2e-4 - g[at]) < 1e-4
    sequence = np.tile(np.arange(10), 200)
    y = attention.windows(sequence, np.array([len(sequence)]))
    trained = attention.train(attention.new_weights(), y, 0.02, batch=32, epochs=12)
    assert attention.Reader(trained).log10_next(y)[1].mean() > -0.2  # against -1 for ten equally likely classes
