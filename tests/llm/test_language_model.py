"""The recurrent language model: gradients, normalisation, counts by brute force, and context that pays."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from analogcast.llm import language_model as lm


def _model(seed=3):
    """A small made-up vocabulary of 1,500 words, and a network with random weights."""
    counts = np.sort(np.random.default_rng(seed).integers(1, 900, 1500))[::-1]
    words = [b"w%d" % i for i in range(1499)]
    words.insert(7, lm.END)
    vocabulary = lm.Vocabulary(words, counts, int(counts.sum()) + 50, 1520)
    start = lm.Network.initial(vocabulary.class_counts, vocabulary.word_counts)
    return vocabulary, start + np.random.default_rng(seed).normal(0, 0.2, len(start)).astype(np.float32)


def test_probabilities_of_all_words_sum_to_one():
    vocabulary, weights = _model()
    network = vocabulary.network(weights)
    state = np.random.default_rng(1).uniform(-1, 1, (1, lm.HIDDEN)).astype(np.float32)
    units = vocabulary.units[:-1]
    found, _ = network.predict(np.repeat(state, len(units), 0), units)
    known = np.exp(found) * 10.0 ** vocabulary.in_class[:-1]
    rare = np.exp(network.predict(state, np.array([lm.UNITS - 1]))[0])
    assert known.sum() + rare.sum() == pytest.approx(1, abs=1e-4)
    assert vocabulary.closing == vocabulary.ids([lm.END])[0] == 0


def test_gradients_equal_differences(monkeypatch):
    vocabulary, weights = _model()
    units = vocabulary.units[np.random.default_rng(2).integers(0, 1501, (6, 4))]
    inputs = np.vstack([np.zeros((1, 4), np.int64), units[:-1]])
    state = np.zeros((4, lm.HIDDEN), np.float32)
    monkeypatch.setattr(lm.Network, "_step", lambda self: None)
    network = vocabulary.network(weights)
    network.learn(inputs, units, state, vocabulary.closing)

    def loss(w):
        other = vocabulary.network(w)
        states, _ = other.read(inputs, state, vocabulary.closing)
        return -float(other.predict(states.reshape(-1, lm.HIDDEN), units.ravel())[0].astype(np.float64).mean())
    direction = network.grad / np.linalg.norm(network.grad)
    measured = (loss(weights + 0.01 * direction) - loss(weights - 0.01 * direction)) / 0.02
    assert measured == pytest.approx(np.linalg.norm(network.grad), rel=0.02)


def test_long_and_short_texts_score_as_if_read_alone():
    vocabulary, weights = _model()
    network = vocabulary.network(weights)
    r = np.random.default_rng(4)
    texts = [np.r_[vocabulary.units[r.integers(1, 1501, n)], vocabulary.closing] for n in (0, 3, 9000, 40, 0, 41, 700, 5)]
    together = lm.score_units(network, texts, vocabulary.closing)
    assert together == pytest.approx([lm.score_units(network, [t], vocabulary.closing)[0] for t in texts], rel=1e-4)


def test_context_tells_hundreds_of_words_apart(spark):
    # Made-up language: eight topics of 50 words each, one topic per text, and a few words seen once.
    r = random.Random(1)
    texts = [" ".join(f"T{topic}n{r.randrange(50)}" for _ in range(60)) + (f" once{i}" if i % 50 == 0 else "")
             for i, topic in enumerate(r.choices(range(8), k=4000))]
    texts[:3] = [None, "", "İ   odd\x0bwords \x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = {x.doc_id: x for x in lm.score_documents(docs, head=350).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    words = {i: [w.encode() for w in (t or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").split(" ") if w]
             + ["end"] for i, t in enumerate(texts)}
    seen = Counter(w for i in words if not held[i] for w in words[i])
    total = sum(seen.values())
    for i, row in rows.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[i], len(words[i]), sum(w in seen for w in words[i]), total)
        assert row.base_score == pytest.approx(base)
    ahead = [x for i, x in rows.items() if held[i]]
    per_word = sum(x.score - x.base_score for x in ahead) / sum(x.n_tokens for x in ahead)
    assert per_word > 0.5  # of log10(8) = 0.9 that a reader who knows the topic gains
