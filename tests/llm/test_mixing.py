"""Mixed sources against their targets, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F


def _targets(sizes, weights, share, repeats):
    """Share out again and again what full sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, active = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while active and left > 1e-9:
        whole = sum(weight[s] for s in active)
        for s in active:
            out[s] += left * weight[s] / whole
        left = sum(max(0.0, out[s] - repeats * sizes[s]) for s in active)
        active = {s for s in active if out[s] < repeats * sizes[s]}
        out = {s: min(t, repeats * sizes[s]) for s, t in out.items()}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(8)
    # Made-up sources: one holds a third of all rows, one a single document, one is null, one has no words.
    names = ["big"] * 3000 + [f"s{i}" for i in range(6) for _ in range(900)] + [None] * 300 + ["one", "empty"]
    rows = [(i, s, "" if s == "empty" else "w " * int(r.paretovariate(1.1) * 3), "clash") for i, s in enumerate(names)]
    rows += [(5, "big", None, None), (None, "big", "no id", None)] + [(7, "s1", "a copy of a row", "x")] * 50
    return spark.createDataFrame(rows, "doc_id long, source string, text string, Size string")


def test_sources_come_near_their_targets(docs):
    from analogcast.llm.mixing import mix_sources
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len((r.text or "").split()) and r.taken == r.copies * r.size and 0 <= r.copies <= 2
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(_targets(size, (5, 2, 1), 1.5, 2))
    assert all(r.source_size == size[r.source] for r in rows)
    assert all(abs(taken[s] - t) <= 0.002 * t + 1 for s, t in target.items() if s != "one")
    documents = sum(r.copies for r in rows if r.source == "big") / sum(r.source == "big" for r in rows)
    assert documents == pytest.approx(target["big"] / size["big"], rel=0.02)


def test_reruns_agree_whatever_the_partitions(docs):
    from analogcast.llm.mixing import mix_sources
    runs = [sorted(((r.doc_id, r.source, r.taken) for r in mix_sources(d, keep_text=False).collect()), key=repr)
            for d in (docs, docs.repartition(7, F.rand(3)))]
    assert runs[0] == runs[1]


def test_balance_keeps_expected_words_and_documents():
    from analogcast.llm.mixing import balance
    for seed in range(40):
        r = np.random.default_rng(seed)
        size, chance = r.integers(0, 50, 30).astype(float), r.random(30)
        moved = balance(size, chance, r)
        assert ((moved > 0) & (moved < 1)).sum() <= 2
        assert moved @ size == pytest.approx(chance @ size) and moved.sum() == pytest.approx(chance.sum())


def test_an_empty_table_gives_an_empty_mix(docs):
    from analogcast.llm.mixing import mix_sources
    assert mix_sources(docs.where(F.lit(False))).count() == 0
