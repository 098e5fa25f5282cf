"""Analog search against brute force on small made-up vectors and texts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from analogcast.operators import search

DIM = 8


def _vectors(seed, n, prefix, dup_every=0):
    rng = np.random.default_rng(seed)
    m = rng.standard_normal((n, DIM))
    if dup_every:
        m[::dup_every] = m[0]  # exact copies tie on score
    return [(f"{prefix}{i:04d}", [float(x) for x in row]) for i, row in enumerate(m)]


def _brute(q, c, k, exclude_self=False):
    out = {}
    for qid, qv in q:
        qv = np.asarray(qv)
        scored = []
        for cid, cv in c:
            if exclude_self and cid == qid:
                continue
            cv = np.asarray(cv)
            s = float(qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv)))
            scored.append((-round(s, 9), cid))
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


def _run(spark, q, c, **kw):
    qd = spark.createDataFrame(q, "query_id string, qvec array<double>")
    cd = spark.createDataFrame(c, "cand_id string, cvec array<double>")
    got = {}
    for r in search.vector_top_k(qd, cd, 3, **kw).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["cand_id"]))
    return {k: [c for _, c in sorted(v)] for k, v in got.items()}


def test_exact_vector_search_with_many_blocks(spark):
    q = _vectors(1, 40, "q")
    c = _vectors(2, 300, "c", dup_every=7)
    got = _run(spark, q, c, query_block=16, cand_block=50)
    assert got == _brute(q, c, 3)


def test_exclude_self(spark):
    c = _vectors(3, 120, "c", dup_every=5)
    got = _run(spark, c, c, exclude_self=True, query_block=32, cand_block=40)
    assert got == _brute(c, c, 3, exclude_self=True)
    assert all(qid not in v for qid, v in got.items())


def _clustered(seed, n, prefix, spread=0.4):
    """Made-up vectors around ten common directions, as descriptions of ten product lines."""
    rng = np.random.default_rng(seed)
    lines = np.random.default_rng(99).standard_normal((10, DIM))
    m = lines[rng.integers(0, 10, n)] + spread * rng.standard_normal((n, DIM))
    return [(f"{prefix}{i:04d}", [float(x) for x in row]) for i, row in enumerate(m)]


def test_grouped_search_is_exact_and_skips_most_groups(spark):
    from analogcast.operators.vector_groups import VectorGroups
    q, c = _clustered(7, 50, "q", 0.2), _clustered(8, 1500, "c", 0.2)
    c += [("zero", [0.0] * DIM)] + [(f"copy{i}", c[0][1]) for i in range(300)]
    assert _run(spark, q, c) == _brute(q, c[:1500] + c[1501:], 3)
    groups = VectorGroups.of(spark.createDataFrame(c, "cand_id string, cvec array<double>"))
    qd = spark.createDataFrame([(*x, 0.97) for x in q], "query_id string, qvec array<double>, floor double")
    visited = groups.others(qd, 3).toPandas()["group"]
    assert groups.size[visited].sum() < 0.3 * len(q) * len(c)


def _copied_rows(monkeypatch, spark, n):
    """Rows that an exact search of ``n`` queries among ``n`` candidates hands to its kernels, per query."""
    rows, blocked = [], search._blocked

    def counted(queries, candidates, kernel, keys, *sizes):
        rows.append(queries.count())
        return blocked(queries, candidates, kernel, keys, *sizes)

    monkeypatch.setattr(search, "_blocked", counted)
    c = _vectors(11, n, "c")
    assert _run(spark, c[:50], c) == _brute(c[:50], c, 3)
    return sum(rows) / 50


def test_queries_are_not_copied_for_every_group(spark, monkeypatch):
    assert _copied_rows(monkeypatch, spark, 2000) <= 2


def test_large_blocks_find_all_matches(spark, monkeypatch):
    """Many blocks, small matrices, copies, self matches and vectors without direction."""
    monkeypatch.setattr(search, "BLOCK_VALUES", 100 * DIM)
    c = _vectors(12, 700, "c", dup_every=6)
    assert _run(spark, c, c, exclude_self=True) == _brute(c, c, 3, exclude_self=True)
    got = _run(spark, [("zero", [0.0] * DIM)], c + [("z", [0.0] * DIM)])
    assert got == {"zero": ["c0000", "c0001", "c0002"]}


def test_best_hits_keep_one_set_of_copies():
    query, cand = np.repeat([0, 1], 50), np.tile(np.arange(50), 2)
    score = np.r_[np.full(50, 0.7 + 1e-16), np.linspace(0.1, 0.9, 50)]
    best = search._best_hits(3, query, cand, score)
    assert [(int(query[i]), int(cand[i])) for i in best] == [(0, 0), (0, 1), (0, 2), (1, 49), (1, 48), (1, 47)]


def test_few_candidates_and_queries_without_direction(spark):
    c = [("a", [1.0, 0.0]), ("b", [0.0, 1.0])]
    assert _run(spark, [("q", [1.0, 0.1]), ("zero", [0.0, 0.0])], c) == {"q": ["a", "b"], "zero": ["a", "b"]}
    assert _run(spark, c, c, exclude_self=True) == {"a": ["b"], "b": ["a"]}
    assert _run(spark, [("q", [1.0, 0.1])], []) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_approximate_jobs_reach_their_recall(spark, data_root, folder):
    from analogcast.plans import analog_jobs
    from analogcast.plans.context import LaunchData
    d = LaunchData(spark, f"{data_root}/{folder}")
    for job, queries, itself in ((analog_jobs.approx_top_k_analogs, d.new_queries, False),
                                 (analog_jobs.approx_history_analogs, d.history_queries, True)):
        got = job(spark, f"{data_root}/{folder}").toPandas()
        want = {r["query_id"]: r for r in search.vector_top_k(queries, d.groups, exclude_self=itself)
                .groupBy("query_id").agg(F.min(F.round("score", 9)).alias("floor"), F.count("*").alias("n")).collect()}
        hits = sum(round(s, 9) >= want[q]["floor"] for q, s in zip(got["query_product_id"], got["match_score"]))
        assert hits >= 0.9 * sum(w["n"] for w in want.values())
        assert not got.duplicated(["query_product_id", "matched_product_id"]).any()


@pytest.mark.parametrize("pilot", [5, 60])
def test_token_search_matches_brute_force(spark, pilot):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(40)]
    def text(n):
        return sorted(set(rng.choice(words, n)))
    q = [(f"q{i}", text(8)) for i in range(15)] + [("empty", []), ("strange", ["unseen"])]
    c = [(f"c{i:03d}", text(int(rng.integers(3, 15)))) for i in range(120)]
    c += [("c900", list(q[0][1])), ("c901", list(q[0][1]))]  # copies score 1 and tie
    qd = spark.createDataFrame(q, "query_id string, qtokens array<string>")
    cd = spark.createDataFrame(c, "cand_id string, ctokens array<string>")
    got = {}
    for r in search.token_top_k(qd, cd, 3, query_block=4, cand_block=25, pilot=pilot).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["cand_id"], r["score"]))
    for qid, qt in q:
        if not qt:
            assert qid not in got
            continue
        a = set(qt)
        want = sorted((-round(len(a & set(ct)) / np.sqrt(len(a) * len(ct)), 9), cid) for cid, ct in c)[:3]
        assert [cid for _, cid, _ in sorted(got[qid])] == [cid for _, cid in want]
    assert [cid for _, cid, _ in sorted(got["q0"])][:2] == ["c900", "c901"]


def test_texts_of_many_queries_are_compared_at_once(monkeypatch):
    rng = np.random.default_rng(9)
    texts = [np.array(sorted({f"w{int(w)}" for w in rng.exponential(20, 12)}), dtype=object) for _ in range(400)]
    c = pd.DataFrame({"cand_id": [f"c{i:03d}" for i in range(400)], "ctokens": texts})
    q = pd.DataFrame({"query_id": [f"q{i}" for i in range(50)], "qtokens": texts[:50], "floor": [0.0, 0.3] * 25})
    monkeypatch.setattr(search, "_select", None)  # works on one query at a time
    monkeypatch.setattr(search, "CELLS", 2800)
    got = search._shared_token_kernel(3)(q, c)
    for i, query in enumerate(texts[:50]):
        score = [len({*query} & {*t}) / np.sqrt(len(query) * len(t)) for t in texts]
        best = sorted(range(400), key=lambda j: (-round(score[j], 9), j))[:3]
        assert {f"c{j:03d}" for j in best} <= {*got["cand_id"][got["query_id"] == f"q{i}"]}


def test_texts_are_not_copied_for_every_token(spark, monkeypatch):
    rng = np.random.default_rng(8)
    texts = [(f"c{i:03d}", sorted({f"w{w}" for w in rng.integers(0, 30, 12)})) for i in range(300)]
    rows, blocked = [], search._blocked

    def counted(queries, candidates, *rest):
        rows.append(candidates.count())
        return blocked(queries, candidates, *rest)

    monkeypatch.setattr(search, "_blocked", counted)
    qd = spark.createDataFrame(texts[:9], "query_id string, qtokens array<string>")
    cd = spark.createDataFrame(texts, "cand_id string, ctokens array<string>")
    best = search.token_top_k(qd, cd, 1, pilot=20).collect()
    assert all(round(r["score"], 9) == 1 for r in best) and len(best) == 9
    assert sum(rows) <= len(texts) + 22


def test_constrained_search(spark):
    c = [(f"c{i:03d}", [float(i % 5), 1.0, float(i % 3)], "x" if i % 2 else "y", "m" if i % 3 else "n")
         for i in range(60)]
    cd = spark.createDataFrame(c, "cand_id string, cvec array<double>, category string, season string")
    for a in search.HINT_ATTRIBUTES:
        if a not in ("category", "season"):
            cd = cd.withColumn(a, F.lit(None).cast("string"))
    hard = [{"attr": "category", "value": "x"}]
    soft = [{"attr": "season", "value": "n"}]
    qd = spark.createDataFrame([("q", [1.0, 1.0, 1.0], hard, soft)],
                               "query_id string, qvec array<double>, hard array<struct<attr:string,value:string>>, "
                               "soft_hints array<struct<attr:string,value:string>>")
    got = sorted(search.constrained_top_k(qd, cd, 3, cand_block=16).collect(), key=lambda r: r["rank"])
    qv = np.ones(3)
    scored = []
    for cid, v, cat, sea in c:
        if cat != "x":
            continue
        v = np.asarray(v)
        s = round(float(qv @ v / (np.linalg.norm(qv) * np.linalg.norm(v))), 9)
        scored.append((-(sea == "n"), -s, cid))
    want = [cid for _, _, cid in sorted(scored)[:3]]
    assert [r["cand_id"] for r in got] == want
    assert all(r["soft_matches"] == 1 for r in got)


def test_copies_that_differ_in_the_last_bit_do_not_pile_up():
    score = np.where(np.arange(100) % 2, 0.7, np.nextafter(0.7, 1))
    assert list(search._select(None, score, np.ones(100, bool), 3)) == [0, 1, 2]
    half = np.array([0.1234567885, 0.1234567885 - 1e-15, 0.1234567885 + 1e-15, 0.1234567882])
    assert set(search._select(None, half, np.ones(4, bool), 1)) >= {0, 1, 2}
