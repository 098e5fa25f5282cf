"""Top-k analog search over descriptions: by vector cosine, token cosine or under hints.

No search compares every query with every candidate. Each first finds a good enough
match among a few candidates, and then only looks where a better one may lie:

* vectors are held in groups, and a group whose bound is below the score already
  reached is skipped (:mod:`analogcast.operators.vector_groups`);
* texts are listed under their tokens, and two texts that are similar enough share some
  of the rarer ones;
* hard hints are join keys: a query meets only candidates that satisfy one of them.

Pairs never become rows. Under each key, or all together, queries and candidates are cut into blocks of
bounded size, and a vectorised kernel returns only the best few candidates per query
and block. A key that holds a third of all rows simply gets more blocks.

Ranking is by score rounded to 9 decimals, descending, then candidate id. Scores are
float64 and come from the kernel, which keeps every candidate within 1e-9 of a
block's k-th score, so rounding cannot drop one before the final ranking.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from analogcast.operators.vector_groups import VectorGroups, keep_lazy, nearest_centres, unit

# Attributes a hint may constrain; hints on anything else are ignored.
HINT_ATTRIBUTES = ["brand", "category", "subcategory", "gender", "season", "fit", "color",
                   "material", "price_tier"]

BAND = 1e-9
MIN_QUERY_BLOCK = 64
MIN_CAND_BLOCK = 1024
# Numbers in the vectors of a block when all blocks of queries meet all of candidates, and
# cells of a matrix that a kernel holds at a time: 32 and 16 megabytes.
BLOCK_VALUES = 1 << 22
CELLS = 1 << 21

_KERNEL_OUT = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("cand_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("soft", T.IntegerType()),
])


def _frame(qids: list, cids: list, scores: list, soft=None) -> pd.DataFrame:
    """Kernel output with fixed dtypes, also when empty."""
    n = len(qids)
    return pd.DataFrame({
        "query_id": pd.Series(qids, dtype=object),
        "cand_id": pd.Series(cids, dtype=object),
        "score": pd.Series(scores, dtype="float64"),
        "soft": pd.Series(np.zeros(n, dtype=np.int32) if soft is None else np.asarray(soft, dtype=np.int32),
                          dtype="int32"),
    })


def _unsure(score: np.ndarray) -> np.ndarray:
    """Whether a score lies half-way between two rounded ones, so that it may round either way."""
    return np.abs(score * 1e9 % 1 - 0.5) < 1e-5


def _select(prim: np.ndarray | None, score: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Indices of the top ``k`` candidates of one query, and of near-ties that may round differently elsewhere.

    Candidates are in ascending id order, so a smaller index wins ties.
    ``score`` holds NaN for a null score, ranked last; ``allowed`` masks out
    candidates that may never be returned.
    """
    idx = np.flatnonzero(allowed)
    if idx.size == 0:
        return idx
    s = score[idx]
    r = np.where(np.isnan(s), -np.inf, np.round(s, 9))
    p = np.zeros(idx.size) if prim is None else prim[idx].astype(np.float64)
    if idx.size > k:
        comp = p * 4.0 + np.where(np.isinf(r), -3.0, r)
        kth = np.partition(comp, idx.size - k)[idx.size - k]
        pool = np.flatnonzero(comp >= kth)
    else:
        pool = np.arange(idx.size)
    order = pool[np.lexsort((idx[pool], -r[pool], -p[pool]))]
    top = order[:k]
    last = top[-1]
    if np.isfinite(r[last]):
        # Copies of a vector can differ in the last bit of their scores, and must not pile up.
        near = np.flatnonzero((p == p[last]) & (np.abs(s - s[last]) <= BAND) & (s != s[last]))
        top = np.union1d(top, near if _unsure(s[last]) else near[_unsure(s[near])])
    return idx[top]


def _cosine_kernel(k: int, exclude_self: bool):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        c = c.sort_values("cand_id", kind="stable").reset_index(drop=True)
        qm = np.vstack(q["qvec"].to_numpy()).astype(np.float64)
        cm = np.vstack(c["cvec"].to_numpy()).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = (qm @ cm.T) / np.outer(np.linalg.norm(qm, axis=1), np.linalg.norm(cm, axis=1))
        s[~np.isfinite(s)] = np.nan
        cid = c["cand_id"].to_numpy()
        out_q, out_c, out_s = [], [], []
        for i, qid in enumerate(q["query_id"].to_numpy()):
            allowed = (cid != qid) if exclude_self else np.ones(len(cid), dtype=bool)
            sel = _select(None, s[i], allowed, k)
            out_q.extend([str(qid)] * len(sel))
            out_c.extend(str(x) for x in cid[sel])
            out_s.extend(s[i, sel])
        return _frame(out_q, out_c, out_s)
    return run


def _best_hits(k: int, query: np.ndarray, cand: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of each query's ``k`` best hits, and of those that rounding elsewhere might put among them.

    ``cand`` numbers the candidates in the order of their ids. Only a score half-way
    between two rounded ones can round differently, so copies do not pile up.
    """
    order = np.lexsort((cand, -np.round(score, 9), query))
    q, s = query[order], score[order]
    start = np.flatnonzero(np.r_[True, q[1:] != q[:-1]])
    count = np.diff(np.r_[start, len(q)])
    last = np.repeat(s[start + np.minimum(k, count) - 1], count)
    return order[(np.arange(len(q)) - np.repeat(start, count) < k) | (_unsure(s) & (s >= last - 2 * BAND))]


def _floor_kernel(k: int, exclude_self: bool, groups: VectorGroups):
    """Cosine kernel for large blocks of queries that have a ``floor`` and of candidates with their ``group``.

    A query looks only into groups that may hold a match as good as its floor. One
    without a floor is compared with the whole block.
    """
    compare = _cosine_kernel(k, exclude_self)

    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        c = c.sort_values("cand_id", kind="stable").reset_index(drop=True)
        without = q[q["floor"].isna()]
        step = max(1, CELLS // len(c))
        outs = [compare(without[i:i + step], c) for i in range(0, len(without), step)]
        q = q[q["floor"].notna()]
        if q.empty:
            return pd.concat(outs, ignore_index=True)
        qm, cm = (unit(np.vstack(v.to_numpy()).astype(np.float64)) for v in (q["qvec"], c["cvec"]))
        cm[~cm.any(axis=1)] = np.nan
        qid, cid, floor = q["query_id"].to_numpy(), c["cand_id"].to_numpy(), q["floor"].to_numpy(np.float64).copy()
        by_group = np.argsort(c["group"].to_numpy(), kind="stable")
        ends = np.searchsorted(c["group"].to_numpy()[by_group], np.arange(len(groups.centres) + 1))
        # Queries of one group look into much the same groups.
        like = np.argsort(nearest_centres(qm, groups.centres)[0], kind="stable")
        step = max(1, CELLS // len(groups.centres))
        for rows in (like[i:i + step] for i in range(0, len(like), step)):
            visit = groups.may_hold(np.arccos(np.clip(qm[rows] @ groups.centres.T, -1, 1)), floor[rows])
            hits, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
            for g in np.flatnonzero(visit.any(axis=0) & (np.diff(ends) > 0)):
                asking = rows[visit[:, g]]
                width = max(1, CELLS // len(asking))
                for at in range(ends[g], ends[g + 1], width):
                    members = by_group[at:min(at + width, ends[g + 1])]
                    s = qm[asking] @ cm[members].T
                    i, j = np.nonzero(s >= floor[asking, None] - 2 * BAND)
                    found = (asking[i], members[j], s[i, j])
                    if exclude_self:
                        other = qid[found[0]] != cid[found[1]]
                        found = tuple(x[other] for x in found)
                    hits.append(found)
                    waiting += len(found[0])
                    if waiting > CELLS:
                        hits, waiting = [_cut(k, hits)], 0
            a, b, s = _cut(k, hits)
            outs.append(_frame(list(qid[a]), list(cid[b]), s))
        return pd.concat(outs, ignore_index=True)
    return run


def _cut(k: int, hits: list[tuple]) -> tuple:
    """Collected ``(query, candidate, score)`` arrays as one, with the best hits of each query."""
    query, cand, score = (np.concatenate(x) for x in zip(*hits))
    best = _best_hits(k, query, cand, score) if len(query) else slice(0)
    return query[best], cand[best], score[best]


def _token_kernel(k: int):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        c = c.sort_values("cand_id", kind="stable").reset_index(drop=True)
        ctoks = c["ctokens"].to_numpy()
        sizes = np.array([len(t) for t in ctoks], dtype=np.float64)
        flat = np.concatenate([np.asarray(t, dtype=object) for t in ctoks]) if len(ctoks) else np.array([], dtype=object)
        owner = np.repeat(np.arange(len(ctoks)), sizes.astype(np.int64))
        vocab, tok_id = np.unique(flat.astype(str), return_inverse=True)
        lookup = np.zeros(len(vocab) + 1, dtype=bool)
        cid = c["cand_id"].to_numpy()
        out_q, out_c, out_s = [], [], []
        for qid, qt in zip(q["query_id"].to_numpy(), q["qtokens"].to_numpy()):
            qt = np.asarray(qt, dtype=str)
            if qt.size == 0:
                continue
            pos = np.searchsorted(vocab, qt)
            pos = pos[(pos < len(vocab)) & (vocab[np.minimum(pos, len(vocab) - 1)] == qt)]
            lookup[pos] = True
            inter = np.bincount(owner[lookup[tok_id]], minlength=len(ctoks)).astype(np.float64)
            lookup[pos] = False
            s = inter / np.sqrt(float(qt.size) * sizes)
            sel = _select(None, s, sizes > 0, k)
            out_q.extend([str(qid)] * len(sel))
            out_c.extend(str(x) for x in cid[sel])
            out_s.extend(s[sel])
        return _frame(out_q, out_c, out_s)
    return run


def _shared_token_kernel(k: int):
    """Token kernel for large blocks of queries that know a ``floor``, the cosine that a match must reach.

    Shared tokens are counted for many queries at a time: tokens of many candidates by a
    product of matrices, the others from the lists of candidates that hold them.
    """
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        c = c.sort_values("cand_id", kind="stable").reset_index(drop=True)
        n, sizes, lengths = len(c), c["ctokens"].map(len).to_numpy(), q["qtokens"].map(len).to_numpy()
        codes = pd.factorize(np.concatenate([*c["ctokens"], *q["qtokens"]]).astype(object))[0]
        held, asked = np.split(codes, [sizes.sum()])
        order = np.argsort(held, kind="stable")
        owners = np.repeat(np.arange(n), sizes)[order]
        ends = np.searchsorted(held[order], np.arange(codes.max() + 2))
        listed = np.diff(ends)
        # Tokens of many candidates: a few hundred at most, as a text has a limited number of tokens.
        frequent = np.flatnonzero(listed > n / 16)
        place = np.full(len(listed), -1)
        place[frequent] = np.arange(len(frequent))
        holds = np.zeros((len(frequent), n), dtype=np.float32)
        for row, token in zip(holds, frequent):
            row[owners[ends[token]:ends[token + 1]]] = 1
        floor, starts = q["floor"].to_numpy(np.float64) - 2 * BAND, np.r_[0, np.cumsum(lengths)]
        root, step, outs = np.sqrt(sizes).astype(np.float32), max(1, CELLS // n), []
        for at in range(0, len(q), step):
            to = min(at + step, len(q))
            tokens, row = asked[starts[at]:starts[to]], np.repeat(np.arange(to - at), lengths[at:to])
            common = place[tokens] >= 0
            wants = np.zeros((to - at, len(frequent)), dtype=np.float32)
            wants[row[common], place[tokens[common]]] = 1
            shared = wants @ holds
            rare, row = tokens[~common], row[~common]
            count = listed[rare]
            entry = np.arange(count.sum()) + np.repeat(ends[rare] - np.cumsum(count) + count, count)
            np.add.at(shared.reshape(-1), np.repeat(row, count) * n + owners[entry], np.float32(1))
            # A little less than what a match must share, as the exact score decides below.
            least = np.outer((np.maximum(floor[at:to], 0) * np.sqrt(lengths[at:to])).astype(np.float32), root) - 1e-3
            i, j = np.nonzero(shared >= np.maximum(least, 0.5))
            score = shared[i, j].astype(np.float64) / np.sqrt(lengths[at + i].astype(np.float64) * sizes[j])
            good = score >= floor[at + i]
            outs.append(_cut(k, [(at + i[good], j[good], score[good])]))
        a, b, score = (np.concatenate(x) for x in zip(*outs))
        return _frame(list(q["query_id"].to_numpy()[a]), list(c["cand_id"].to_numpy()[b]), score)
    return run


def _constrained_kernel(k: int):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        c = c.sort_values("cand_id", kind="stable").reset_index(drop=True)
        qm = np.vstack(q["qvec"].to_numpy()).astype(np.float64)
        cm = np.vstack(c["cvec"].to_numpy()).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = (qm @ cm.T) / np.outer(np.linalg.norm(qm, axis=1), np.linalg.norm(cm, axis=1))
        s[~np.isfinite(s)] = np.nan
        attrs = {a: c[a].to_numpy(dtype=object) for a in HINT_ATTRIBUTES}
        cid = c["cand_id"].to_numpy()
        out_q, out_c, out_s, out_p = [], [], [], []
        for i, (qid, hard, soft) in enumerate(zip(q["query_id"].to_numpy(), q["hard"].to_numpy(),
                                                  q["soft_hints"].to_numpy())):
            allowed = np.ones(len(cid), dtype=bool)
            for h in (hard if hard is not None else []):
                allowed &= attrs[h["attr"]] == h["value"]
            met = np.zeros(len(cid), dtype=np.int64)
            for h in (soft if soft is not None else []):
                met += (attrs[h["attr"]] == h["value"]).astype(np.int64)
            sel = _select(met, s[i], allowed, k)
            out_q.extend([str(qid)] * len(sel))
            out_c.extend(str(x) for x in cid[sel])
            out_s.extend(s[i, sel])
            out_p.extend(met[sel])
        return _frame(out_q, out_c, out_s, out_p)
    return run


def _per_block(kernel, group_cols: list[str]):
    """Run a block kernel on every block pair packed into one co-group call."""
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _frame([], [], [])
        cands = {k: part for k, part in c.groupby(group_cols, sort=False)}
        outs = [kernel(part, cands[k]) for k, part in q.groupby(group_cols, sort=False) if k in cands]
        outs = [o for o in outs if not o.empty]
        return pd.concat(outs, ignore_index=True) if outs else _frame([], [], [])
    return run


def _blocked(queries: DataFrame, candidates: DataFrame, kernel, keys: list[str],
             query_block: int, cand_block: int) -> DataFrame:
    """Co-group queries and candidates in bounded blocks per key and run ``kernel``.

    Every key group is cut into blocks of at most ``query_block`` queries and
    ``cand_block`` candidates; a hot key simply gets more blocks. Block pairs
    are then packed into co-groups of about ``cand_block`` candidate rows, so
    many small buckets share one Python call while no call grows with the data.
    """
    if keys:
        cn = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nc"))
        qn = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"))
        sizes = (cn.join(qn, keys)
                 .withColumn("_ncb", F.ceil(F.col("_nc") / cand_block).cast("int"))
                 .withColumn("_nqb", F.ceil(F.col("_nq") / query_block).cast("int")))
        replicated = sizes.agg(F.sum(F.col("_nc") * F.col("_nqb"))).scalar()
        sizes = sizes.select(*keys, "_ncb", "_nqb")
        queries = queries.join(sizes, keys)
        candidates = candidates.join(sizes, keys)
        packs = F.greatest(F.lit(1), F.ceil(replicated / cand_block)).cast("int")
    else:
        # Without a key every block pair is a real unit of work: give each its
        # own co-group, and cut both sides finer until there are enough pairs to
        # keep every core busy, in the proportion that copies the fewest rows.
        nc = candidates.agg(F.count(F.lit(1))).scalar()
        nq = queries.agg(F.count(F.lit(1))).scalar()
        pairs = F.lit(2 * queries.sparkSession.sparkContext.defaultParallelism)
        ncb = F.greatest(F.lit(1), F.ceil(nc / cand_block),
                         F.least(F.ceil(nc / MIN_CAND_BLOCK), F.ceil(F.sqrt(pairs * nc / F.greatest(nq, F.lit(1))))))
        ncb = ncb.cast("int")
        nqb = F.greatest(F.lit(1), F.ceil(nq / query_block),
                         F.least(F.ceil(nq / MIN_QUERY_BLOCK), F.ceil(pairs / ncb))).cast("int")
        queries = queries.withColumn("_ncb", ncb).withColumn("_nqb", nqb)
        candidates = candidates.withColumn("_ncb", ncb).withColumn("_nqb", nqb)
        packs = None
    q = (queries
         .withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.col("_nqb")).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.col("_ncb") - 1)))
         .drop("_nqb", "_ncb"))
    c = (candidates
         .withColumn("_cb", F.pmod(F.xxhash64("cand_id"), F.col("_ncb")).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)))
         .drop("_nqb", "_ncb"))
    block = [*keys, "_qb", "_cb"]
    pack = F.struct("_qb", "_cb") if packs is None else F.pmod(F.xxhash64(*[F.col(x) for x in block]), packs)
    q = q.withColumn("_pack", pack)
    c = c.withColumn("_pack", pack)
    return (q.groupBy("_pack").cogroup(c.groupBy("_pack"))
            .applyInPandas(_per_block(kernel, block), schema=_KERNEL_OUT))


def _best_pairs(hits: DataFrame) -> DataFrame:
    """One row per (query, candidate) found by any block, as the approximate path
    may meet a pair in several hash tables."""
    return hits.groupBy("query_id", "cand_id").agg(F.max("score").alias("score"),
                                                   F.max("soft").alias("soft"))


def _rank(pairs: DataFrame, k: int, soft: bool = False) -> DataFrame:
    """Final top ``k`` per query by (soft matches,) rounded score, then candidate id."""
    order = ([F.col("soft").desc()] if soft else []) + [
        F.round("score", 9).desc_nulls_last(), F.col("cand_id").asc()]
    w = Window.partitionBy("query_id").orderBy(*order)
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def _floors(hits: DataFrame, k: int) -> DataFrame:
    """``query_id, floor``: the k-th best score found so far; null with fewer than ``k`` scores."""
    return _rank(_best_pairs(hits), k).groupBy("query_id").agg(
        F.when(F.count("score") == k, F.min("score")).alias("floor"))


def vector_top_k(queries: DataFrame, candidates: DataFrame | VectorGroups, k: int = 3, *,
                 exclude_self: bool = False, approximate: bool = False, query_block: int = 1024,
                 cand_block: int = 4096, keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` candidates per query by cosine of vectors, as ``query_id, cand_id, rank, score``.

    ``queries(query_id, qvec)`` and ``candidates(cand_id, cvec)`` hold array vectors;
    candidates that are searched more than once may be given as their groups. Exact
    search first looks into each query's nearest groups and then into all whose bounds
    allow a better match. For that, large blocks of queries meet large blocks of candidates,
    so that a row is copied once per block and not once per group. An approximate one looks only into the nearest groups, as
    many as hold 98% of the nearest neighbours in a sample of the candidates. ``keep``
    stores frames that are read twice.
    """
    groups = candidates if isinstance(candidates, VectorGroups) else VectorGroups.of(candidates, keep)
    qv = queries.select("query_id", "qvec")
    need = k + int(exclude_self)

    def search(of: DataFrame) -> DataFrame:
        return _blocked(of, groups.members, _cosine_kernel(k, exclude_self), ["group"], query_block, cand_block)

    if approximate:
        hits = search(groups.nearest(qv, need, groups.probes(k)))
    else:
        first = keep(search(groups.nearest(qv, need)))
        asked = qv.join(_floors(first, k), "query_id", "left")
        block = max(1, BLOCK_VALUES // groups.centres.shape[1])
        hits = first.unionByName(_blocked(asked, groups.members, _floor_kernel(k, exclude_self, groups.bounds()), [],
                                          block, block))
    return _rank(_best_pairs(hits), k).select("query_id", "cand_id", "rank", "score")


# Candidates that every text query is compared with first.
PILOT = 512


def token_top_k(queries: DataFrame, candidates: DataFrame, k: int = 3, *, query_block: int = 16384,
                cand_block: int = 16384, pilot: int = PILOT,
                keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` candidates per query by token-set cosine.

    ``queries(query_id, qtokens)`` and ``candidates(cand_id, ctokens)`` hold
    distinct-token arrays. Scores are exact: an integer intersection count
    over a square root of set sizes. The best scores among ``pilot`` candidates say
    how many tokens a better match must share, and so how many of a query's rarer ones.
    Large blocks of texts meet once, whatever they share. ``keep`` stores frames that
    are read twice.
    """
    q = queries.filter(F.size("qtokens") > 0).select("query_id", "qtokens")
    c = keep(candidates.filter(F.size("ctokens") > 0).select("cand_id", "ctokens"))
    # The least ids are there for queries that share no token with enough candidates.
    few = (c.orderBy(F.xxhash64("cand_id"), "cand_id").limit(pilot)
           .union(c.orderBy("cand_id").limit(2 * k)).dropDuplicates(["cand_id"]))
    first = keep(_blocked(q, few, _token_kernel(k), [], query_block, cand_block))
    asked = q.join(_floors(first, k), "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0)))
    hits = _blocked(asked, c, _shared_token_kernel(k), [], query_block, cand_block)
    return _rank(_best_pairs(first.unionByName(hits)), k).select("query_id", "cand_id", "rank", "score")


def constrained_top_k(queries: DataFrame, candidates: DataFrame, k: int = 3, *, query_block: int = 1024,
                      cand_block: int = 4096, keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` eligible candidates per query under hard and soft hints.

    ``queries(query_id, qvec, hard, soft_hints)`` carries arrays of
    ``struct(attr, value)`` with folded values; ``candidates`` carries
    ``cand_id, cvec`` and the folded hint attributes. Eligible candidates meet
    every hard hint; they rank by soft hints met, then cosine, then id. A query is
    joined with the candidates that meet the rarest of its hard hints; only one
    without hard hints meets them all.
    """
    qv = queries.select("query_id", F.col("qvec").cast("array<double>").alias("qvec"),
                        "hard", "soft_hints")
    cv = candidates.select("cand_id", F.col("cvec").cast("array<double>").alias("cvec"),
                           *HINT_ATTRIBUTES)
    met = [F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in HINT_ATTRIBUTES]
    anything = F.struct(F.lit("").alias("attr"), F.lit("").alias("value"))
    entered = cv.withColumn("hint", F.explode(F.array(anything, *met))).filter("hint.value is not null")
    common = entered.groupBy("hint").agg(F.count("*").alias("n"))
    wanted = qv.select("query_id", F.explode(F.when(F.size("hard") > 0, F.col("hard")).otherwise(F.array(anything)))
                       .alias("hint")).join(common, "hint", "left")
    # A hint that no candidate meets is the rarest of all, and leaves its query without a match.
    rarest = keep(wanted.groupBy("query_id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hint")).alias("_r")).select("query_id", "_r.hint"))
    entered = entered.join(rarest.select("hint").distinct(), "hint", "left_semi")
    keys = [F.col("hint.attr").alias("hint_attr"), F.col("hint.value").alias("hint_value")]
    hits = _blocked(qv.join(rarest, "query_id").select("*", *keys).drop("hint"), entered.select("*", *keys).drop("hint"),
                    _constrained_kernel(k), ["hint_attr", "hint_value"], query_block, cand_block)
    return (_rank(_best_pairs(hits), k, soft=True)
            .select("query_id", "cand_id", "rank", F.col("soft").alias("soft_matches"), "score"))
