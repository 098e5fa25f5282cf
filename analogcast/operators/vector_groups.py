"""Groups of similar vectors whose bounds let a search skip most of a table.

Every vector belongs to the group with the nearest centre, and a group knows the
widest angle between its centre and a member. By the triangle inequality of angles
no member can be closer to a query than the centre is, less that radius. Groups that
cannot hold anything as good as what a query has already found are never compared.

Centres are fitted on a bounded sample; every row is assigned and counted in the radii.
The driver and the tasks hold a few numbers per group, and groups are limited.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors that centres are fitted on, and groups at most: at 32 doubles, two megabytes and one.
SAMPLE = 8192
MOST_GROUPS = 4096
FIT_ROUNDS = 5
# Share of nearest neighbours that lie in the groups an approximate search looks at.
TARGET_RECALL = 0.98
# Slack for rounding in angles, far above its size.
SLACK = 1e-6


def keep_lazy(df: DataFrame) -> DataFrame:
    """Leave a frame as it is; a job that reads it twice passes a function that stores it."""
    return df


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one; those of length zero stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and cosine of each vector's nearest centre, a bounded number of vectors at a time."""
    parts = [v @ centres.T for v in np.array_split(vectors, len(vectors) // 1024 + 1)]
    return (np.concatenate([p.argmax(1) for p in parts]), np.concatenate([p.max(1) for p in parts]))


def fit_centres(sample: np.ndarray, groups: int) -> np.ndarray:
    """Centres of ``groups`` groups of unit vectors, each at its members' mean direction."""
    centres = sample[:groups]
    for _ in range(FIT_ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centres(sample, centres)[0], sample)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > SLACK, unit(sums), centres)
    return centres


@dataclass
class VectorGroups:
    """The groups of a table of vectors, and that table with each row's ``group``."""

    members: DataFrame
    centres: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    sample: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> VectorGroups:
        """Group ``candidates(cand_id, cvec)`` into about twice the root of their number."""
        rows = candidates.select("cand_id", "cvec")
        some = rows.orderBy(F.xxhash64("cand_id"), "cand_id").limit(SAMPLE).select("cvec").toPandas()["cvec"]
        sample = unit(np.vstack(some.to_numpy()).astype(float)) if len(some) else np.zeros((1, 1))
        n = rows.count() if len(some) == SAMPLE else len(some)
        centres = fit_centres(sample, max(1, min(MOST_GROUPS, len(sample), round(2 * n ** 0.5))))

        @F.pandas_udf("group int, angle double")
        def place(vectors: pd.Series) -> pd.DataFrame:
            if not len(vectors):
                return pd.DataFrame({"group": [], "angle": []})
            v = np.vstack(vectors.to_numpy()).astype(float)
            group, cosine = nearest_centres(unit(v), centres)
            # A vector of length zero has no direction and must not widen its group.
            return pd.DataFrame({"group": group, "angle": np.where(v.any(1), np.arccos(np.clip(cosine, -1, 1)), 0)})

        members = keep(rows.withColumn("_at", place("cvec")).select("cand_id", "cvec", "_at.group", "_at.angle"))
        radius, size = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
        for r in members.groupBy("group").agg(F.max("angle").alias("angle"), F.count("*").alias("n")).collect():
            radius[r["group"]], size[r["group"]] = r["angle"], r["n"]
        return cls(members.drop("angle"), centres, radius, size, sample)

    def probes(self, k: int, target: float = TARGET_RECALL) -> int:
        """How many of the nearest groups hold ``target`` of the ``k`` nearest neighbours.

        Measured on the sample, whose vectors lie further apart than all vectors do,
        so that it is rather too many than too few.
        """
        queries = self.sample[:256]
        near = queries @ self.sample.T
        np.fill_diagonal(near, -np.inf)
        k = min(k, len(self.sample) - 1)
        if k < 1:
            return 1
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        to_centre = queries @ self.centres.T
        group = nearest_centres(self.sample, self.centres)[0][found]
        closer = (to_centre[:, None, :] > np.take_along_axis(to_centre, group, 1)[:, :, None]).sum(2)
        return 1 + int(np.quantile(closer, target, method="higher"))

    def _any(self, queries: DataFrame) -> DataFrame:
        """All queries, or none if there is nothing to find."""
        return queries if self.size.any() else queries.limit(0)

    def bounds(self) -> VectorGroups:
        """The groups without their members, small enough to go with every task."""
        return VectorGroups(None, self.centres, self.radius, self.size, None)

    def may_hold(self, angles: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Which groups may hold a match of cosine ``floors`` or more, by each query's angles to the centres."""
        widest = np.arccos(np.clip(floors - 2e-9, -1, 1))[:, None]
        return ((angles - self.radius - SLACK <= widest) | np.isnan(widest)) & (self.size > 0)

    def _angles(self, vectors: pd.Series) -> np.ndarray:
        return np.arccos(np.clip(unit(np.vstack(vectors.to_numpy()).astype(float)) @ self.centres.T, -1, 1))

    def _first(self, angles: np.ndarray, need: int, probes: int) -> list[np.ndarray]:
        """Each query's nearest groups: ``probes`` of them, and more until they hold ``need`` vectors."""
        order = np.argsort(angles, axis=1, kind="stable")
        enough = (np.cumsum(self.size[order], axis=1) < need).sum(1) + 1
        return [o[:n] for o, n in zip(order, np.maximum(enough, probes))]

    def nearest(self, queries: DataFrame, need: int, probes: int = 1) -> DataFrame:
        """``queries(.., qvec)`` with one row for each of their nearest groups."""
        own = self.bounds()

        @F.pandas_udf("array<int>")
        def first(vectors: pd.Series) -> pd.Series:
            return pd.Series(own._first(own._angles(vectors), need, probes) if len(vectors) else [], dtype=object)

        return self._any(queries).withColumn("group", F.explode(first("qvec")))

    def others(self, queries: DataFrame, need: int, probes: int = 1) -> DataFrame:
        """``queries(.., qvec, floor)`` with one row for each further group that may hold a better match.

        ``floor`` is the cosine that a match must reach; with null, none can be left out.
        """
        own = self.bounds()

        @F.pandas_udf("array<int>")
        def further(vectors: pd.Series, floors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=object)
            angles = own._angles(vectors)
            visit = own.may_hold(angles, floors.to_numpy(float))
            for row, seen in zip(visit, own._first(angles, need, probes)):
                row[seen] = False
            return pd.Series([np.flatnonzero(v) for v in visit], dtype=object)

        return self._any(queries).withColumn("group", F.explode(further("qvec", "floor"))).drop("floor")
