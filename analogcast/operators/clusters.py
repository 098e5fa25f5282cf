"""Like-for-like families: k-means over description vectors, polished to a fixed point.

Spark ML's k-means (k-means|| initialisation) gives the starting centroids.
Lloyd steps then run as DataFrame jobs until every centroid is the mean of
its members and every product sits with a nearest centroid. Only the ``k``
centroids travel to the driver between steps.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Adds ``cluster_id`` (nearest centre, ties to the lower id) and ``sq_dist``.

    The distances are one SQL expression over literal centres, parsed once.
    """
    cands = []
    for j, c in enumerate(centers):
        lit = "array(" + ", ".join(f"{float(x)!r}D" for x in c) + ")"
        d = f"aggregate(zip_with(vec, {lit}, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)"
        cands.append(f"named_struct('d', {d}, 'j', {j})")
    best = F.expr(f"array_min(array({', '.join(cands)}))")
    return points.withColumn("_best", best).select(
        "*", F.col("_best.j").alias("cluster_id"), F.col("_best.d").alias("sq_dist")).drop("_best")


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = (assigned.groupBy("cluster_id")
            .agg(vector_to_array(Summarizer.mean(array_to_vector("vec"))).alias("m"))
            .collect())
    return {int(r["cluster_id"]): list(r["m"]) for r in rows}


def kmeans(points: DataFrame, k: int = 10, seed: int = 11, max_steps: int = 10_000,
           tol: float = 1e-12) -> DataFrame:
    """``product_id, cluster_id, distance`` for ``points(product_id, vec array<double>)``.

    The points are checkpointed once (the session needs a checkpoint folder),
    so each Lloyd step rescans them instead of their whole lineage. Steps go on
    until no centroid moves; RuntimeError if that takes more than ``max_steps``.
    """
    pts = points.select("product_id", F.col("vec").cast("array<double>").alias("vec")).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="features").fit(
        pts.withColumn("features", array_to_vector("vec")))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_steps):
        assigned = _assign(pts, centers)
        means = _means(assigned)
        missing = [j for j in range(len(centers)) if j not in means]
        if missing:
            far = (assigned.orderBy(F.col("sq_dist").desc(), F.col("product_id"))
                   .limit(len(missing)).select("vec").collect())
            for j, r in zip(missing, far):
                means[j] = list(r["vec"])
        new = [means[j] for j in range(len(centers))]
        shift = max(max(abs(a - b) for a, b in zip(c0, c1)) for c0, c1 in zip(centers, new))
        centers = new
        if shift <= tol and not missing:
            break
    else:
        raise RuntimeError(f"the clusters still move after {max_steps} steps")
    final = _assign(pts, centers)
    return final.select("product_id", F.col("cluster_id").cast("int"),
                        F.sqrt("sq_dist").alias("distance"))
