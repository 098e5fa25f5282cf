"""Analogs brought up to date after catalog changes, searching again only where needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.operators.analogs import K, blend_ratios
from analogcast.operators.search import vector_top_k
from analogcast.operators.vector_groups import keep_lazy


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """``cand_id, cvec, entered`` of candidates that are new, gone or described otherwise."""
    old = before.select("cand_id", F.col("description").alias("_old"))
    new = after.select("cand_id", "cvec", F.col("description").alias("_new"))
    entered = F.col("_old").isNull()
    return (old.join(new, "cand_id", "full_outer").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select("cand_id", "cvec", entered.alias("entered")))


def affected_queries(queries: DataFrame, ratios: DataFrame, changed: DataFrame, k: int = K,
                     keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """``query_id`` of the queries whose analogs or weights a change of candidates can touch.

    Either one of their analogs left or has another description, or a new candidate is as
    similar as their last analog. Only new candidates are compared with the queries.
    """
    gone = (ratios.join(changed.filter("not entered").select(F.col("cand_id").alias("matched_product_id")),
                        "matched_product_id", "left_semi").select(F.col("query_product_id").alias("query_id")))
    floors = ratios.groupBy(F.col("query_product_id").alias("query_id")).agg(
        F.min(F.round("match_score", 9)).alias("floor"), F.count("match_score").alias("n"))
    best = vector_top_k(queries.select("query_id", "qvec"), changed.filter("entered").select("cand_id", "cvec"), 1, keep=keep)
    beaten = (best.join(floors, "query_id", "left")
              .filter((F.coalesce("n", F.lit(0)) < k) | (F.round("score", 9) >= F.col("floor"))).select("query_id"))
    return gone.union(beaten).distinct()


def refreshed_ratios(queries: DataFrame, ratios: DataFrame, before: DataFrame, after: DataFrame, k: int = K,
                     keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """The blend ratios over the candidates ``after``, from those over ``before``.

    Equal to computing them anew, but only affected queries are searched for again.
    The others keep their analogs, under the titles that these have now.
    """
    affected = keep(affected_queries(queries, ratios, keep(_changed(before, after)), k, keep))
    again = blend_ratios(queries.join(affected, "query_id", "left_semi"), after, k, keep=keep)
    titles = after.select(F.col("cand_id").alias("matched_product_id"), "title")
    same = (ratios.join(affected.withColumnRenamed("query_id", "query_product_id"), "query_product_id", "left_anti")
            .drop("title").join(titles, "matched_product_id"))
    return same.select(*ratios.columns).unionByName(again)


def moved_forecasts(before: DataFrame, after: DataFrame, scale_before: DataFrame, scale_after: DataFrame) -> DataFrame:
    """Queries whose analogs or blend ratios differ, with the analogs lost and both volumes."""
    pair = ["query_product_id", "matched_product_id"]
    old = before.select(*pair, F.col("blend_ratio").alias("_old"), F.lit(True).alias("_before"))
    new = after.select(*pair, F.col("blend_ratio").alias("_new"), F.lit(True).alias("_after"))
    lost, came = F.col("_after").isNull(), F.col("_before").isNull()
    other = F.coalesce(F.abs(F.col("_old") - F.col("_new")) > 1e-9, F.col("_old").isNull() != F.col("_new").isNull())
    touched = (old.join(new, pair, "full_outer").groupBy("query_product_id")
               .agg(F.count_if(lost).alias("lost_analogs"), F.bool_or(lost | came | other).alias("_touched"))
               .filter("_touched"))
    volume = [s.select("query_product_id", F.col("scale_units_6m").alias(f"units_6m_{when}"))
              for s, when in ((scale_before, "before"), (scale_after, "after"))]
    return (touched.join(volume[0], "query_product_id", "left").join(volume[1], "query_product_id", "left")
            .select(F.col("query_product_id").alias("item_id"), "lost_analogs", "units_6m_before", "units_6m_after"))
