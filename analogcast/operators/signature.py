"""Launch curves: aligned analog history, blended signatures and fallback curves.

Each item's own curve ``units(a, t) / total(a)`` is computed once and then
joined to the (query, analog) weights, so the sales history is never re-read
per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.functions.calendar import week_rule_launch_month, week_rule_month_offset
from analogcast.functions.text import trim_fold

HORIZON = 6


def analog_status(totals: DataFrame) -> DataFrame:
    """``item_id, total, contributes, reason`` for every launched item.

    An item contributes to curves when it is complete and sold more than
    nothing over the horizon; otherwise ``reason`` says why not.
    """
    reason = (F.when(~F.col("complete"), F.lit("incomplete"))
              .when(F.col("units_actual_6m") <= 0, F.lit("zero_total")))
    return totals.select("item_id", F.col("units_actual_6m").alias("total"),
                         reason.isNull().alias("contributes"), reason.alias("reason"))


def item_curves(monthly: DataFrame, status: DataFrame) -> DataFrame:
    """``item_id, normalized_month, share, total`` for contributing items."""
    ok = status.filter("contributes").select("item_id", "total")
    return (monthly.join(ok, "item_id")
            .select("item_id", F.col("month_offset").alias("normalized_month"),
                    (F.col("units_actual_month") / F.col("total")).alias("share"), "total"))


def signatures(ratios: DataFrame, curves: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Blended six-month launch curve per query from its contributing analogs.

    ``blended_pct_of_6m`` sums ``share * blend_ratio / 100``, a null weight
    adding nothing and weights not rebalanced; the normalised column divides
    by the query's sum over months and is null when that sum is 0.
    """
    w = ratios.select(F.col("query_product_id"), F.col("matched_product_id").alias("item_id"),
                      "blend_ratio")
    j = w.join(curves, "item_id")
    contrib = F.col("share") * F.col("blend_ratio") / 100.0
    blended = (j.groupBy("query_product_id", "normalized_month")
               .agg(F.coalesce(F.sum(contrib), F.lit(0.0)).alias("blended_pct_of_6m")))
    n = (j.groupBy("query_product_id").agg(F.count_distinct("item_id").alias("n_all")))
    total = F.sum("blended_pct_of_6m").over(Window.partitionBy("query_product_id"))
    out = (blended.join(n, "query_product_id")
           .withColumn("blended_pct_of_6m_normalized",
                       F.try_divide(F.col("blended_pct_of_6m"), F.when(total != 0, total))))
    return out.select("query_product_id", F.col("normalized_month").cast("int").alias("normalized_month"),
                      "blended_pct_of_6m", "blended_pct_of_6m_normalized",
                      F.col("n_all").cast("bigint").alias("n_analogs"))


def aligned_history(ratios: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each (query, analog) pair joined to the analog's monthly rows with totals and weights."""
    tot = monthly.groupBy("item_id").agg(F.sum("units_actual_month").alias("units_actual_6m_target"))
    w = ratios.select("query_product_id", F.col("matched_product_id").alias("item_id"), "blend_ratio")
    j = w.join(monthly, "item_id").join(tot, "item_id")
    pct = F.try_divide(F.col("units_actual_month").cast("double"),
                       F.when(F.col("units_actual_6m_target") != 0, F.col("units_actual_6m_target")))
    return j.select("query_product_id", "item_id", "month_start",
                    F.col("month_offset").alias("normalized_month"), "units_actual_month",
                    F.col("units_actual_6m_target").cast("bigint").alias("units_actual_6m_target"),
                    "blend_ratio", pct.alias("percent_of_6m_target"),
                    (pct * F.col("blend_ratio") / 100.0).alias("weighted_pct"))


def excluded_pairs(ratios: DataFrame, status: DataFrame) -> DataFrame:
    """Pairs whose analog adds nothing to the signature, with the first reason."""
    j = ratios.join(status.withColumnRenamed("item_id", "matched_product_id"),
                    "matched_product_id", "left")
    reason = F.when(F.col("contributes").isNull(), F.lit("no_launch")).otherwise(F.col("reason"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("query_product_id", "matched_product_id", "reason", "blend_ratio"))


def fallback_scale(ratios: DataFrame, status: DataFrame) -> DataFrame:
    """Blend-weighted mean of contributing analogs' six-month totals per query."""
    ok = status.filter("contributes").select(F.col("item_id").alias("matched_product_id"), "total")
    j = ratios.join(ok, "matched_product_id")
    wgt = F.coalesce(F.col("blend_ratio"), F.lit(0.0))
    out = j.groupBy("query_product_id").agg(
        F.sum(wgt * F.col("total")).alias("_num"), F.sum(wgt).alias("_den"),
        F.count(F.lit(1)).alias("n_analogs"))
    return out.select("query_product_id",
                      F.try_divide(F.col("_num"), F.when(F.col("_den") != 0, F.col("_den"))).alias("scale_units_6m"),
                      F.col("n_analogs").cast("bigint"))


def subcategory_curves(curves: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean launch curve per folded subcategory over contributing historical items."""
    sub = catalog.select(F.col("product_id").alias("item_id"),
                         trim_fold("subcategory").alias("subcategory"))
    j = curves.join(sub, "item_id").filter(F.col("subcategory").isNotNull())
    out = j.groupBy("subcategory", "normalized_month").agg(
        F.avg("share").alias("share"), F.count_distinct("item_id").alias("n_items"))
    return out.select("subcategory", F.col("normalized_month").cast("int"), "share",
                      F.col("n_items").cast("bigint"))


def week_rule_alignment(monthly: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly actuals aligned by the legacy week-number rule, flaws kept.

    ``min_launch_month`` comes from the plan's ISO week counted from
    1 January 2024, and the offset uses the six-month wrap rule.
    """
    p = plans.filter(F.col("launch_iso_week").isNotNull()).select(
        F.col("product_id").alias("item_id"), "launch_iso_week")
    j = monthly.join(p, "item_id")
    lm = F.month("month_start").cast("int")
    mlm = week_rule_launch_month("launch_iso_week")
    return j.select("item_id", "month_start", lm.alias("launch_month"), mlm.alias("min_launch_month"),
                    week_rule_month_offset(lm, mlm).alias("normalized_month"), "units_actual_month")


def contiguity(aligned: DataFrame, offset: str = "normalized_month") -> DataFrame:
    """Per item: whether its distinct offsets are exactly ``0 .. n - 1``."""
    out = aligned.groupBy("item_id").agg(F.count_distinct(offset).alias("n_offsets"),
                                         F.min(offset).alias("min_offset"),
                                         F.max(offset).alias("max_offset"))
    return out.select("item_id", F.col("n_offsets").cast("bigint"),
                      F.col("min_offset").cast("int"), F.col("max_offset").cast("int"),
                      ((F.col("min_offset") == 0) & (F.col("max_offset") == F.col("n_offsets") - 1)).alias("contiguous"))
