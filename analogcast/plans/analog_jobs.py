"""Jobs that match new products to historical analogs and build launch curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.operators import analogs, search, signature
from analogcast.plans.context import LaunchData
from analogcast.sources.tables import Workspace


def latest_launch_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's current launch plan, the highest version."""
    return LaunchData(spark, data_dir).plans


def current_description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest usable description vector."""
    return LaunchData(spark, data_dir).vectors


def build_blend_ratios(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Three analogs per new product by vector, rescored by text and weighted.

    Writes the blend-ratio table and the new-products table it refers to.
    """
    d = LaunchData(spark, data_dir, workspace, save={"ratios": "blend_ratios"})
    d.ws.write(d.t.new_products, "new_products")
    return d.ratios


def global_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights as table-wide fractions of all text similarity."""
    return analogs.global_blend_weights(LaunchData(spark, data_dir).ratios)


def text_top_k_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three catalog analogs per new product by shared description words."""
    d = LaunchData(spark, data_dir)
    return analogs.text_top_k(d.t.new_products, d.t.product_catalog, keep=d.ws.cut_lineage)


def _approximate(d: LaunchData, queries: DataFrame, exclude_self: bool = False) -> DataFrame:
    top = search.vector_top_k(queries, d.groups, exclude_self=exclude_self, approximate=True)
    return top.select(F.col("query_id").alias("query_product_id"), F.col("cand_id").alias("matched_product_id"),
                      "rank", F.col("score").alias("match_score"))


def approx_top_k_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vector search for new products, in the nearest groups of the catalog."""
    d = LaunchData(spark, data_dir)
    return _approximate(d, d.new_queries)


def analog_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many analogs of each new product change under text search and under approximate search."""
    d = LaunchData(spark, data_dir)
    pair = ["query_product_id", "matched_product_id"]
    by_text = analogs.text_top_k(d.t.new_products, d.t.product_catalog, keep=d.ws.cut_lineage)
    found = d.ratios.select(*pair)
    for name, other in (("text", by_text), ("approximation", _approximate(d, d.new_queries))):
        found = found.join(other.select(*pair, F.lit(True).alias(name)), pair, "left")
    counts = found.groupBy(F.col("query_product_id").alias("new_product_id")).agg(
        F.count(F.lit(1)).alias("n_analogs"), F.count_if(F.col("text").isNull()).alias("changed_by_text"),
        F.count_if(F.col("approximation").isNull()).alias("changed_by_approximation"))
    return d.t.new_products.select("new_product_id").join(counts, "new_product_id", "left").na.fill(0)


def approx_history_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vector search among historical items, never matching an item to itself."""
    d = LaunchData(spark, data_dir)
    return _approximate(d, d.history_queries, exclude_self=True)


def parse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analog constraint hints expanded to one row per hint."""
    return LaunchData(spark, data_dir).hints


def constrained_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three analogs per new product meeting its hard hints, preferring its soft ones."""
    d = LaunchData(spark, data_dir)
    return analogs.constrained_analogs(d.new_queries, d.candidates, d.hints, keep=d.ws.cut_lineage)


def hint_conformance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each new product's unconstrained analogs meet its hints."""
    d = LaunchData(spark, data_dir)
    return analogs.hint_conformance(d.ratios, d.hints, d.t.product_catalog)


def analog_category_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each new product's analogs share its category and subcategory."""
    d = LaunchData(spark, data_dir)
    return analogs.category_checks(d.ratios, d.t.new_products, d.t.product_catalog)


def analog_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four category flags per new product over its same-category analog pairs."""
    d = LaunchData(spark, data_dir)
    return analogs.category_flags(d.ratios, d.t.new_products, d.t.product_catalog)


def build_shape_signatures(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Six-month launch curve of every new product from its analogs' aligned sales.

    The blend ratios are written first and both the category check report
    and the signatures read them back, so the analog search runs once.
    """
    d = LaunchData(spark, data_dir, workspace, save={"ratios": "blend_ratios"})
    d.ws.write(analogs.category_checks(d.ratios, d.t.new_products, d.t.product_catalog), "analog_checks")
    return d.ws.write(signature.signatures(d.ratios, d.curves), "shape_signatures")


def aligned_analog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new product's analogs joined to their aligned monthly history and weights."""
    d = LaunchData(spark, data_dir)
    return signature.aligned_history(d.ratios, d.monthly)


def excluded_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analog pairs that add nothing to a signature, with the reason."""
    d = LaunchData(spark, data_dir)
    return signature.excluded_pairs(d.ratios, d.status)


def subcategory_launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean launch curve per subcategory over complete historical launches."""
    d = LaunchData(spark, data_dir)
    return signature.subcategory_curves(d.curves, d.t.product_catalog)


def predict_scale_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month volume per new product as the weighted mean of its analogs' totals."""
    return LaunchData(spark, data_dir).scale
