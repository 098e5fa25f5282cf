"""Analog matching: query and candidate sets, blend ratios, hints and checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.functions.text import token_cosine, token_set, trim_fold
from analogcast.operators.search import HINT_ATTRIBUTES, constrained_top_k, token_top_k, vector_top_k
from analogcast.operators.vector_groups import VectorGroups, keep_lazy

K = 3


def candidate_products(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Catalog products with a current vector and a description: the search space."""
    return (catalog.filter(F.col("description").isNotNull())
            .join(current.select("product_id", "vector"), "product_id")
            .select(F.col("product_id").alias("cand_id"), F.col("vector").alias("cvec"),
                    "title", "description", *HINT_ATTRIBUTES))


def new_product_queries(new_products: DataFrame, current: DataFrame) -> DataFrame:
    """New products with a current vector, as search queries."""
    return (new_products.join(current.select(F.col("product_id").alias("new_product_id"), "vector"),
                              "new_product_id")
            .select(F.col("new_product_id").alias("query_id"), F.col("vector").alias("qvec"),
                    F.col("description").alias("query_description")))


def history_queries(catalog: DataFrame, current: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog items of ``items(item_id)`` with a current vector and a description."""
    return (catalog.filter(F.col("description").isNotNull())
            .join(items.select(F.col("item_id").alias("product_id")), "product_id")
            .join(current.select("product_id", "vector"), "product_id")
            .select(F.col("product_id").alias("query_id"), F.col("vector").alias("qvec"),
                    F.col("description").alias("query_description")))


def blend_ratios(queries: DataFrame, candidates: DataFrame, k: int = K, exclude_self: bool = False,
                 groups: VectorGroups | None = None, keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` analogs per query by vector, rescored by text and weighted.

    ``ai_similarity`` is the token cosine of the two descriptions and
    ``blend_ratio = 100 * s / sum(s)`` within the query, with
    ``s = max(ai_similarity, 0)`` and null counted as 0; null when the sum is 0.
    ``groups`` are those of the candidates' vectors, where they exist already.
    """
    top = vector_top_k(queries.select("query_id", "qvec"), groups or candidates.select("cand_id", "cvec"), k,
                       exclude_self=exclude_self, keep=keep)
    return rescored(top, queries, candidates)


def rescored(top: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Matches ``top(query_id, cand_id, rank, score)`` rescored by text and weighted."""
    j = (top.join(queries.select("query_id", "query_description"), "query_id")
         .join(candidates.select("cand_id", "title", "description"), "cand_id"))
    ai = token_cosine(token_set("query_description"), token_set("description"))
    return (with_blend_ratio(j.withColumn("ai_similarity", ai), "query_id")
            .select(F.col("query_id").alias("query_product_id"),
                    F.col("cand_id").alias("matched_product_id"), "rank", "title", "description",
                    F.col("score").alias("match_score"), "ai_similarity", "query_description",
                    "blend_ratio"))


def with_blend_ratio(df: DataFrame, query: str = "query_product_id") -> DataFrame:
    """Adds ``blend_ratio = 100 * s / sum(s)`` per query, ``s = max(ai_similarity, 0)``.

    A null similarity counts as 0; the ratio is null when the query's sum is 0.
    """
    s = F.greatest(F.coalesce(F.col("ai_similarity"), F.lit(0.0)), F.lit(0.0))
    total = F.sum(s).over(Window.partitionBy(query))
    return df.withColumn("blend_ratio", F.try_divide(100.0 * s, F.when(total != 0, total)))


def global_blend_weights(ratios: DataFrame) -> DataFrame:
    """Each pair's share of all text similarity in the whole match table, as a fraction.

    The table-wide total is a scalar subquery, so no window moves every row
    into one partition.
    """
    s = F.greatest(F.coalesce(F.col("ai_similarity"), F.lit(0.0)), F.lit(0.0))
    total = ratios.agg(F.sum(s)).scalar()
    return ratios.select("query_product_id", "matched_product_id",
                         F.try_divide(s, F.when(total != 0, total)).alias("blend_ratio_global"))


def text_top_k(new_products: DataFrame, catalog: DataFrame, k: int = K,
               keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` catalog products per new product by token cosine of descriptions."""
    q = new_products.select(F.col("new_product_id").alias("query_id"),
                            token_set("description").alias("qtokens"))
    c = catalog.filter(F.col("description").isNotNull()).select(
        F.col("product_id").alias("cand_id"), token_set("description").alias("ctokens"))
    return token_top_k(q, c, k, keep=keep).select(F.col("query_id").alias("query_product_id"),
                                       F.col("cand_id").alias("matched_product_id"), "rank", "score")


def parse_hints(new_products: DataFrame) -> DataFrame:
    """One row per analog constraint hint: ``position, attr, op, value``.

    Parts are split on ``;`` and trimmed; empty parts and parts without ``=``
    or ``~`` are dropped; each splits at its first ``=`` or ``~``.
    """
    parts = F.transform(F.split(F.col("analog_constraint_hints"), ";"),
                        lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    kept = F.filter(parts, lambda p: (p != "") & p.rlike("[=~]"))
    pattern = r"(?s)^([^=~]*)([=~])(.*)$"
    return (new_products.filter(F.col("analog_constraint_hints").isNotNull())
            .select("new_product_id", F.posexplode(kept).alias("pos", "part"))
            .select("new_product_id",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    trim_fold(F.regexp_extract("part", pattern, 1)).alias("attr"),
                    F.regexp_extract("part", pattern, 2).alias("op"),
                    F.regexp_replace(F.regexp_extract("part", pattern, 3), r"^\s+|\s+$", "").alias("value")))


def query_hints(hints: DataFrame) -> DataFrame:
    """Per query: arrays of hard and soft ``struct(attr, value)`` on known attributes.

    Values are folded (trimmed, lower-cased) for comparison with folded
    catalog attributes.
    """
    known = hints.filter(F.col("attr").isin(HINT_ATTRIBUTES))
    h = F.struct("attr", trim_fold(F.col("value")).alias("value"))
    return known.groupBy("new_product_id").agg(
        F.filter(F.collect_list(F.when(F.col("op") == "=", h)), lambda x: x.isNotNull()).alias("hard"),
        F.filter(F.collect_list(F.when(F.col("op") == "~", h)), lambda x: x.isNotNull()).alias("soft_hints"))


def folded_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates with hint attributes folded for comparison."""
    return candidates.select("cand_id", "cvec", *[trim_fold(F.col(a)).alias(a) for a in HINT_ATTRIBUTES])


def constrained_analogs(queries: DataFrame, candidates: DataFrame, hints: DataFrame, k: int = K,
                        keep: Callable[[DataFrame], DataFrame] = keep_lazy) -> DataFrame:
    """Top ``k`` analogs per query that meet its hard hints, preferring its soft ones."""
    qh = query_hints(hints).withColumnRenamed("new_product_id", "query_id")
    empty = F.array().cast("array<struct<attr:string,value:string>>")
    q = (queries.join(qh, "query_id", "left")
         .select("query_id", "qvec", F.coalesce("hard", empty).alias("hard"),
                 F.coalesce("soft_hints", empty).alias("soft_hints")))
    top = constrained_top_k(q, folded_candidates(candidates), k, keep=keep)
    return top.select(F.col("query_id").alias("query_product_id"),
                      F.col("cand_id").alias("matched_product_id"), "rank",
                      F.col("soft_matches").cast("int").alias("soft_matches"),
                      F.col("score").alias("match_score"))


def hint_conformance(ratios: DataFrame, hints: DataFrame, catalog: DataFrame) -> DataFrame:
    """How well each query's unconstrained analogs meet its hard and soft hints.

    A soft hint on anything but a catalog attribute counts as one that no analog meets.
    """
    known = hints.filter(F.col("attr").isin(HINT_ATTRIBUTES))
    pairs = ratios.select("query_product_id", "matched_product_id")
    attrs = catalog.select(F.col("product_id").alias("matched_product_id"),
                           *[trim_fold(F.col(a)).alias(a) for a in HINT_ATTRIBUTES])
    long_attrs = attrs.select("matched_product_id", F.explode(F.create_map(
        *[x for a in HINT_ATTRIBUTES for x in (F.lit(a), F.col(a))])).alias("attr", "cand_value"))
    ph = (pairs.join(known.withColumnRenamed("new_product_id", "query_product_id"), "query_product_id")
          .join(long_attrs, ["matched_product_id", "attr"], "left")
          .withColumn("met", F.coalesce(F.col("cand_value") == trim_fold(F.col("value")), F.lit(False))))
    per_pair = ph.groupBy("query_product_id", "matched_product_id").agg(
        F.bool_and(F.when(F.col("op") == "=", F.col("met"))).alias("hard_ok"),
        F.count_if((F.col("op") == "~") & F.col("met")).alias("soft_met"))
    n_soft = hints.filter(F.col("op") == "~").groupBy("new_product_id").agg(
        F.count(F.lit(1)).alias("n_soft_hints")).withColumnRenamed("new_product_id", "query_product_id")
    j = (pairs.join(per_pair, ["query_product_id", "matched_product_id"], "left")
         .join(n_soft, "query_product_id", "left")
         .withColumn("n_soft_hints", F.coalesce("n_soft_hints", F.lit(0)))
         .withColumn("hard_ok", F.coalesce("hard_ok", F.lit(True))))
    out = j.groupBy("query_product_id").agg(
        F.count(F.lit(1)).alias("n_analogs"),
        F.count_if("hard_ok").alias("n_hard_ok"),
        F.max("n_soft_hints").alias("n_soft_hints"),
        F.avg(F.try_divide(F.coalesce("soft_met", F.lit(0)).cast("double"),
                           F.when(F.col("n_soft_hints") > 0, F.col("n_soft_hints")))).alias("mean_soft_met"))
    return out.select("query_product_id", F.col("n_analogs").cast("bigint"),
                      F.col("n_hard_ok").cast("bigint"), F.col("n_soft_hints").cast("bigint"),
                      "mean_soft_met", (F.col("n_hard_ok") == F.col("n_analogs")).alias("all_hard_ok"))


def category_checks(ratios: DataFrame, new_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether each query's analogs share its category and subcategory.

    ``passed_any`` is the lenient verdict (one matching analog suffices);
    ``passed_all`` requires every analog to match. Labels are compared trimmed
    and case-folded; a null never matches.
    """
    q = new_products.select(F.col("new_product_id").alias("query_product_id"),
                            trim_fold(F.col("category")).alias("q_cat"),
                            trim_fold(F.col("subcategory")).alias("q_sub"))
    a = catalog.select(F.col("product_id").alias("matched_product_id"),
                       trim_fold(F.col("category")).alias("a_cat"),
                       trim_fold(F.col("subcategory")).alias("a_sub"))
    j = (ratios.select("query_product_id", "matched_product_id")
         .join(q, "query_product_id", "left").join(a, "matched_product_id", "left"))
    same = F.coalesce((F.col("q_cat") == F.col("a_cat")) & (F.col("q_sub") == F.col("a_sub")),
                      F.lit(False))
    out = j.groupBy("query_product_id").agg(F.count(F.lit(1)).alias("n_analogs"),
                                            F.count_if(same).alias("n_same"))
    return out.select("query_product_id", F.col("n_analogs").cast("bigint"),
                      F.col("n_same").cast("bigint"), (F.col("n_same") >= 1).alias("passed_any"),
                      (F.col("n_same") == F.col("n_analogs")).alias("passed_all"))


def category_flags(ratios: DataFrame, new_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """The four category flags of each query over its same-category analog pairs.

    Pairs are analogs whose folded category and subcategory equal the query's.
    ``product_category_count_match`` and ``product_subcategory_count_match``
    compare the number of distinct values on the two sides of those pairs;
    ``category_match`` and ``subcategory_match`` say whether all values agree.
    A query without such pairs gets all four flags false.
    """
    q = new_products.select(F.col("new_product_id").alias("query_product_id"),
                            trim_fold(F.col("category")).alias("q_cat"), trim_fold(F.col("subcategory")).alias("q_sub"))
    a = catalog.select(F.col("product_id").alias("matched_product_id"),
                       trim_fold(F.col("category")).alias("a_cat"), trim_fold(F.col("subcategory")).alias("a_sub"))
    pairs = (ratios.select("query_product_id", "matched_product_id")
             .join(q, "query_product_id").join(a, "matched_product_id")
             .filter((F.col("q_cat") == F.col("a_cat")) & (F.col("q_sub") == F.col("a_sub"))))
    flags = pairs.groupBy("query_product_id").agg(
        (F.count_distinct("q_cat") == F.count_distinct("a_cat")).alias("product_category_count_match"),
        (F.count_distinct("q_sub") == F.count_distinct("a_sub")).alias("product_subcategory_count_match"),
        F.bool_and(F.col("q_cat") == F.col("a_cat")).alias("category_match"),
        F.bool_and(F.col("q_sub") == F.col("a_sub")).alias("subcategory_match"))
    queries = ratios.select("query_product_id").distinct()
    cols = ["product_category_count_match", "product_subcategory_count_match", "category_match",
            "subcategory_match"]
    return queries.join(flags, "query_product_id", "left").select(
        "query_product_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in cols])
