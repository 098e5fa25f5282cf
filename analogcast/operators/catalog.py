"""Product dimension maintenance: plans, vectors, the change feed and snapshots.

"Latest row per key" selections use ``max_by`` over a struct ordering key, a
hash aggregation with map-side combining, instead of a sort-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.sources.schemas import CATALOG_ATTRIBUTES, PRODUCT_CATALOG

VECTOR_DIM = 32


def _latest(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Row with the greatest ``order`` tuple per ``key``, all columns kept."""
    others = [c for c in df.columns if c != key]
    best = (df.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row")))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_launch_plans(plans: DataFrame) -> DataFrame:
    """Each product's current plan: highest ``plan_version``, then latest ``planned_at``."""
    return _latest(plans, "product_id", ["plan_version", "planned_at"]).select(*plans.columns)


def current_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Each product's latest usable vector (not null, exactly ``dim`` values).

    Ties on ``embedded_at`` go to the greater ``model_version``.
    """
    usable = vectors.filter(F.col("vector").isNotNull() & (F.size("vector") == dim))
    return _latest(usable, "product_id", ["embedded_at", "model_version"]).select(*vectors.columns)


def latest_feed_events(feed: DataFrame) -> DataFrame:
    """One event per product: the greatest ``changed_at``, ties to the greater ``change_id``.

    Repeated deliveries are first reduced to one per ``change_id``
    (:func:`first_delivery`); arrival order plays no other part.
    """
    return _latest(first_delivery(feed), "product_id", ["changed_at", "change_id"]).select(*feed.columns)


def first_delivery(feed: DataFrame) -> DataFrame:
    """One event per ``change_id``: its first delivery.

    Repeated deliveries are copies; should two deliveries arrive at the same
    moment with different content, the one with fewer nulls wins, then the
    smaller values, so the choice never depends on partitioning.
    """
    attrs = [n for n, _ in CATALOG_ATTRIBUTES]
    nulls = sum((F.col(a).isNull().cast("int") for a in attrs), F.lit(0))
    others = [c for c in feed.columns if c != "change_id"]
    order = F.struct(F.col("received_at"), nulls, *[F.col(c) for c in others])
    best = feed.groupBy("change_id").agg(F.min_by(F.struct(*others), order).alias("_row"))
    return best.select("change_id", *[F.col(f"_row.{c}").alias(c) for c in others]).select(*feed.columns)


def apply_feed(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog after the feed: latest inserts and updates upserted, deletes removed.

    Applying the same feed to the result again gives the same catalog.
    """
    ev = latest_feed_events(feed)
    attrs = [n for n, _ in CATALOG_ATTRIBUTES]
    e = ev.select("product_id", F.col("change_type").alias("_type"),
                  F.col("changed_at").alias("_changed_at"),
                  *[F.col(a).alias(f"_e_{a}") for a in attrs])
    j = catalog.join(e, "product_id", "full_outer")
    has_event = F.col("_type").isNotNull()
    out = j.filter(~has_event | (F.col("_type") != "delete")).select(
        "product_id",
        *[F.when(has_event, F.col(f"_e_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.when(has_event, F.col("_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return out.select(*[f.name for f in PRODUCT_CATALOG.fields])


def version_history(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every product, with the time from which and until which it holds.

    A product's catalog row and its inserts and updates are its versions; the next
    event, a delete too, ends one. The catalog row is left out where an event came
    before it or with it. Of events at the same time the greatest ``change_id`` counts.
    """
    attrs = [n for n, _ in CATALOG_ATTRIBUTES]
    events = first_delivery(feed).groupBy("product_id", F.col("changed_at").alias("valid_from")).agg(
        F.max_by(F.struct("change_type", *attrs), "change_id").alias("row"))
    events = events.select("product_id", "valid_from", "row.*")
    product = Window.partitionBy("product_id")
    rows = catalog.select("product_id", F.col("updated_at").alias("valid_from"),
                          F.lit(None).cast("string").alias("change_type"), *attrs).unionByName(events)
    first = F.min(F.when(F.col("change_type").isNotNull(), F.col("valid_from"))).over(product)
    kept = rows.withColumn("first", first).filter("change_type is not null or first is null or first > valid_from")
    return (kept.withColumn("valid_to", F.lead("valid_from").over(product.orderBy("valid_from")))
            .filter("change_type is null or change_type <> 'delete'")
            .select("product_id", "valid_from", "valid_to", *attrs))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "product_id",
                     ignore: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Products inserted, deleted or updated between two snapshots.

    ``changed_columns`` lists the differing columns of an update in
    alphabetical order; nulls compare equal and strings compare exactly.
    """
    cols = sorted(c for c in old.columns if c != key and c not in ignore)
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c))
                               for c in cols]), lambda x: x.isNotNull())
    change = (F.when(F.col("_in_old").isNull(), F.lit("inserted"))
              .when(F.col("_in_new").isNull(), F.lit("deleted"))
              .when(F.size(diffs) > 0, F.lit("updated")))
    empty = F.array().cast("array<string>")
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(key, "change",
                    F.when(F.col("change") == "updated", diffs).otherwise(empty).alias("changed_columns")))


def stale_vectors(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Products with a description whose vector is missing or older than their last change."""
    c = catalog.filter(F.col("description").isNotNull()).select("product_id", "updated_at")
    v = current.select("product_id", "embedded_at")
    j = c.join(v, "product_id", "left")
    reason = (F.when(F.col("embedded_at").isNull(), F.lit("missing"))
              .when(F.col("embedded_at") < F.col("updated_at"), F.lit("outdated")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("product_id", "reason", "updated_at", "embedded_at"))
