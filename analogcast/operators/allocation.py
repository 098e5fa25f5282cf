"""First allocation of new products to the stores where their analogs sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate(forecast: DataFrame, ratios: DataFrame, sold: DataFrame, stores: DataFrame) -> DataFrame:
    """Split each product's volume over the stores that are open when it launches.

    ``forecast(item_id, launch_week_start, scale_units_6m)`` has one row per product,
    ``ratios`` its contributing analogs and ``sold(item_id, store_id, units)`` what those
    sold in their own first months. Each analog's mix of stores counts by its blend
    ratio; a store without sales of any analog gets nothing. Shares add up to 1.
    """
    share = F.try_divide("units", F.sum("units").over(Window.partitionBy("item_id")))
    mixes = sold.filter("units > 0").select(F.col("item_id").alias("matched_product_id"), "store_id", share.alias("part"))
    mix = (ratios.select(F.col("query_product_id").alias("item_id"), "matched_product_id", "blend_ratio")
           .join(mixes, "matched_product_id")
           .groupBy("item_id", "store_id").agg(F.sum(F.coalesce("blend_ratio", F.lit(0.0)) * F.col("part")).alias("mix"))
           .filter("mix > 0"))
    launch = F.col("launch_week_start")
    is_open = (F.col("opened_on") <= launch) & (F.col("closed_on").isNull() | (F.col("closed_on") > launch))
    placed = (mix.join(forecast, "item_id").join(stores.select("store_id", "opened_on", "closed_on"), "store_id")
              .filter(is_open)
              .withColumn("store_share", F.col("mix") / F.sum("mix").over(Window.partitionBy("item_id"))))
    return placed.select("item_id", "store_id", "store_share",
                         (F.col("scale_units_6m") * F.col("store_share")).alias("units_6m"))
