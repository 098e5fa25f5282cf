"""How many analogs to blend: one search for the most, and errors for every smaller number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.operators.signature import HORIZON


def analog_count_errors(ranked: DataFrame, curves: DataFrame, actuals: DataFrame, most: int = 10) -> DataFrame:
    """Errors of forecasts from the 1 to ``most`` best analogs, one row per number ``k``.

    ``ranked(query_product_id, matched_product_id, rank, ai_similarity)`` holds up to
    ``most`` analogs per item, ``curves`` the launch curves of those that contribute, and
    ``actuals(item_id, month_offset, units_actual_month)`` what the items sold. Volume and
    curve of ``k`` analogs are ratios of sums over the ranks up to ``k``, so one running
    sum gives the forecasts for every ``k``. Only items with a forecast for all ``k`` count.
    """
    months = F.transform(F.array_sort(F.collect_list(F.struct("normalized_month", "share"))), lambda m: m["share"])
    shapes = curves.groupBy(F.col("item_id").alias("matched_product_id")).agg(
        months.alias("shares"), F.first("total").alias("total"))
    similar = F.greatest(F.coalesce("ai_similarity", F.lit(0.0)), F.lit(0.0))
    pairs = (ranked.join(shapes, "matched_product_id", "left")
             .withColumn("w", F.when(F.col("total").isNotNull(), similar).otherwise(0.0)))
    upto = Window.partitionBy("query_product_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    sums = pairs.select(
        "query_product_id", "rank", F.sum("w").over(upto).alias("weight"),
        F.sum(F.col("w") * F.coalesce("total", F.lit(0))).over(upto).alias("volume"),
        F.array(*[F.sum(F.col("w") * F.coalesce(F.get("shares", F.lit(t)), F.lit(0.0))).over(upto)
                  for t in range(HORIZON)]).alias("curve"))
    # An item with fewer analogs keeps its last forecast for every larger number.
    item = Window.partitionBy("query_product_id")
    last = F.col("rank") == F.max("rank").over(item)
    per_k = (sums.withColumn("scored", F.min("weight").over(item) > 0)
             .withColumn("to", F.when(last, F.lit(most)).otherwise(F.col("rank")))
             .filter("scored").withColumn("k", F.explode(F.sequence("rank", "to"))))
    whole = F.aggregate("curve", F.lit(0.0), lambda a, x: a + x)
    forecasts = per_k.select("k", F.col("query_product_id").alias("item_id"),
                             (F.col("volume") / F.col("weight") / whole).alias("level"),
                             F.posexplode("curve").alias("month_offset", "part"))
    error = F.col("level") * F.col("part") - F.col("units_actual_month")
    found = (forecasts.join(actuals.select("item_id", "month_offset", "units_actual_month"), ["item_id", "month_offset"])
             .groupBy("k").agg(F.count_if(F.col("month_offset") == 0).alias("n_items"), F.sum(F.abs(error)).alias("off"),
                               F.sum(error).alias("over"), F.sum("units_actual_month").alias("sold")))
    sold = F.when(F.col("sold") != 0, F.col("sold"))
    every = ranked.sparkSession.range(1, most + 1).select(F.col("id").cast("int").alias("k"))
    out = every.join(found, "k", "left").select(
        "k", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.try_divide("off", sold).alias("wape"), F.try_divide("over", sold).alias("bias"))
    least = out.filter("wape is not null").agg(F.min(F.struct(F.round("wape", 9), "k"))["k"]).scalar()
    return out.withColumn("best", F.coalesce(F.col("k") == least, F.lit(False)))
