"""Point-of-sale cleaning and the launch-relative sales series built from it.

Plan shape, chosen for very large line tables:

* Repeated deliveries are removed in one shuffle keyed on the line. Line ids
  are near unique, so it is evenly spread however skewed items or stores are,
  and it carries only the columns that the job reads.
* Everything downstream starts from :func:`item_weeks`, a partial-then-final
  aggregation to one row per item and sale week. Map-side combining folds a
  hot item or the online store into a few rows per task before the shuffle,
  so no task receives a third of the lines.
* Launch weeks, the data end and all series are computed on those small
  item-week rows; the data end is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from analogcast.functions.calendar import month_start, months_after, week_monday

HORIZON_MONTHS = 6
HORIZON_WEEKS = 26

REASONS = ("null_units", "unknown_item", "unknown_store")


def first_deliveries(pos: DataFrame) -> DataFrame:
    """One row per ``txn_line_id``: the copy with the earliest ``received_at``.

    Copies that arrive at the same moment are equal in every column, so either
    may stay. Each delivery is shuffled and sorted once; copies are too rare for
    a first pass before the shuffle to pay. Columns that the caller never reads
    are left out of the scan.
    """
    arrivals = Window.partitionBy("txn_line_id").orderBy("received_at")
    return (pos.withColumn("_copy", F.lag(F.lit(True)).over(arrivals))
            .filter(F.col("_copy").isNull()).drop("_copy"))


def with_rejection_reason(lines: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule a line breaks, null when valid.

    Rules in order: ``null_units``, ``unknown_item`` (the item id is not exactly
    a catalog product id), ``unknown_store``. The dimension keys are made
    distinct so that a repeated key can never duplicate lines.
    """
    items = (catalog.select(F.col("product_id").alias("item_id")).distinct()
             .withColumn("_known_item", F.lit(True)))
    known = stores.select("store_id").distinct().withColumn("_known_store", F.lit(True))
    j = lines.join(items, "item_id", "left").join(known, "store_id", "left")
    reason = (F.when(F.col("units").isNull(), F.lit("null_units"))
              .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
              .when(F.col("_known_store").isNull(), F.lit("unknown_store")))
    return j.withColumn("reason", reason).select(*lines.columns, "reason")


def split_lines(pos: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Deduplicated lines with ``reason`` and ``sale_date``; see :func:`clean_lines`."""
    flagged = with_rejection_reason(first_deliveries(pos), catalog, stores)
    return flagged.withColumn("sale_date", F.to_date("sold_at"))


def clean_lines(pos: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid lines, one per ``txn_line_id``, with ``sale_date`` added."""
    return (split_lines(pos, catalog, stores)
            .filter(F.col("reason").isNull()).drop("reason"))


def quarantined_lines(pos: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Rejected lines (first delivery per line id) with the first rule each breaks.

    A line's first delivery can only fail if some delivery of it fails, so
    the raw deliveries are filtered first and only the few suspect line ids
    are deduplicated: one filtered scan instead of a second full shuffle.
    """
    suspects = (with_rejection_reason(pos, catalog, stores)
                .filter(F.col("reason").isNotNull()).select("txn_line_id").distinct())
    firsts = first_deliveries(pos.join(suspects, "txn_line_id", "left_semi"))
    return (with_rejection_reason(firsts, catalog, stores).filter(F.col("reason").isNotNull())
            .select("txn_line_id", "item_id", "store_id", "sold_at", "received_at", "reason"))


def item_weeks(clean: DataFrame) -> DataFrame:
    """One row per item and sale week (its Monday) of clean lines.

    ``units`` nets returns, ``lines`` counts lines, ``promo`` is true when a
    line carries a promotion, ``positive`` when a line sold units, and
    ``last_sale`` is the latest sale date in the week.
    """
    return (clean.groupBy("item_id", week_monday("sold_at").alias("week_start"))
            .agg(F.sum("units").alias("units"),
                 F.count(F.lit(1)).alias("lines"),
                 F.bool_or(F.col("promo_code").isNotNull()).alias("promo"),
                 F.bool_or(F.col("units") > 0).alias("positive"),
                 F.max("sale_date").alias("last_sale")))


def _in_known_stores(pos: DataFrame, stores: DataFrame) -> DataFrame:
    """First deliveries with units from known stores, with ``sale_date``; items unchecked."""
    return (first_deliveries(pos).filter(F.col("units").isNotNull())
            .join(stores.select("store_id"), "store_id", "left_semi")
            .withColumn("sale_date", F.to_date("sold_at")))


def _of_catalog(rolled_up: DataFrame, catalog: DataFrame) -> DataFrame:
    return rolled_up.join(catalog.select(F.col("product_id").alias("item_id")), "item_id", "left_semi")


def catalog_item_weeks(pos: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """:func:`item_weeks` of the clean lines, straight from all deliveries.

    Items are checked against the catalog after the roll-up: a catalog too large
    to broadcast then meets a few rows per item, not every line of a hot one.
    """
    return _of_catalog(item_weeks(_in_known_stores(pos, stores)), catalog)


def data_end(clean: DataFrame) -> Column:
    """Latest sale date among clean lines, as a scalar subquery column."""
    return clean.agg(F.max("sale_date")).scalar()


def data_end_of_weeks(weeks: DataFrame) -> Column:
    """Latest sale date, from :func:`item_weeks` rows, as a scalar subquery column."""
    return weeks.agg(F.max("last_sale")).scalar()


def launch_weeks(weeks: DataFrame) -> DataFrame:
    """``item_id, launch_week_start``: the earliest sale week with a positive line."""
    return (weeks.filter("positive").groupBy("item_id")
            .agg(F.min("week_start").alias("launch_week_start")))


def latest_stock(stock: DataFrame) -> DataFrame:
    """Latest count (greatest ``snapshot_at``) per item and Monday, with ``oos``."""
    latest = (stock.filter(F.dayofweek("week_start") == 2)
              .groupBy("item_id", "week_start")
              .agg(F.max_by("on_hand_units", "snapshot_at").alias("on_hand_units")))
    return latest.withColumn("oos", F.coalesce(F.col("on_hand_units") == 0, F.lit(False)))


def weekly_series(weeks: DataFrame, launches: DataFrame, stock: DataFrame, end: Column,
                  horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Weeks 0 to ``horizon_weeks - 1`` after launch up to the data end, gaps as zeros."""
    grid = (launches
            .select("item_id", "launch_week_start",
                    F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1))).alias("week_offset"))
            .withColumn("week_start", F.date_add("launch_week_start", F.col("week_offset") * 7))
            .filter(F.col("week_start") <= end))
    s = latest_stock(stock).select("item_id", "week_start", "oos")
    w = weeks.select("item_id", "week_start", "units", "lines", "promo")
    out = grid.join(w, ["item_id", "week_start"], "left").join(s, ["item_id", "week_start"], "left")
    return out.select(
        "item_id", "week_start", F.col("week_offset").cast("int").alias("week_offset"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("promo", F.lit(False)).alias("promo_week"),
        F.coalesce("oos", F.lit(False)).alias("oos_week"))


def _launch_months(launches: DataFrame, end: Column, horizon: int) -> DataFrame:
    """Grid of months 0 to ``horizon - 1`` per launched item, first day <= data end."""
    return (launches
            .select("item_id", "launch_week_start",
                    F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("month_offset"))
            .withColumn("month_start",
                        F.add_months(month_start("launch_week_start"), F.col("month_offset")))
            .filter(F.col("month_start") <= end))


def monthly_actuals(weeks: DataFrame, launches: DataFrame, stock: DataFrame, catalog: DataFrame,
                    end: Column, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Units, promotion weeks and stock-out weeks per item for months 0 to 5.

    A sale week counts towards the month of its Monday and only from the
    launch week on; months with no sales appear with zeros.
    """
    def in_horizon(df: DataFrame, date_col: str) -> DataFrame:
        return (df.join(launches, "item_id")
                .filter(F.col(date_col) >= F.col("launch_week_start"))
                .withColumn("month_offset", months_after("launch_week_start", date_col))
                .filter(F.col("month_offset") < horizon))

    sales = (in_horizon(weeks, "week_start")
             .groupBy("item_id", "month_offset")
             .agg(F.sum("units").alias("units_actual_month"),
                  F.count_if("promo").alias("promo_weeks")))
    oos = (in_horizon(latest_stock(stock).filter("oos"), "week_start")
           .filter(F.col("week_start") <= end)
           .groupBy("item_id", "month_offset").agg(F.count(F.lit(1)).alias("oos_weeks")))
    titles = catalog.select(F.col("product_id").alias("item_id"), "title")
    out = (_launch_months(launches, end, horizon)
           .join(sales, ["item_id", "month_offset"], "left")
           .join(oos, ["item_id", "month_offset"], "left")
           .join(titles, "item_id", "left"))
    return out.select(
        "item_id", "title", "month_start", F.col("month_offset").cast("int").alias("month_offset"),
        F.coalesce("units_actual_month", F.lit(0)).cast("bigint").alias("units_actual_month"),
        F.coalesce("promo_weeks", F.lit(0)).cast("bigint").alias("promo_weeks"),
        F.coalesce("oos_weeks", F.lit(0)).cast("bigint").alias("oos_weeks"))


def horizon_totals(monthly: DataFrame, launches: DataFrame, end: Column,
                   horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Six-month total per launched item and whether the horizon is fully observed."""
    tot = monthly.groupBy("item_id").agg(F.count(F.lit(1)).alias("months_observed"),
                                         F.sum("units_actual_month").alias("units_actual_6m"))
    last_day = F.last_day(F.add_months(month_start("launch_week_start"), horizon - 1))
    return (launches.join(tot, "item_id", "left")
            .select("item_id",
                    F.coalesce("months_observed", F.lit(0)).cast("bigint").alias("months_observed"),
                    F.coalesce("units_actual_6m", F.lit(0)).cast("bigint").alias("units_actual_6m"),
                    (last_day <= end).alias("complete")))


def fiscal_actuals(weeks: DataFrame, launches: DataFrame, stock: DataFrame, catalog: DataFrame,
                   calendar: DataFrame, end: Column, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Units, promotion and stock-out weeks per item for its first six fiscal periods.

    ``calendar`` is the week dimension of :func:`analogcast.operators.fiscal.week_calendar`;
    periods are numbered consecutively across fiscal years by ``period_seq``.
    """
    cal = calendar.select("week_start", "period_seq")
    periods = (calendar.groupBy("period_seq")
               .agg(F.first("fiscal_year").alias("fiscal_year"),
                    F.first("fiscal_period").alias("fiscal_period"),
                    F.min("week_start").alias("first_monday")))
    base = (launches.join(cal.withColumnRenamed("week_start", "launch_week_start"),
                          "launch_week_start")
            .withColumnRenamed("period_seq", "launch_seq"))

    def in_horizon(df: DataFrame) -> DataFrame:
        return (df.join(base, "item_id").join(cal, "week_start")
                .filter(F.col("week_start") >= F.col("launch_week_start"))
                .withColumn("period_offset", F.col("period_seq") - F.col("launch_seq"))
                .filter(F.col("period_offset") < horizon))

    sales = (in_horizon(weeks).groupBy("item_id", "period_offset")
             .agg(F.sum("units").alias("units_actual_period"),
                  F.count_if("promo").alias("promo_weeks")))
    oos = (in_horizon(latest_stock(stock).filter("oos")).filter(F.col("week_start") <= end)
           .groupBy("item_id", "period_offset").agg(F.count(F.lit(1)).alias("oos_weeks")))
    grid = (base.select("item_id", "launch_week_start", "launch_seq",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("period_offset"))
            .withColumn("period_seq", F.col("launch_seq") + F.col("period_offset"))
            .join(periods, "period_seq")
            .withColumn("period_start", F.when(F.col("period_offset") == 0, F.col("launch_week_start"))
                        .otherwise(F.col("first_monday")))
            .filter(F.col("period_start") <= end))
    titles = catalog.select(F.col("product_id").alias("item_id"), "title")
    out = (grid.join(sales, ["item_id", "period_offset"], "left")
           .join(oos, ["item_id", "period_offset"], "left")
           .join(titles, "item_id", "left"))
    return out.select(
        "item_id", "title", F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.col("fiscal_period").cast("int").alias("fiscal_period"),
        F.col("period_offset").cast("int").alias("period_offset"), "period_start",
        F.coalesce("units_actual_period", F.lit(0)).cast("bigint").alias("units_actual_period"),
        F.coalesce("promo_weeks", F.lit(0)).cast("bigint").alias("promo_weeks"),
        F.coalesce("oos_weeks", F.lit(0)).cast("bigint").alias("oos_weeks"))


def _launch_scope(weekly: DataFrame, horizon: int) -> DataFrame:
    """Rows of weeks with positive sales that lie in their item's first ``horizon`` months."""
    launches = weekly.groupBy("item_id").agg(F.min("week_start").alias("launch_week_start"))
    return (weekly.join(launches, "item_id")
            .filter(months_after("launch_week_start", "week_start") < horizon))


def store_weeks(pos: DataFrame, catalog: DataFrame, stores: DataFrame, *measures: Column) -> DataFrame:
    """Clean lines that sold units, counted per item, store and sale week, with other ``measures`` of them."""
    sold = _in_known_stores(pos, stores).filter(F.col("units") > 0)
    return _of_catalog(sold.groupBy("item_id", "store_id", week_monday("sold_at").alias("week_start"))
                       .agg(F.count(F.lit(1)).alias("lines"), *measures), catalog)


def launch_prices(sold: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """``item_id, revenue, priced_units`` over months 0 to 5, from :func:`store_weeks` with these measures."""
    return _launch_scope(sold, horizon).groupBy("item_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("priced_units").alias("priced_units"))


def launch_store_units(pos: DataFrame, catalog: DataFrame, stores: DataFrame, launches: DataFrame,
                       horizon: int = HORIZON_MONTHS) -> DataFrame:
    """``item_id, store_id, units``: clean lines of the first ``horizon`` months, netted per store.

    Lines are rolled up before they meet the launches. More returns than sales count as 0.
    """
    weekly = _of_catalog(_in_known_stores(pos, stores)
                         .groupBy("item_id", "store_id", week_monday("sold_at").alias("week_start"))
                         .agg(F.sum("units").alias("units")), catalog)
    return (weekly.join(launches.select("item_id", "launch_week_start"), "item_id")
            .filter((F.col("week_start") >= F.col("launch_week_start"))
                    & (months_after("launch_week_start", "week_start") < horizon))
            .groupBy("item_id", "store_id").agg(F.greatest(F.sum("units"), F.lit(0)).alias("units")))


def door_counts(sold: DataFrame, horizon: int = HORIZON_MONTHS, online_store_id: int = 1) -> DataFrame:
    """Distinct selling stores per item over months 0 to 5, and its online share of lines.

    ``sold`` holds the rows of :func:`store_weeks`. An item's first week there is
    its launch week, so the sale lines need no second reading.
    """
    online = F.when(F.col("store_id") == online_store_id, F.col("lines")).otherwise(0)
    return _launch_scope(sold, horizon).groupBy("item_id").agg(
        F.countDistinct("store_id").alias("door_count"),
        F.sum(online).alias("online_lines"), F.sum("lines").alias("all_lines"))


def store_sketches(pos: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the selling stores per item and sale week, straight from the lines."""
    sold = _in_known_stores(pos, stores).filter(F.col("units") > 0)
    return _of_catalog(sold.groupBy("item_id", week_monday("sold_at").alias("week_start"))
                       .agg(F.hll_sketch_agg("store_id", 14).alias("stores")), catalog)


def sketched_door_counts(sketches: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Estimated distinct selling stores per item over months 0 to 5, from merged weekly sketches.

    The relative standard error is about 0.8%.
    """
    return (_launch_scope(sketches, horizon).groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("door_count")))


def first_observed_alignment(clean: DataFrame) -> DataFrame:
    """Monthly units and lines per item, offset from its first observed calendar month.

    Months follow the sale date, not the sale week; months without lines are absent.
    """
    monthly = (clean.groupBy("item_id", month_start("sale_date").alias("month_start"))
               .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")))
    first = F.min("month_start").over(Window.partitionBy("item_id"))
    return monthly.select("item_id", "month_start",
                          months_after(first, "month_start").cast("int").alias("month_offset"),
                          F.col("units").cast("bigint").alias("units"),
                          F.col("lines").cast("bigint").alias("lines"))
