"""Jobs over point-of-sale history: cleaning, launches and launch-relative actuals.

Every job takes ``(spark, data_dir)`` and an optional :class:`Workspace` for
the tables it writes, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.functions.calendar import month_start
from analogcast.operators import fiscal, sales, signature
from analogcast.plans.context import LaunchData
from analogcast.sources.tables import Workspace


def ingest_pos_transactions(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Deduplicate and validate sale lines; write clean lines by sale month and a quarantine.

    The clean table takes one pass (scan, one shuffle on the line id, write);
    the quarantine is derived from the rare failing deliveries alone. Both
    writes replace whole tables, so a re-run or a resumed run leaves exactly
    one row per line.
    """
    d = LaunchData(spark, data_dir, workspace)
    t = d.t
    d.ws.write(sales.quarantined_lines(t.pos_transactions, t.product_catalog, t.stores),
               "quarantined_pos_lines")
    clean = (sales.clean_lines(t.pos_transactions, t.product_catalog, t.stores)
             .withColumn("sale_month", month_start("sale_date")))
    # Gather each month before writing, so that a task does not open a file for every month.
    # The rebalance splits a month that outgrows one task.
    out = d.ws.write(clean.hint("rebalance", "sale_month"), "clean_pos_lines", partition_by=["sale_month"])
    return out.drop("sale_month")


def quarantined_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sale lines, one per line id, with the first rule each breaks."""
    t = LaunchData(spark, data_dir).t
    return sales.quarantined_lines(t.pos_transactions, t.product_catalog, t.stores)


def item_launch_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch week per item from its first positive sale, against the planned week."""
    return LaunchData(spark, data_dir).launch_table


def weekly_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, lines, promotion and stock-out flags over each item's first 26 weeks."""
    d = LaunchData(spark, data_dir)
    return sales.weekly_series(d.weeks, d.launches, d.t.weekly_stock, d.end)


def build_monthly_actuals(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Monthly actuals of each launched item's first six months; writes the table."""
    d = LaunchData(spark, data_dir, workspace, save={"monthly": "monthly_actuals"})
    return d.monthly


def build_fiscal_actuals(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Fiscal 4-4-5 actuals of each launched item's first six periods; writes the table."""
    d = LaunchData(spark, data_dir, workspace)
    return d.ws.write(d.fiscal_monthly, "fiscal_actuals")


def actuals_from_launch(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Monthly actuals in the layout the week-rule alignment reads; writes the table.

    ``launch_month`` is the month number of the observation, not of the launch.
    """
    d = LaunchData(spark, data_dir, workspace)
    out = d.monthly.select("item_id", "month_start", F.month("month_start").cast("int").alias("launch_month"),
                           "title", "units_actual_month", "promo_weeks")
    return d.ws.write(out, "monthly_actuals_from_launch")


def horizon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month unit total per launched item and whether its horizon is complete."""
    return LaunchData(spark, data_dir).totals


def item_door_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct selling stores and online share of lines per item over its first six months."""
    d = LaunchData(spark, data_dir)
    return sales.door_counts(d.ws.cut_lineage(
        sales.store_weeks(d.t.pos_transactions, d.t.product_catalog, d.t.stores)))


def approx_door_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct selling stores per item over its first six months."""
    d = LaunchData(spark, data_dir)
    return sales.sketched_door_counts(d.ws.cut_lineage(
        sales.store_sketches(d.t.pos_transactions, d.t.product_catalog, d.t.stores)))


def fiscal_period_by_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-anchor 4-4-5 period of every distinct sale week."""
    d = LaunchData(spark, data_dir)
    return fiscal.anchored_periods(d.weeks.select("week_start").distinct())


def fiscal_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week dimension: every Monday of the fiscal years with week, period and month."""
    d = LaunchData(spark, data_dir)
    return d.calendar.drop("period_seq")


def align_by_launch_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals aligned by the planned ISO week with the legacy week-number rule."""
    d = LaunchData(spark, data_dir)
    return signature.week_rule_alignment(d.monthly, d.plans)


def check_contiguous_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, whether its week-rule offsets run from 0 without gaps."""
    d = LaunchData(spark, data_dir)
    return signature.contiguity(signature.week_rule_alignment(d.monthly, d.plans))


def align_by_first_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per item offset from its first observed month, across year ends."""
    return sales.first_observed_alignment(LaunchData(spark, data_dir).clean)
