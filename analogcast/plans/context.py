"""The shared lazy plan behind every job: one data folder, its derived frames.

:class:`LaunchData` builds each intermediate DataFrame once per job as a lazy
plan. Nothing is collected; a job that needs several of these frames gets one
Catalyst plan in which identical sub-plans (the line cleaning, the item-week
roll-up) are planned once and their exchanges reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.functions.calendar import iso_week, iso_week_monday, iso_year, month_start
from analogcast.operators import analogs, catalog, fiscal, sales, signature
from analogcast.operators.vector_groups import VectorGroups
from analogcast.sources.readers import Tables
from analogcast.sources.tables import Workspace


class LaunchData:
    """Derived frames of one data folder, built lazily and at most once.

    Frames read by several branches of a job are checkpointed in the shared
    checkpoint folder. Column pruning gives each branch a different plan, so
    without the checkpoint every branch would re-scan and re-shuffle the
    sale lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 save: dict[str, str] | None = None):
        """``save`` maps a materialised frame (``weeks``, ``monthly``, ``ratios``,
        ``history_ratios``) to a workspace table name: the frame is then written
        once, as that named table, instead of to the checkpoint folder."""
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self.ws = workspace or Workspace.for_data(spark, data_dir)
        self.save = save or {}

    def _keep(self, key: str, df: DataFrame) -> DataFrame:
        name = self.save.get(key)
        return self.ws.write(df, name) if name else self.ws.cut_lineage(df)

    # Sales -----------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return sales.clean_lines(self.t.pos_transactions, self.t.product_catalog, self.t.stores)

    @cached_property
    def weeks(self) -> DataFrame:
        """Item-week roll-up, checkpointed: every series, launch and the data end read it."""
        return self._keep("weeks", sales.catalog_item_weeks(
            self.t.pos_transactions, self.t.product_catalog, self.t.stores))

    @cached_property
    def end(self) -> Column:
        return sales.data_end_of_weeks(self.weeks)

    @cached_property
    def launches(self) -> DataFrame:
        return sales.launch_weeks(self.weeks)

    @cached_property
    def monthly(self) -> DataFrame:
        """Monthly actuals, checkpointed: curves, totals and backtests all read them."""
        return self._keep("monthly", sales.monthly_actuals(
            self.weeks, self.launches, self.t.weekly_stock, self.t.product_catalog, self.end))

    @cached_property
    def calendar(self) -> DataFrame:
        return fiscal.week_calendar(self.t.fiscal_years)

    @cached_property
    def fiscal_monthly(self) -> DataFrame:
        return sales.fiscal_actuals(self.weeks, self.launches, self.t.weekly_stock,
                                    self.t.product_catalog, self.calendar, self.end)

    @cached_property
    def totals(self) -> DataFrame:
        """Six-month totals, checkpointed: scales, curves and the choice of queries all read them."""
        return self._keep("totals", sales.horizon_totals(self.monthly, self.launches, self.end))

    @cached_property
    def status(self) -> DataFrame:
        return signature.analog_status(self.totals)

    @cached_property
    def curves(self) -> DataFrame:
        return signature.item_curves(self.monthly, self.status)

    # Plans and vectors -----------------------------------------------------
    @cached_property
    def plans(self) -> DataFrame:
        return catalog.latest_launch_plans(self.t.launch_plans)

    @cached_property
    def vectors(self) -> DataFrame:
        return catalog.current_vectors(self.t.description_vectors)

    @cached_property
    def launch_table(self) -> DataFrame:
        """Launch weeks with ISO labels and the planned week of the current plan."""
        p = self.plans.select(F.col("product_id").alias("item_id"),
                              iso_week_monday("launch_iso_year", "launch_iso_week").alias("planned_week_start"))
        j = self.launches.join(p, "item_id", "left")
        return j.select(
            "item_id", "launch_week_start",
            iso_year("launch_week_start").alias("launch_iso_year"),
            iso_week("launch_week_start").alias("launch_iso_week"),
            month_start("launch_week_start").alias("launch_month_start"),
            "planned_week_start",
            (F.datediff("launch_week_start", "planned_week_start") / 7).cast("int").alias("weeks_late"))

    # Analogs ---------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return analogs.candidate_products(self.t.product_catalog, self.vectors)

    @cached_property
    def groups(self) -> VectorGroups:
        """The candidates' vectors in groups, for every search of the job."""
        return VectorGroups.of(self.candidates, self.ws.cut_lineage)

    @cached_property
    def new_queries(self) -> DataFrame:
        return analogs.new_product_queries(self.t.new_products, self.vectors)

    @cached_property
    def ratios(self) -> DataFrame:
        """Blend ratios, checkpointed so the analog search runs once per job."""
        return self._keep("ratios", analogs.blend_ratios(self.new_queries, self.candidates, groups=self.groups,
                                                         keep=self.ws.cut_lineage))

    @cached_property
    def signatures(self) -> DataFrame:
        return signature.signatures(self.ratios, self.curves)

    @cached_property
    def scale(self) -> DataFrame:
        return signature.fallback_scale(self.ratios, self.status)

    @cached_property
    def hints(self) -> DataFrame:
        return analogs.parse_hints(self.t.new_products)

    # Backtest --------------------------------------------------------------
    @cached_property
    def backtest_items(self) -> DataFrame:
        """Complete historical launches: the queries of the backtest."""
        return self.totals.filter("complete").select("item_id")

    @cached_property
    def history_queries(self) -> DataFrame:
        return analogs.history_queries(self.t.product_catalog, self.vectors, self.backtest_items)

    @cached_property
    def history_ratios(self) -> DataFrame:
        """Backtest blend ratios (no item is its own analog), checkpointed."""
        return self._keep("history_ratios",
                          analogs.blend_ratios(self.history_queries, self.candidates, exclude_self=True,
                                               groups=self.groups, keep=self.ws.cut_lineage))

    @cached_property
    def history_signatures(self) -> DataFrame:
        return signature.signatures(self.history_ratios, self.curves)

    @cached_property
    def history_scale(self) -> DataFrame:
        return signature.fallback_scale(self.history_ratios, self.status)
