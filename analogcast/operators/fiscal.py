"""4-4-5 retail calendar: the week dimension and the fixed-anchor rule.

The week dimension has one row per Monday of the fiscal years table, which
holds a handful of rows and does not grow with the sales data. Every fiscal
lookup in the package is therefore an equi-join on a Monday against a table
of a few hundred rows, never a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.calendar import (FISCAL_ANCHOR, FISCAL_ANCHOR_YEAR, anchored_weeks,
                                           month_start, period_first_week, period_of_week)


def week_calendar(fiscal_years: DataFrame) -> DataFrame:
    """One row per Monday of every fiscal year, with its week, period and month.

    ``period_seq`` numbers periods consecutively across fiscal years, so the
    period after period 12 of one year is period 1 of the next.
    """
    years = fiscal_years.dropDuplicates(["fiscal_year"])
    weeks = years.select("fiscal_year", "year_start",
                         F.explode(F.sequence(F.lit(0), F.col("week_count") - 1)).alias("w"))
    period = period_of_week("w")
    return weeks.select(
        F.date_add("year_start", F.col("w") * 7).alias("week_start"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        (F.col("w") + 1).cast("int").alias("fiscal_week"),
        period.alias("fiscal_period"),
        F.date_add("year_start", period_first_week(period) * 7).alias("period_start"),
        month_start(F.date_add("year_start", F.col("w") * 7)).alias("month_start"),
        (F.col("fiscal_year") * 12 + period - 1).cast("int").alias("period_seq"))


def anchored_periods(weeks: DataFrame, anchor: dt.date = FISCAL_ANCHOR,
                     anchor_year: int = FISCAL_ANCHOR_YEAR) -> DataFrame:
    """Fixed 52-week 4-4-5 rule for a column ``week_start`` of Mondays.

    Weeks are counted from ``anchor`` (negative before it) and folded into
    52-week years; the rule ignores the fiscal years table and drifts from it
    by design.
    """
    n = anchored_weeks("week_start", anchor)
    years_from = F.floor(n / 52)
    w = n - 52 * years_from
    period = period_of_week(w)
    first = n - w + period_first_week(period)
    return weeks.select(
        "week_start",
        n.alias("weeks_since_anchor"),
        (F.lit(anchor_year) + years_from).cast("int").alias("fiscal_year"),
        period.alias("fiscal_period"),
        F.date_add(F.lit(anchor), (first * 7).cast("int")).alias("period_start"))
