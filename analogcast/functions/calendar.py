"""Calendar column expressions: sale weeks, ISO weeks, months and 4-4-5 periods.

All functions return :class:`~pyspark.sql.Column` expressions, so they run
inside whole-stage code generation on whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Fixed-rule fiscal calendar: Monday 2025-02-03 starts fiscal 2025 and every
# year has 52 weeks.
FISCAL_ANCHOR = dt.date(2025, 2, 3)
FISCAL_ANCHOR_YEAR = 2025

# First week index w (0-based within a 52-week year) of each 4-4-5 period 1 to 12.
PERIOD_FIRST_WEEK = [0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47]

# The legacy week-number rule counts weeks from this day, whatever the year.
WEEK_RULE_ORIGIN = dt.date(2024, 1, 1)


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_monday(d: ColumnOrName) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(d)), "week")


def month_start(d: ColumnOrName) -> Column:
    """First day of the month containing a date."""
    return F.trunc(F.to_date(_c(d)), "month")


def month_index(d: ColumnOrName) -> Column:
    """``year * 12 + month`` of a date: consecutive across year ends."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d)


def months_after(start: ColumnOrName, d: ColumnOrName) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``d``."""
    return month_index(d) - month_index(start)


def iso_year(d: ColumnOrName) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _c(d)).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO 8601 week number of a date, 1 to 53."""
    return F.weekofyear(_c(d)).cast("int")


def iso_week_monday(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Monday of ISO week ``(year, week)``; null when that week does not exist."""
    year, week = _c(year), _c(week)
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(F.trunc(jan4, "week"), (week - 1) * 7)
    valid = (week >= 1) & (week <= 53) & (iso_year(monday) == year)
    return F.when(valid, monday)


def next_monday_on_or_after(d: ColumnOrName) -> Column:
    """The first Monday on or after a date."""
    return F.next_day(F.date_sub(_c(d), 1), "Mon")


def week_rule_launch_month(week: ColumnOrName) -> Column:
    """Launch month by the legacy week-number rule.

    The month of ``2024-01-01 + 7 * (week - 1)`` days: weeks count from 1 January
    2024 whatever the plan's year, and nothing is range checked, so week 53
    gives December and week 54 January.
    """
    origin = F.lit(WEEK_RULE_ORIGIN)
    return F.month(F.date_add(origin, (_c(week) - 1) * 7)).cast("int")


def week_rule_month_offset(month: ColumnOrName, launch_month: ColumnOrName) -> Column:
    """Month offset by the legacy six-month wrap rule, kept exactly.

    ``month + 12 - launch`` when ``launch - month > 6``, else ``month - launch``.
    It is only right for offsets 0 to 5; a launch in October observed in April
    gives -6.
    """
    m, lm = _c(month), _c(launch_month)
    return F.when(lm - m > 6, m + 12 - lm).otherwise(m - lm).cast("int")


def period_of_week(w: ColumnOrName) -> Column:
    """4-4-5 period (1 to 12) of a 0-based week index within the fiscal year.

    Each quarter is 4, 4 and 5 weeks; a 53rd week (index 52) joins period 12.
    """
    w = _c(w)
    quarter = F.floor(w / 13)
    in_quarter = F.least(F.floor(F.pmod(w, F.lit(13)) / 4), F.lit(2))
    return F.when(w >= 52, F.lit(12)).otherwise(3 * quarter + in_quarter + 1).cast("int")


def period_first_week(period: ColumnOrName) -> Column:
    """0-based week index at which a 4-4-5 period starts."""
    starts = F.array(*[F.lit(s) for s in PERIOD_FIRST_WEEK])
    return F.element_at(starts, _c(period).cast("int"))


def anchored_weeks(d: ColumnOrName, anchor: dt.date = FISCAL_ANCHOR) -> Column:
    """Whole weeks from ``anchor`` to a date, floored, negative before it."""
    return F.floor(F.datediff(_c(d), F.lit(anchor)) / 7).cast("int")
