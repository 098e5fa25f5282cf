import datetime as dt

from pyspark.sql import functions as F

from analogcast.functions import calendar as C
from analogcast.operators import fiscal

D = dt.date


def test_week_rule_launch_month(spark):
    df = spark.createDataFrame([(21,), (41,), (45,), (53,), (54,), (1,)], "w int")
    got = [r[0] for r in df.select(C.week_rule_launch_month("w")).collect()]
    assert got == [5, 10, 11, 12, 1, 1]


def test_week_rule_offsets_keep_the_wrap_flaw(spark):
    df = spark.createDataFrame([(11, 11), (12, 11), (1, 11), (2, 11), (4, 10), (12, 1), (5, 1)],
                               "m int, l int")
    got = [r[0] for r in df.select(C.week_rule_month_offset("m", "l")).collect()]
    assert got == [0, 1, 2, 3, -6, 11, 4]


def test_iso_week_monday(spark):
    df = spark.createDataFrame([(2025, 1), (2025, 21), (2025, 53), (2020, 53), (2025, 0)], "y int, w int")
    got = [r[0] for r in df.select(C.iso_week_monday("y", "w")).collect()]
    assert got == [D(2024, 12, 30), D(2025, 5, 19), None, D(2020, 12, 28), None]


def test_sale_week_is_monday_on_or_before(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 29, 23, 59),), (dt.datetime(2025, 6, 30, 0, 1),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(C.week_monday("t")).collect()]
    assert got == [D(2025, 6, 23), D(2025, 6, 30)]


def test_anchored_periods(spark):
    weeks = spark.createDataFrame([(D(2024, 12, 30),), (D(2025, 2, 3),), (D(2025, 6, 30),), (D(2026, 2, 2),)],
                                  "week_start date")
    got = {r["week_start"]: (r["fiscal_year"], r["fiscal_period"], r["period_start"])
           for r in fiscal.anchored_periods(weeks).collect()}
    assert got[D(2024, 12, 30)][:2] == (2024, 12)
    assert got[D(2025, 2, 3)] == (2025, 1, D(2025, 2, 3))
    assert got[D(2025, 6, 30)][:2] == (2025, 6)
    assert got[D(2026, 2, 2)] == (2026, 1, D(2026, 2, 2))


def test_week_calendar_445_and_week_53(spark):
    years = spark.createDataFrame([(2024, D(2024, 1, 29), 53), (2025, D(2025, 2, 3), 52)],
                                  "fiscal_year int, year_start date, week_count int")
    cal = {r["week_start"]: r for r in fiscal.week_calendar(years).collect()}
    assert len(cal) == 105
    r = cal[D(2025, 5, 19)]
    assert (r["fiscal_year"], r["fiscal_period"], r["fiscal_week"]) == (2025, 4, 16)
    nxt = cal[D(2025, 6, 2)]
    assert nxt["fiscal_period"] == 5 and nxt["period_start"] == D(2025, 6, 2)
    last = cal[D(2025, 1, 27)]
    assert (last["fiscal_year"], last["fiscal_week"], last["fiscal_period"]) == (2024, 53, 12)
    sizes = {}
    for r in cal.values():
        if r["fiscal_year"] == 2025:
            sizes[r["fiscal_period"]] = sizes.get(r["fiscal_period"], 0) + 1
    assert [sizes[p] for p in range(1, 13)] == [4, 4, 5] * 4
    assert cal[D(2025, 2, 3)]["period_seq"] == cal[D(2025, 1, 27)]["period_seq"] + 1
