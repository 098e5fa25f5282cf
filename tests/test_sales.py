"""Line cleaning, launches and launch-relative series on small made-up sales."""

import datetime as dt

from pyspark.sql import functions as F

from analogcast.operators import sales
from analogcast.sources.schemas import POS_TRANSACTIONS, PRODUCT_CATALOG, STORES, WEEKLY_STOCK

D = dt.date
T = dt.datetime


def _catalog(spark, ids):
    return spark.createDataFrame([(i,) + (None,) * 13 + (T(2024, 1, 1),) for i in ids], PRODUCT_CATALOG)


def _stores(spark, ids):
    return spark.createDataFrame([(i, f"S{i}", "North", "Mall", D(2020, 1, 1), None, 1000) for i in ids],
                                 STORES)


def _lines(spark):
    rows = [
        # line id, store, item, sold_at, units, price, promo, received_at
        (1, 1, "A", T(2025, 5, 21, 10), 2, 9.0, None, T(2025, 5, 21, 11)),
        (1, 1, "A", T(2025, 5, 21, 10), 2, 9.0, None, T(2025, 5, 25, 11)),  # later copy
        (2, 7, "A", T(2025, 5, 30, 10), 3, 9.0, "P1", T(2025, 5, 30, 11)),
        (3, 7, "A", T(2025, 6, 2, 10), -1, 9.0, None, T(2025, 6, 3, 11)),   # a return
        (4, 7, "A", T(2025, 8, 4, 10), 5, 9.0, None, T(2025, 8, 4, 11)),
        (5, 7, "A", T(2025, 5, 12, 9), 0, 9.0, None, T(2025, 5, 12, 9)),    # zero units before launch
        (6, 7, "B", T(2025, 6, 4, 10), None, 9.0, None, T(2025, 6, 4, 11)),  # null units
        (7, 7, "b", T(2025, 6, 4, 10), 1, 9.0, None, T(2025, 6, 4, 11)),    # unknown item
        (8, 99, "A", T(2025, 6, 4, 10), 1, 9.0, None, T(2025, 6, 4, 11)),   # unknown store
        (9, 1, "B", T(2025, 9, 30, 10), 4, 9.0, None, T(2025, 10, 1, 11)),
    ]
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


def test_clean_and_quarantine_partition_the_lines(spark):
    lines, cat, st = _lines(spark), _catalog(spark, ["A", "B"]), _stores(spark, [1, 7])
    clean = {r["txn_line_id"]: r for r in sales.clean_lines(lines, cat, st).collect()}
    quar = {r["txn_line_id"]: r["reason"] for r in sales.quarantined_lines(lines, cat, st).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 9]
    assert quar == {6: "null_units", 7: "unknown_item", 8: "unknown_store"}
    assert clean[1]["received_at"] == T(2025, 5, 21, 11)
    assert clean[1]["sale_date"] == D(2025, 5, 21)


def test_launch_week_and_monthly_actuals(spark):
    lines, cat, st = _lines(spark), _catalog(spark, ["A", "B"]), _stores(spark, [1, 7])
    clean = sales.clean_lines(lines, cat, st)
    weeks = sales.item_weeks(clean)
    launches = {r["item_id"]: r["launch_week_start"] for r in sales.launch_weeks(weeks).collect()}
    assert launches == {"A": D(2025, 5, 19), "B": D(2025, 9, 29)}
    stock = spark.createDataFrame(
        [("A", D(2025, 6, 2), 0, 5, T(2025, 6, 2)), ("A", D(2025, 6, 2), 3, 5, T(2025, 6, 3)),
         ("A", D(2025, 6, 9), 0, 5, T(2025, 6, 9)), ("A", D(2025, 5, 12), 0, 1, T(2025, 5, 12))],
        WEEKLY_STOCK)
    end = sales.data_end(clean)
    monthly = {(r["item_id"], r["month_offset"]): r
               for r in sales.monthly_actuals(weeks, sales.launch_weeks(weeks), stock, cat, end).collect()}
    a = [monthly[("A", t)] for t in range(5)]
    assert [r["month_start"] for r in a] == [D(2025, m, 1) for m in range(5, 10)]
    assert [r["units_actual_month"] for r in a] == [5, -1, 0, 5, 0]
    assert [r["promo_weeks"] for r in a] == [1, 0, 0, 0, 0]
    assert [r["oos_weeks"] for r in a] == [0, 1, 0, 0, 0]
    assert ("A", 5) not in monthly
    assert monthly[("B", 0)]["units_actual_month"] == 4 and ("B", 1) not in monthly
    totals = {r["item_id"]: r for r in
              sales.horizon_totals(sales.monthly_actuals(weeks, sales.launch_weeks(weeks), stock, cat, end),
                                   sales.launch_weeks(weeks), end).collect()}
    assert totals["A"]["units_actual_6m"] == 9 and not totals["A"]["complete"]
    assert totals["A"]["months_observed"] == 5


def test_weekly_series_fills_gaps(spark):
    lines, cat, st = _lines(spark), _catalog(spark, ["A", "B"]), _stores(spark, [1, 7])
    clean = sales.clean_lines(lines, cat, st)
    weeks = sales.item_weeks(clean)
    empty_stock = spark.createDataFrame([], WEEKLY_STOCK)
    series = sales.weekly_series(weeks, sales.launch_weeks(weeks), empty_stock, sales.data_end(clean))
    a = sorted((r for r in series.collect() if r["item_id"] == "A"), key=lambda r: r["week_offset"])
    assert len(a) == 20
    assert [r["units"] for r in a[:4]] == [2, 3, -1, 0]
    assert [r["promo_week"] for r in a[:3]] == [False, True, False]
    assert [r["lines"] for r in a[:4]] == [1, 1, 1, 0]


def test_door_counts(spark):
    lines, cat, st = _lines(spark), _catalog(spark, ["A", "B"]), _stores(spark, [1, 7])
    got = {r["item_id"]: (r["door_count"], r["online_lines"], r["all_lines"])
           for r in sales.door_counts(sales.store_weeks(lines, cat, st)).collect()}
    assert got == {"A": (2, 1, 3), "B": (1, 1, 1)}
    sketched = sales.sketched_door_counts(sales.store_sketches(lines, cat, st)).collect()
    assert {r["item_id"]: r["door_count"] for r in sketched} == {"A": 2, "B": 1}


def test_rollup_from_deliveries_equals_rollup_of_clean_lines(spark):
    lines, cat, st = _lines(spark), _catalog(spark, ["A", "B"]), _stores(spark, [1, 7])
    want = sales.item_weeks(sales.clean_lines(lines, cat, st)).collect()
    assert sorted(sales.catalog_item_weeks(lines, cat, st).collect()) == sorted(want)


def test_first_observed_alignment_crosses_year_end(spark):
    rows = [(i, 7, "A", T(y, m, 3), 1, 1.0, None, T(y, m, 3)) for i, (y, m) in
            enumerate([(2024, 11), (2024, 12), (2025, 1), (2025, 3)])]
    clean = sales.clean_lines(spark.createDataFrame(rows, POS_TRANSACTIONS), _catalog(spark, ["A"]),
                              _stores(spark, [7]))
    got = sorted(r["month_offset"] for r in sales.first_observed_alignment(clean).collect())
    assert got == [0, 1, 2, 4]
