"""Bands, allocation, re-forecasts, tuning and refresh on small made-up launches, and against whole rebuilds."""

import datetime as dt

import pytest

from analogcast.operators import allocation, analogs, refresh, tuning

D = dt.date
RATIOS = "query_product_id string, matched_product_id string, blend_ratio double"
CURVES = "item_id string, normalized_month int, share double, total long"


def _curves(spark, shares):
    return spark.createDataFrame([(i, t, s, total) for i, (total, six) in shares.items() for t, s in enumerate(six)], CURVES)


def test_volumes_go_to_open_stores_by_their_analogs_mix(spark):
    stores = spark.createDataFrame([(1, D(2020, 1, 1), None), (2, D(2020, 1, 1), D(2025, 6, 2)), (3, D(2025, 6, 3), None),
                                    (4, D(2025, 6, 2), None)], "store_id long, opened_on date, closed_on date")
    sold = spark.createDataFrame([("a", 1, 30), ("a", 2, 50), ("a", 4, 20), ("b", 1, 10), ("b", 3, 10), ("b", 4, 0)],
                                 "item_id string, store_id long, units long")
    ratios = spark.createDataFrame([("q", "a", 75.0), ("q", "b", 25.0), ("q", "unlaunched", 0.0)], RATIOS)
    plan = spark.createDataFrame([("q", D(2025, 6, 2), 1000.0)], "item_id string, launch_week_start date, scale_units_6m double")
    got = {r["store_id"]: r for r in allocation.allocate(plan, ratios, sold, stores).collect()}
    mix = {1: 0.75 * 0.3 + 0.25 * 0.5, 4: 0.75 * 0.2}
    assert {s: r["store_share"] for s, r in got.items()} == pytest.approx({s: m / sum(mix.values()) for s, m in mix.items()})
    assert sum(r["units_6m"] for r in got.values()) == pytest.approx(1000)


def test_errors_are_scored_on_items_with_every_forecast(spark):
    flat = [1 / 6] * 6
    curves = _curves(spark, {"a": (60, flat), "b": (120, flat)})
    ranked = spark.createDataFrame(
        [("h", "a", 1, 0.5), ("h", "b", 2, 0.5), ("late", "unlaunched", 1, 0.9), ("late", "a", 2, 0.9)],
        "query_product_id string, matched_product_id string, rank int, ai_similarity double")
    sold = spark.createDataFrame([(i, t, 15) for i in ("h", "late") for t in range(6)],
                                 "item_id string, month_offset int, units_actual_month long")
    rows = tuning.analog_count_errors(ranked, curves, sold, 3).orderBy("k").collect()
    assert [(r["k"], r["n_items"], r["best"]) for r in rows] == [(1, 1, False), (2, 1, True), (3, 1, False)]
    assert [r["bias"] for r in rows] == pytest.approx([-1 / 3, 0, 0]) and [r["wape"] for r in rows] == pytest.approx([1 / 3, 0, 0])
    none = tuning.analog_count_errors(ranked.limit(0), curves, sold, 2).orderBy("k").collect()
    assert [tuple(r) for r in none] == [(1, 0, None, None, False), (2, 0, None, None, False)]


def test_only_queries_that_a_change_can_reach_are_searched_again(spark):
    rows = [("a", [1.0, 0.0], "A", "one red shoe"), ("b", [0.9, 0.1], "B", "one blue shoe"), ("c", [0.0, 1.0], "C", "a green hat"),
            ("d", [0.1, 0.9], "D", "a grey hat")]
    kind = "cand_id string, cvec array<double>, title string, description string"
    before = spark.createDataFrame(rows, kind)
    queries = spark.createDataFrame([("shoe", [1.0, 0.05], "red shoe"), ("hat", [0.05, 1.0], "green hat")],
                                    "query_id string, qvec array<double>, query_description string")
    ratios = analogs.blend_ratios(queries, before, 2)

    def reached(changes):
        after = spark.createDataFrame(changes, kind)
        return {r[0] for r in refresh.affected_queries(queries, ratios, refresh._changed(before, after), 2).collect()}

    assert reached(rows) == reached([(i, v, "new title", t) for i, v, _, t in rows]) == set()
    assert reached(rows[1:]) == {"shoe"}
    assert reached(rows[:3] + [("d", [0.1, 0.9], "D", "other words")]) == {"hat"}
    assert reached(rows + [("e", [0.02, 1.0], "E", "new")]) == {"hat"}
    assert reached(rows + [("e", [-1.0, -1.0], "E", "new")]) == set()
