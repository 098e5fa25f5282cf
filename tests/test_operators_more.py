"""Remaining operators on small made-up frames."""

import datetime as dt

import pytest

from analogcast.operators import analogs, catalog, signature

D = dt.date
T = dt.datetime


def test_stale_vectors(spark):
    cat = spark.createDataFrame([("A", "x", T(2024, 3, 1)), ("B", "y", T(2024, 3, 1)), ("C", None, T(2024, 3, 1)),
                                 ("E", "z", T(2024, 3, 1))], "product_id string, description string, updated_at timestamp_ntz")
    cur = spark.createDataFrame([("A", T(2024, 2, 1)), ("B", T(2024, 3, 1)), ("C", T(2020, 1, 1))],
                                "product_id string, embedded_at timestamp_ntz")
    got = {r["product_id"]: (r["reason"], r["embedded_at"]) for r in catalog.stale_vectors(cat, cur).collect()}
    assert got == {"A": ("outdated", T(2024, 2, 1)), "E": ("missing", None)}


def test_hint_conformance(spark):
    ratios = spark.createDataFrame([("q1", "a"), ("q1", "b"), ("q2", "a")],
                                   "query_product_id string, matched_product_id string")
    hints = spark.createDataFrame([("q1", 1, "category", "=", "Footwear"), ("q1", 2, "gender", "~", "Women"),
                                   ("q1", 3, "season", "~", "SS")],
                                  "new_product_id string, position int, attr string, op string, value string")
    cols = ["brand", "category", "subcategory", "gender", "season", "fit", "color", "material", "price_tier"]
    rows = [("a", "B", "FOOTWEAR ", "Sneakers", "women", "SS", "f", "c", "m", "Mid"),
            ("b", "B", "Apparel", "Tees", "Women", None, "f", "c", "m", "Mid")]
    cat = spark.createDataFrame(rows, "product_id string, " + ", ".join(f"{c} string" for c in cols))
    got = {r["query_product_id"]: tuple(r)[1:] for r in analogs.hint_conformance(ratios, hints, cat).collect()}
    assert got["q1"][:3] == (2, 1, 2) and got["q1"][3] == pytest.approx(0.75) and got["q1"][4] is False
    assert got["q2"] == (1, 1, 0, None, True)


def test_aligned_history_and_subcategory_curves(spark):
    ratios = spark.createDataFrame([("q", "a", 60.0), ("q", "b", None)],
                                   "query_product_id string, matched_product_id string, blend_ratio double")
    monthly = spark.createDataFrame([("a", D(2025, 1, 1), 0, 10), ("a", D(2025, 2, 1), 1, 30), ("b", D(2025, 1, 1), 0, 0)],
                                    "item_id string, month_start date, month_offset int, units_actual_month bigint")
    got = {(r["item_id"], r["normalized_month"]): r for r in signature.aligned_history(ratios, monthly).collect()}
    assert got[("a", 1)]["units_actual_6m_target"] == 40
    assert got[("a", 1)]["percent_of_6m_target"] == pytest.approx(0.75)
    assert got[("a", 1)]["weighted_pct"] == pytest.approx(0.45)
    assert got[("b", 0)]["percent_of_6m_target"] is None and got[("b", 0)]["weighted_pct"] is None
    curves = spark.createDataFrame([("a", t, s, 10) for t, s in enumerate([0.5, 0.5, 0.0, 0.0, 0.0, 0.0])]
                                   + [("b", t, s, 10) for t, s in enumerate([0.1, 0.3, 0.6, 0.0, 0.0, 0.0])],
                                   "item_id string, normalized_month int, share double, total bigint")
    cat = spark.createDataFrame([("a", "Tees "), ("b", "tees")], "product_id string, subcategory string")
    out = {r["normalized_month"]: r for r in signature.subcategory_curves(curves, cat).collect()}
    assert set(r["subcategory"] for r in out.values()) == {"tees"}
    assert out[0]["share"] == pytest.approx(0.3) and out[2]["share"] == pytest.approx(0.3)
    assert sum(r["share"] for r in out.values()) == pytest.approx(1.0) and out[0]["n_items"] == 2
