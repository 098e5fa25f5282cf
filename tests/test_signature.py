"""Worked signature case and the weighting rules."""

import pytest
from analogcast.operators import analogs, signature

# Three analogs, six months each: units and blend ratios of a published worked example.
UNITS = {
    "P1000": [83, 666, 361, 134, 195, 176],
    "P1001": [442, 331, 530, 183, 26, 109],
    "P1003": [245, 398, 289, 189, 93, 50],
}
RATIOS = {"P1000": 33.49504697707232, "P1001": 33.41937602855976, "P1003": 33.08557699436791}
EXPECTED = [0.172468663991, 0.310546543693, 0.259785439981, 0.114991098044, 0.070146258092,
            0.072061996200]


def _frames(spark, ratios):
    monthly = spark.createDataFrame(
        [(a, t, u) for a, us in UNITS.items() for t, u in enumerate(us)],
        "item_id string, month_offset int, units_actual_month bigint")
    totals = spark.createDataFrame([(a, sum(us), True) for a, us in UNITS.items()],
                                   "item_id string, units_actual_6m bigint, complete boolean")
    r = spark.createDataFrame([("NP101", a, w) for a, w in ratios.items()],
                              "query_product_id string, matched_product_id string, blend_ratio double")
    status = signature.analog_status(totals)
    return r, signature.item_curves(monthly, status), status


def test_worked_signature(spark):
    r, curves, _ = _frames(spark, RATIOS)
    rows = sorted(signature.signatures(r, curves).collect(), key=lambda x: x["normalized_month"])
    assert [x["normalized_month"] for x in rows] == list(range(6))
    for x, e in zip(rows, EXPECTED):
        assert x["blended_pct_of_6m_normalized"] == pytest.approx(e, abs=1e-9)
        assert x["blended_pct_of_6m"] == pytest.approx(e, abs=1e-9)
        assert x["n_analogs"] == 3


def test_scaled_weights_change_only_the_raw_blend(spark):
    r, curves, _ = _frames(spark, {a: w / 250.0 for a, w in RATIOS.items()})
    rows = sorted(signature.signatures(r, curves).collect(), key=lambda x: x["normalized_month"])
    for x, e in zip(rows, EXPECTED):
        assert x["blended_pct_of_6m_normalized"] == pytest.approx(e, abs=1e-9)
        assert x["blended_pct_of_6m"] == pytest.approx(e / 250.0, abs=1e-9)


def test_fallback_scale_is_weighted_mean(spark):
    r, _, status = _frames(spark, RATIOS)
    row = signature.fallback_scale(r, status).collect()[0]
    totals = {a: sum(u) for a, u in UNITS.items()}
    want = sum(RATIOS[a] * totals[a] for a in totals) / sum(RATIOS.values())
    assert row["scale_units_6m"] == pytest.approx(want)
    assert min(totals.values()) <= row["scale_units_6m"] <= max(totals.values())


def test_blend_weights_and_zero_sum(spark):
    df = spark.createDataFrame(
        [("q", "a0", 0.8), ("q", "a1", 0.6), ("q", "a2", 0.6),
         ("z", "a0", None), ("z", "a1", -0.2), ("z", "a2", 0.0)],
        "query_product_id string, matched_product_id string, ai_similarity double")
    got = {(r["query_product_id"], r["matched_product_id"]): r["blend_ratio"]
           for r in analogs.with_blend_ratio(df).collect()}
    assert [round(got[("q", f"a{i}")], 9) for i in range(3)] == [40.0, 30.0, 30.0]
    assert all(got[("z", f"a{i}")] is None for i in range(3))


def test_global_weights_sum_to_one(spark):
    ratios = spark.createDataFrame([("q1", "a", 0.8), ("q1", "b", 0.2), ("q2", "c", 1.0), ("q2", "d", None)],
                                   "query_product_id string, matched_product_id string, ai_similarity double")
    rows = analogs.global_blend_weights(ratios).collect()
    assert sum(r["blend_ratio_global"] for r in rows) == pytest.approx(1.0)
    assert {r["matched_product_id"]: r["blend_ratio_global"] for r in rows}["d"] == 0.0


def test_exclusion_reasons(spark):
    totals = spark.createDataFrame([("a", 10, False), ("b", 0, True), ("c", 5, True)],
                                   "item_id string, units_actual_6m bigint, complete boolean")
    ratios = spark.createDataFrame([("q", x, 25.0) for x in "abcd"],
                                   "query_product_id string, matched_product_id string, blend_ratio double")
    got = {r["matched_product_id"]: r["reason"]
           for r in signature.excluded_pairs(ratios, signature.analog_status(totals)).collect()}
    assert got == {"a": "incomplete", "b": "zero_total", "d": "no_launch"}


def test_contiguity(spark):
    aligned = spark.createDataFrame([("x", t) for t in range(6)] + [("y", t) for t in [0, 1, 2, 9, 10, 11]]
                                    + [("z", t) for t in [1, 2]], "item_id string, normalized_month int")
    got = {r["item_id"]: r["contiguous"] for r in signature.contiguity(aligned).collect()}
    assert got == {"x": True, "y": False, "z": False}
