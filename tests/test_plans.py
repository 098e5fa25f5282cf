"""Physical plan shape of the main jobs: no pair explosion, no Python on the sales path."""

import os
import re

import pytest

from analogcast.operators import analogs, sales, signature
from analogcast.plans.context import LaunchData

PAIR_EXPLOSION = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_rollup_is_one_scan_with_map_side_aggregation(spark, folder):
    d = LaunchData(spark, folder)
    plan = _plan(sales.catalog_item_weeks(d.t.pos_transactions, d.t.product_catalog, d.t.stores))
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = re.findall(r"FileScan parquet ([^\n]*pos_transactions[^\n]*)", plan)
    assert len(scans) == 1 and "unit_price" not in scans[0]
    assert len(re.findall(r"Exchange hashpartitioning\(txn_line_id", plan)) == 1
    assert "partial_sum" in plan and "partial_count" in plan


def test_monthly_actuals_read_the_rollup_not_the_lines(spark, folder):
    d = LaunchData(spark, folder)
    plan = _plan(sales.monthly_actuals(d.weeks, d.launches, d.t.weekly_stock, d.t.product_catalog, d.end))
    assert "pos_transactions" not in plan
    assert not any(bad in plan for bad in PAIR_EXPLOSION)
    assert "Python" not in plan


def test_search_is_cogrouped_without_pair_explosion(spark, folder):
    d = LaunchData(spark, folder)
    raw = _plan(analogs.blend_ratios(d.history_queries, d.candidates, exclude_self=True))
    assert not any(bad in raw for bad in PAIR_EXPLOSION)
    assert "FlatMapCoGroupsIn" in raw


def test_windows_are_partitioned(spark, folder):
    d = LaunchData(spark, folder)
    for df in (signature.signatures(d.ratios, d.curves), d.ratios, sales.first_observed_alignment(d.clean)):
        plan = _plan(df)
        for line in plan.splitlines():
            if "Window [" in line:
                assert not re.search(r"\], \[\], \[", line), line
