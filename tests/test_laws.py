"""Laws of the jobs whose exact output is left open, checked on the small tables."""

import math
import os

import numpy as np
import pytest

from analogcast.plans import sales_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_door_counts_error(spark, folder):
    exact = {r["item_id"]: r["door_count"] for r in sales_jobs.item_door_counts(spark, folder).collect()}
    approx = {r["item_id"]: r["door_count"] for r in sales_jobs.approx_door_counts(spark, folder).collect()}
    assert set(exact) == set(approx)
    close = 0
    for k, e in exact.items():
        a = approx[k]
        assert a >= 1 and a == int(a)
        if e <= 20:
            assert abs(a - e) <= 1
        assert abs(a - e) <= 0.15 * e
        close += abs(a - e) <= 0.05 * e
    assert close >= 0.95 * len(exact)
