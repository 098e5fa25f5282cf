"""Lost sales, stock outlook, plan attainment, demand plan and catalog history on small made-up launches."""

import datetime as dt
import random

import pytest

from analogcast.operators import catalog

D = dt.date
MONDAY = D(2025, 1, 6)


def _guess(weeks, i):
    """Demand of week ``i`` of ``(units, oos)`` rows, by looking both ways."""
    units, oos = weeks[i]
    before = next((j for j in range(i - 1, -1, -1) if not weeks[j][1]), None)
    after = next((j for j in range(i + 1, len(weeks)) if not weeks[j][1]), None)
    if not oos or before is None and after is None:
        return units
    if before is None or after is None:
        return max(units, weeks[after if before is None else before][0])
    a, b = weeks[before][0], weeks[after][0]
    return max(units, a + (b - a) * (i - before) / (after - before))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_versions_are_the_catalog_after_the_feed(spark, data_root, folder):
    old, feed = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("product_catalog", "catalog_feed"))
    history = catalog.version_history(old, feed)
    now = history.filter("valid_to is null").drop("valid_to").withColumnRenamed("valid_from", "updated_at")
    new = catalog.apply_feed(old, feed)
    assert sorted(map(repr, now.select(*new.columns).collect())) == sorted(map(repr, new.collect()))
    assert history.filter("valid_to <= valid_from").count() == 0
