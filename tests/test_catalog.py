"""Change feed, snapshot differences, plans, vectors and embeddings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from analogcast.operators import catalog, embedding
from analogcast.sources.schemas import CATALOG_FEED, DESCRIPTION_VECTORS, LAUNCH_PLANS, PRODUCT_CATALOG

T = dt.datetime


def _prod(pid, title, desc, at):
    return (pid, "S", "B", title, "Apparel", "Tees", "Men", "SS", "slim", "red", "cotton", "Mid", 10.0,
            desc, at)


def _event(cid, pid, kind, changed, received, title=None, desc=None):
    attrs = (None,) * 13 if kind == "delete" else ("S", "B", title, "Apparel", "Tees", "Men", "SS", "slim",
                                                     "red", "cotton", "Mid", 10.0, desc)
    return (cid, pid, kind, changed, received) + attrs


@pytest.fixture()
def feed_case(spark):
    cat = spark.createDataFrame([_prod("A", "a", "alpha tee", T(2024, 1, 1)),
                                 _prod("B", "b", "beta tee", T(2024, 1, 1)),
                                 _prod("C", "c", "gamma tee", T(2024, 1, 1))], PRODUCT_CATALOG)
    feed = spark.createDataFrame([
        _event(1, "A", "update", T(2024, 2, 1), T(2024, 2, 1), "a2", "alpha tee v2"),
        _event(1, "A", "update", T(2024, 2, 1), T(2024, 2, 3), "a2", "alpha tee v2"),   # repeated delivery
        _event(2, "A", "update", T(2024, 1, 15), T(2024, 2, 10), "old", "stale"),        # late and older
        _event(3, "B", "delete", T(2024, 3, 1), T(2024, 3, 1)),
        _event(4, "B", "insert", T(2024, 2, 20), T(2024, 3, 9), "b-late", "beta"),       # cannot revive
        _event(5, "D", "insert", T(2024, 3, 2), T(2024, 3, 2), "d", "delta shoe"),
        _event(6, "E", "delete", T(2024, 3, 2), T(2024, 3, 2)),                          # unknown product
        _event(7, "C", "update", T(2024, 3, 5), T(2024, 3, 5), "c", "GAMMA   tee!"),
    ], CATALOG_FEED)
    return cat, feed


def test_apply_feed(spark, feed_case):
    cat, feed = feed_case
    new = {r["product_id"]: r for r in catalog.apply_feed(cat, feed).collect()}
    assert sorted(new) == ["A", "C", "D"]
    assert new["A"]["title"] == "a2" and new["A"]["updated_at"] == T(2024, 2, 1)
    again = catalog.apply_feed(catalog.apply_feed(cat, feed), feed)
    assert sorted(again.collect()) == sorted(catalog.apply_feed(cat, feed).collect())


def test_snapshot_changes(spark, feed_case):
    cat, feed = feed_case
    got = {r["product_id"]: (r["change"], r["changed_columns"])
           for r in catalog.snapshot_changes(cat, catalog.apply_feed(cat, feed)).collect()}
    assert got == {"A": ("updated", ["description", "title"]), "B": ("deleted", []),
                   "C": ("updated", ["description"]), "D": ("inserted", [])}


def test_embedding_laws(spark, feed_case):
    cat, feed = feed_case
    vec = {r["product_id"]: r["vector"] for r in embedding.embed_descriptions(cat).collect()}
    assert len(vec["A"]) == 256
    assert sum(x * x for x in vec["A"]) == pytest.approx(1.0)
    variants = spark.createDataFrame([("x", "Gamma tee"), ("y", "  gamma,   TEE. "), ("z", "!!! ")],
                                     "product_id string, description string")
    v = {r["product_id"]: r["vector"] for r in embedding.embed_descriptions(variants).collect()}
    assert v["x"] == v["y"] == vec["C"]
    assert all(x == 0.0 for x in v["z"])


def test_refresh_equals_rebuild(spark, feed_case):
    cat, feed = feed_case
    new = catalog.apply_feed(cat, feed)
    old = embedding.embed_descriptions(cat)
    refreshed = embedding.refresh_embeddings(old, new)
    rebuilt = embedding.embed_descriptions(new)
    assert sorted(refreshed.collect()) == sorted(rebuilt.collect())
    changed = {r["product_id"] for r in catalog.snapshot_changes(cat, new).collect()}
    embedded = {r["product_id"] for r in embedding.stale_descriptions(old, new).collect()}
    assert embedded <= changed
    assert embedding.stale_descriptions(refreshed, new).count() == 0


def test_refresh_embeds_only_the_changed_description(spark, feed_case):
    cat, _ = feed_case
    old = embedding.embed_descriptions(cat)
    assert old.count() > 1
    one = old.first()["product_id"]
    new = cat.withColumn("description", F.when(F.col("product_id") == one, F.lit("something else"))
                         .otherwise(F.col("description")))
    assert [r["product_id"] for r in embedding.stale_descriptions(old, new).collect()] == [one]


def test_latest_plan_and_current_vector(spark):
    base = (None, None, 10, 1.0, 0.5, 0.2, 0.3, 0.1, 5, 7, 100.0, 0, 1, 0, 0.4)
    plans = spark.createDataFrame([("A", 1, T(2024, 1, 1)) + base, ("A", 2, T(2024, 1, 2)) + base,
                                   ("B", 1, T(2024, 1, 1)) + base], LAUNCH_PLANS)
    got = {r["product_id"]: r["plan_version"] for r in catalog.latest_launch_plans(plans).collect()}
    assert got == {"A": 2, "B": 1}
    v32, v31 = [0.1] * 32, [0.1] * 31
    vecs = spark.createDataFrame([("A", "m1", T(2024, 1, 1), v32), ("A", "m2", T(2024, 1, 1), v32),
                                  ("A", "m3", T(2024, 2, 1), None), ("B", "m1", T(2024, 3, 1), v31),
                                  ("B", "m1", T(2024, 1, 1), v32)], DESCRIPTION_VECTORS)
    cur = {r["product_id"]: (r["model_version"], r["embedded_at"]) for r in catalog.current_vectors(vecs).collect()}
    assert cur == {"A": ("m2", T(2024, 1, 1)), "B": ("m1", T(2024, 1, 1))}
