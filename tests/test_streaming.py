"""Streams keep their tables right when copies differ, batches repeat or a merge is stopped. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from analogcast.operators import sales
from analogcast.sources.schemas import POS_TRANSACTIONS, PRODUCT_CATALOG
from analogcast.streaming import  pos_stream

T = dt.datetime


@pytest.fixture()
def dims(spark):
    catalog = spark.createDataFrame([("P1", *["x"] * 11, 5.0, "text", T(2024, 1, 1))], PRODUCT_CATALOG)
    return catalog, spark.createDataFrame([(1,)], "store_id long")


# Line 1 comes again with another month, number of units and item; line 2 was rejected at first.
LINES = [(1, 1, "P1", T(2025, 1, 7), 2, 9.0, None, T(2025, 1, 8)), (2, 1, "P1", T(2025, 1, 7), None, 9.0, None, T(2025, 1, 8)),
         (1, 1, "P1", T(2025, 3, 4), 2, 9.0, None, T(2025, 3, 5)), (2, 1, "P1", T(2025, 1, 7), 7, 9.0, None, T(2025, 1, 9)),
         (3, 1, "P1", T(2025, 3, 4), 4, 9.0, None, T(2025, 3, 5)), (1, 1, "P1", T(2025, 1, 7), 50, 9.0, None, T(2025, 1, 10)),
         (1, 1, "P1", T(2025, 4, 1), 6, 9.0, None, T(2025, 4, 2))]


def _land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_later_copies_of_a_line_change_nothing(spark, workspace, dims, tmp_path):
    for name, rows in (("d1", LINES[:2]), ("d2", LINES[2:5]), ("d3", LINES[5:])):
        _land(spark, tmp_path, rows, POS_TRANSACTIONS, name)
        for start in (pos_stream.start_pos_ingest, pos_stream.start_monthly_totals):
            start(spark, f"{tmp_path}/d*", *dims, workspace).awaitTermination()
    assert sorted((r["txn_line_id"], r["units"]) for r in pos_stream.read_clean_table(spark, workspace).collect()) == [(1, 2), (3, 4)]
    assert [r["txn_line_id"] for r in pos_stream.read_quarantine_table(spark, workspace).collect()] == [2]
    assert {(r["month_start"].month, r["units"], r["lines"]) for r in pos_stream.monthly_totals(spark, workspace).collect()} == {
        (1, 2, 1), (3, 4, 1)}


def _rows_of(spark, monkeypatch, operator):
    """Counts the rows that a sales operator gives, again for each time that it is worked out."""
    rows, work = spark.sparkContext.accumulator(0), getattr(sales, operator)

    def count(_):
        rows.add(1)
        return True
    counted = F.udf(count, "boolean").asNondeterministic()
    monkeypatch.setattr(sales, operator, lambda *args: work(*args).filter(counted("item_id")))
    return rows


def test_a_delivery_is_cleared_of_copies_once(spark, workspace, dims, tmp_path, monkeypatch):
    lines = _rows_of(spark, monkeypatch, "first_deliveries")
    _land(spark, tmp_path, LINES[:4], POS_TRANSACTIONS, "d1")
    pos_stream.start_monthly_totals(spark, f"{tmp_path}/d*", *dims, workspace).awaitTermination()
    assert lines.value == 2


def _event(change, kind, changed, received, title="new"):
    return (change, "P1", kind, T(2025, 1, changed), T(2025, 2, received), *["x"] * 2, title, *["x"] * 8, 5.0, "text")
