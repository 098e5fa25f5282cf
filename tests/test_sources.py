"""Readers, declared schemas, written tables and partitioning independence."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from analogcast.plans import sales_jobs
from analogcast.sources.readers import read_csv, read_parquet, write_csv
from analogcast.sources.tables import row_counts


def test_csv_with_quoted_commas_and_failfast(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = os.path.join(folder, "good.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write('id,description,price\nNP1,"Trail shoe, grippy, ""light""",99.5\nNP2,Plain tee,12\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType()),
                           T.StructField("price", T.DoubleType())])
    rows = read_csv(spark, good, schema).collect()
    assert rows[0]["description"] == 'Trail shoe, grippy, "light"' and rows[1]["price"] == 12.0
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,description,price\nNP3,x,not-a-number\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, schema).collect()


def test_parquet_type_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("1", 2)], "a string, b int").write.parquet(os.path.join(folder, "t"))
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    with pytest.raises(TypeError):
        read_parquet(spark, os.path.join(folder, "t"), schema)


def test_write_and_read_round_trip(spark, workspace):
    df = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    back = workspace.write(df, "round_trip")
    assert sorted(back.collect()) == sorted(df.collect())
    again = workspace.write(df.limit(1), "round_trip")
    assert again.count() == 1
    counts = {r["table_name"]: r["rows_loaded"] for r in row_counts({"a": df, "b": df.limit(1)}).collect()}
    assert counts == {"a": 2, "b": 1}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(sales_jobs.horizon_totals(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(sales_jobs.horizon_totals(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a


def test_a_result_outlives_the_rewriting_of_its_table(spark, workspace):
    first = workspace.write(spark.range(5), "numbers")
    workspace.write(spark.range(7), "numbers")
    assert first.count() == 5
    assert workspace.read("numbers").count() == 7


def test_an_unpublished_version_is_not_read(spark, workspace):
    workspace.write(spark.range(5), "numbers")
    spark.range(9).write.parquet(workspace.new_version("numbers"))
    assert workspace.read("numbers").count() == 5


def test_csv_keeps_every_value(spark, tmp_path):
    # Made-up texts with everything that CSV files tend to lose.
    texts = [None, "", "a", " lead", "trail ", 'q"uo"te', '""', "back\\slash", "\\", 'end\\"x', "a,b", "l\nb", "c\r\nd", "e\rf",
             " x ", "#c", "\t", "Ærø", '"', "\\N", "\n", "null"]
    rows = [(i, t, 0.1 + i / 3, dt.datetime(2024, 1, 1, 2, 3, 4, i + 1)) for i, t in enumerate(texts)] + [(99, "x", None, None)]
    df = spark.createDataFrame(rows, "id long, s string, d double, t timestamp_ntz")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    wrong = spark.createDataFrame([], "id long, s long, d double, t timestamp_ntz").schema
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "t"), wrong).collect()


def test_exports_become_named_tables(spark, workspace, tmp_path):
    from analogcast.plans import catalog_jobs
    from analogcast.sources.schemas import CSV_EXPORTS
    for name, schema in CSV_EXPORTS.items():
        row = ["" if f.dataType.typeName() == "string" else None for f in schema.fields]
        write_csv(spark.createDataFrame([tuple(row)], schema), str(tmp_path / name))
    for _ in range(2):
        assert catalog_jobs.load_csv_exports(spark, str(tmp_path), workspace).first()["title"] == ""
        assert {tuple(r) for r in workspace.read("csv_rows_loaded").collect()} == {(n, 1) for n in CSV_EXPORTS}
        assert all(workspace.read(n).schema == s for n, s in CSV_EXPORTS.items())
