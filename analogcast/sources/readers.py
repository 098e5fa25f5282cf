"""Readers for the raw tables under declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from analogcast.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside a data folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def _check_types(df: DataFrame, schema: T.StructType, where: str) -> None:
    """Fail when a stored column cannot be read as its declared type.

    Parquet carries its own types, so the file schema is compared with the
    declared one instead of letting a mismatch turn values into nulls.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        have = stored.get(field.name)
        if have is None:
            raise ValueError(f"{where}: column {field.name} is missing")
        if have != field.dataType:
            raise TypeError(f"{where}: column {field.name} is {have.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table and project it onto ``schema`` after a type check."""
    df = spark.read.parquet(path)
    _check_types(df, schema, path)
    return df.select(*[f.name for f in schema.fields])


# UTF-8 with a header line, commas, and doubled quotes in quoted text. White space and
# line breaks in a text are part of it.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# What a quoted empty text is read as, to tell it from null, which has no quotes.
EMPTY_TEXT = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table so that :func:`read_csv` gives back every value: null as nothing, empty text as ``""``."""
    df.write.options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load CSV files with a header under a declared schema.

    A value that does not fit its type, or a header with other names, fails the job.
    Null and empty text stay apart; only a text that is a single NUL would become empty.
    """
    df = (spark.read.schema(schema).options(**CSV_FORMAT)
          .options(multiLine=True, mode="FAILFAST", enforceSchema=False, emptyValue=EMPTY_TEXT).csv(path))
    return df.select(*[F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


class Tables:
    """Lazy access to the raw tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
