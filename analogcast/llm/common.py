"""Shared helpers: column-adding Arrow passes, saved tables and the shared folder."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Texts handed to one vectorised step of a task: bounds the memory of its arrays.
CHUNK_BYTES = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor and the driver can reach.

    The session names it in ``spark.checkpoint.dir``. Where that is unset, as on
    one machine, a folder below the warehouse serves.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]


def merged(spans: np.ndarray) -> np.ndarray:
    """Union of ``[start, end)`` rows as disjoint rows in order; touching spans become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > ends[:-1]]
    return np.stack([spans[new, 0], ends[np.r_[np.flatnonzero(new)[1:] - 1, len(ends) - 1]]], 1)


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column``, one row at least."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task's function that returns its freed memory to the system when it ends.

    Spark keeps Python workers for later tasks, and what the C library holds
    back for them would count against the executor all the while.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return tidied


def add_columns(docs: DataFrame, text_col: str, columns: dict[str, str],
                make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
                keep_text: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Append computed columns (name to DDL type) to every row of ``docs``.

    ``make`` runs once in each task and returns the function that computes the
    new columns of one batch. A column of ``docs`` with the name of a new one
    (in any case) is replaced. Without ``keep_text`` the text itself is left out.
    """
    lower = {c.lower() for c in columns}
    kept = [c for c in docs.columns if c.lower() not in lower and (keep_text or c != text_col)]
    new = [T.StructField(c, T.StructType.fromDDL(f"c {kind}")["c"].dataType)
           for c, kind in columns.items()]
    types = {c: _arrow(kind) for c, kind in columns.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in chunks(batches, text_col, chunk_bytes):
            made = compute(batch)
            arrays = [batch.column(c) for c in kept]
            arrays += [pa.array(made[c], types[c]) for c in types]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *types])

    schema = T.StructType([docs.schema[c] for c in kept] + new)
    return docs.mapInArrow(tidy(run), schema)


def _arrow(ddl: str) -> pa.DataType:
    simple = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
              "boolean": pa.bool_(), "double": pa.float64()}
    if ddl.startswith("array<"):
        return pa.list_(_arrow(ddl[6:-1]))
    return simple[ddl]
