"""Named output tables and the shared folders jobs write to.

A :class:`Workspace` is a folder of named Parquet tables. Each write makes a new
version in a folder of its own and publishes it when it is complete. Readers keep
the version that they opened, so jobs that rewrite a table never disturb those
that still read it. Old versions stay until someone removes them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _strip_scheme(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def default_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from ``data_dir``.

    It lies in the session's warehouse, which a cluster points at shared
    storage, and is keyed by the input folder so that outputs of different
    inputs never overwrite each other.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return os.path.join(_strip_scheme(warehouse), f"analogcast_{base}_{digest}")


def checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """The session's shared checkpoint folder, set from ``fallback_root`` if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or os.path.join(fallback_root, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


class Workspace:
    """A folder of named Parquet tables written by the jobs of this package."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = _strip_scheme(root)

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> Workspace:
        return cls(spark, default_root(spark, data_dir))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def new_version(self, name: str) -> str:
        """A folder for the next version of ``name``; readers see it once it is published."""
        return f"{self.path(name)}.versions/{time.time_ns():020}-{uuid.uuid4().hex[:8]}"

    def _hadoop(self, path: str):
        """The path and its file system, whichever one the cluster uses."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def publish(self, version: str) -> None:
        marker, files = self._hadoop(f"{version}/_PUBLISHED")
        files.create(marker, True).close()

    def current(self, name: str) -> str:
        """Folder of the newest published version, or the one that streams write in place."""
        versions, files = self._hadoop(f"{self.path(name)}.versions")
        found = [s.getPath().toString() for s in files.listStatus(versions)] if files.exists(versions) else []
        for version in sorted(found, reverse=True):
            if files.exists(self._hadoop(f"{version}/_PUBLISHED")[0]):
                return version
        return self.path(name)

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written (works on any Hadoop file system)."""
        try:
            self.read(name).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the new version of ``name`` and return a scan of that version."""
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        version = self.new_version(name)
        writer.save(version)
        self.publish(version)
        return self.spark.read.parquet(version).select(*df.columns)

    def stream_checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_stream_checkpoints", name)

    def cut_lineage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

        One pass computes and writes it (an RDD checkpoint would compute it
        twice), and later scans of it get column pruning and filter pushdown.
        The folder is new for every call, so concurrent jobs never collide.
        """
        folder = os.path.join(_strip_scheme(checkpoint_dir(self.spark, self.root)), "tables",
                              uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.parquet(folder)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, rows_loaded)`` row per frame, as a single plan."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_loaded"))
             .select(F.lit(name).alias("table_name"), "rows_loaded")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
