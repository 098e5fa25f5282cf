"""A local SparkSession for trying the jobs on one machine.

On a cluster, build the session the cluster way and pass it to the jobs; they
read ``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir`` from it.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, warehouse_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and the UI switched off."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName("analogcast")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "8g"))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        b = b.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers through Spark's own file server.

    The equivalent of ``spark-submit --py-files`` for a session that was
    started without the package installed on its workers.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="analogcast-")  # only the driver reads it
    archive = shutil.make_archive(os.path.join(folder, "analogcast"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
