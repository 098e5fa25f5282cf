"""Structured Streaming jobs over arriving point-of-sale lines.

Sources are folders where delivery files land in arrival order; every query
keeps its progress in a checkpoint folder and can be stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from analogcast.functions.calendar import month_start, week_monday
from analogcast.operators import sales
from analogcast.sources.schemas import CLEAN_LINES, POS_TRANSACTIONS
from analogcast.sources.tables import Workspace
from analogcast.streaming.tables import earlier_batches, read_or_empty, without_stored, write_batch

CLEAN_TABLE = "stream_clean_pos_lines"
QUARANTINE_TABLE = "stream_quarantined_pos_lines"
WEEKLY_LOG = "stream_item_week_totals"
SEEN_LINES = "stream_counted_line_ids"
SEEN_SCHEMA = T.StructType([T.StructField("txn_line_id", T.LongType())])

CLEAN_TABLE_SCHEMA = T.StructType(CLEAN_LINES.fields + [T.StructField("sale_month", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("txn_line_id", T.LongType()), T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.LongType()), T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("reason", T.StringType())])


def _source(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(POS_TRANSACTIONS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def start_pos_ingest(spark: SparkSession, landing: str, catalog: DataFrame, stores: DataFrame,
                     ws: Workspace, files_per_batch: int = 1) -> StreamingQuery:
    """Stream lines into the clean table and the quarantine, each line once.

    The first copy of a line to arrive decides whether it is clean; later copies
    are dropped, also those of a rejected line and those that differ in other columns.
    A replayed batch finds its lines stored and adds nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = (read_or_empty(spark, ws, CLEAN_TABLE, CLEAN_TABLE_SCHEMA).select("txn_line_id")
                  .unionByName(read_or_empty(spark, ws, QUARANTINE_TABLE, QUARANTINE_SCHEMA).select("txn_line_id")))
        # Copies and stored lines are told by the same key, so that one shuffle of the lines serves both.
        new = without_stored(sales.first_deliveries(batch), stored, batch, "txn_line_id")
        fresh = ws.cut_lineage(sales.with_rejection_reason(new, catalog, stores)
                               .withColumn("sale_date", F.to_date("sold_at"))
                               .withColumn("sale_month", month_start("sale_date")))
        (fresh.filter(F.col("reason").isNull()).select(*CLEAN_TABLE_SCHEMA.names)
         .write.mode("append").partitionBy("sale_month").parquet(ws.path(CLEAN_TABLE)))
        (fresh.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names)
         .write.mode("append").parquet(ws.path(QUARANTINE_TABLE)))

    return (_source(spark, landing, files_per_batch).writeStream
            .foreachBatch(merge)
            .option("checkpointLocation", ws.stream_checkpoint("pos_ingest"))
            .trigger(availableNow=True)
            .start())


def read_clean_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The streamed clean-line table, in the clean-line layout."""
    return (read_or_empty(spark, ws, CLEAN_TABLE, CLEAN_TABLE_SCHEMA)
            .select(*[f.name for f in CLEAN_LINES.fields]))


def read_quarantine_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The streamed quarantine of rejected lines."""
    return read_or_empty(spark, ws, QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def start_monthly_totals(spark: SparkSession, landing: str, catalog: DataFrame, stores: DataFrame,
                         ws: Workspace, lateness_days: int = 14, files_per_batch: int = 1) -> StreamingQuery:
    """Keep weekly unit totals per item current, accepting lines up to ``lateness_days`` late.

    The first copy of a line to arrive is the one that counts, or is rejected; its id is
    kept, so that no later copy counts, however late it comes. Each micro-batch stores
    the ids it has seen and what it adds to the weeks, and a replayed one replaces both.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        seen = earlier_batches(spark, ws, SEEN_LINES, SEEN_SCHEMA, batch_id)
        fresh = ws.cut_lineage(without_stored(sales.first_deliveries(batch), seen, batch, "txn_line_id"))
        write_batch(ws, SEEN_LINES, fresh.select("txn_line_id"), batch_id)
        timely = F.col("received_at") <= F.col("sold_at") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
        clean = sales.with_rejection_reason(fresh.filter(timely), catalog, stores).filter("reason is null")
        weekly = (clean.groupBy("item_id", week_monday("sold_at").alias("week_start"))
                  .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")))
        write_batch(ws, WEEKLY_LOG, weekly, batch_id)

    return (_source(spark, landing, files_per_batch).writeStream.foreachBatch(add)
            .option("checkpointLocation", ws.stream_checkpoint("monthly_totals"))
            .trigger(availableNow=True).start())


def monthly_totals(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Current monthly units and lines per item: the sum of what all micro-batches added."""
    return (spark.read.parquet(ws.path(WEEKLY_LOG))
            .groupBy("item_id", month_start("week_start").alias("month_start"))
            .agg(F.sum("units").cast("bigint").alias("units"), F.sum("lines").cast("bigint").alias("lines")))
