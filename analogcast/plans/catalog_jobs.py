"""Jobs that maintain the product dimension: ingest, the change feed and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from analogcast.operators import catalog, embedding
from analogcast.plans.context import LaunchData
from analogcast.sources.readers import read_csv, read_table
from analogcast.sources.schemas import CSV_EXPORTS
from analogcast.sources.tables import Workspace, row_counts

# Dimension and plan tables loaded as they are by the ingest, in report order.
REFERENCE_TABLES = ["stores", "product_catalog", "new_products", "launch_plans",
                    "description_vectors", "weekly_stock", "fiscal_years"]


def ingest_reference_tables(spark: SparkSession, data_dir: str,
                            workspace: Workspace | None = None) -> DataFrame:
    """Load the dimension and plan tables under declared schemas, replace the named tables, count rows.

    Each table is type-checked against its declared schema, so a column of
    another type fails the job. The catalog keeps its previous snapshot and a
    change log against it (change tracking), so later changes can be listed.
    """
    ws = workspace or Workspace.for_data(spark, data_dir)
    written: dict[str, DataFrame] = {}
    for name in REFERENCE_TABLES:
        df = read_table(spark, data_dir, name)
        if name == "product_catalog":
            previous = _read_or_none(ws, "product_catalog")
            if previous is not None:
                previous = ws.write(ws.cut_lineage(previous), "product_catalog__previous")
            written[name] = ws.write(df, name)
            base = previous if previous is not None else df.limit(0)
            ws.write(catalog.snapshot_changes(base, written[name]), "product_catalog__changes")
        else:
            written[name] = ws.write(df, name)
    return row_counts(written)


def load_csv_exports(spark: SparkSession, csv_dir: str, workspace: Workspace) -> DataFrame:
    """Load the catalog, monthly actuals, scale features and new products from CSV exports.

    ``csv_dir`` holds a folder or file of each name. Every table is read under its
    declared schema and replaces the named table; a value that does not fit fails the
    job and leaves that table as it was. The rows loaded per table are
    written to ``csv_rows_loaded``. Returns the catalog.
    """
    written = {name: workspace.write(read_csv(spark, f"{csv_dir}/{name}", schema), name)
               for name, schema in CSV_EXPORTS.items()}
    workspace.write(row_counts(written), "csv_rows_loaded")
    return written["product_catalog"]


def _read_or_none(ws: Workspace, name: str) -> DataFrame | None:
    """The stored table ``name``, or None when it has not been written yet."""
    try:
        return ws.read(name)
    except AnalysisException:
        return None


def apply_catalog_feed(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The catalog after the change feed: upserts and deletes by each product's latest event."""
    d = LaunchData(spark, data_dir, workspace)
    return d.ws.write(catalog.apply_feed(d.t.product_catalog, d.t.catalog_feed), "product_catalog_current")


def catalog_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The catalog's versions with their periods, written so that any past state can be read."""
    d = LaunchData(spark, data_dir, workspace)
    return d.ws.write(catalog.version_history(d.t.product_catalog, d.t.catalog_feed), "product_catalog_history")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products inserted, updated or deleted by the change feed, with changed columns."""
    t = LaunchData(spark, data_dir).t
    new = catalog.apply_feed(t.product_catalog, t.catalog_feed)
    return catalog.snapshot_changes(t.product_catalog, new)


def stale_description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the updated catalog whose vector is missing or older than their last change."""
    d = LaunchData(spark, data_dir)
    new = catalog.apply_feed(d.t.product_catalog, d.t.catalog_feed)
    return catalog.stale_vectors(new, d.vectors)


def _embedded(d: LaunchData) -> DataFrame:
    return d.ws.write(embedding.embed_descriptions(d.t.product_catalog), "description_embeddings")


def embed_catalog_descriptions(spark: SparkSession, data_dir: str,
                               workspace: Workspace | None = None) -> DataFrame:
    """Hashed term-frequency vectors of catalog descriptions; writes the vector table."""
    return _embedded(LaunchData(spark, data_dir, workspace)).select("product_id", "vector")


def sync_description_embeddings(spark: SparkSession, data_dir: str,
                                workspace: Workspace | None = None) -> DataFrame:
    """Vector table refreshed after the change feed, embedding only changed descriptions.

    Starts from the newest stored vectors; only the first run ever embeds the
    whole catalog. Writes a new snapshot.
    """
    d = LaunchData(spark, data_dir, workspace)
    stored = _read_or_none(d.ws, "description_embeddings_synced")
    if stored is None:
        stored = _read_or_none(d.ws, "description_embeddings")
    if stored is None:
        stored = _embedded(d)
    new = catalog.apply_feed(d.t.product_catalog, d.t.catalog_feed)
    refreshed = embedding.refresh_embeddings(stored, new)
    return d.ws.write(refreshed, "description_embeddings_synced").select("product_id", "vector")
