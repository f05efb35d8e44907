"""Feed catalog jobs over a table folder (``feed_catalog``, ``feed_listings``, ``operators``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import catalog as C
from headway.session import checkpoint_root
from headway.sinks.snapshots import write_snapshot
from headway.sources.tables import read_table


def operator_registry(spark: SparkSession, root: str) -> DataFrame:
    """The operator registry with trimmed text and missing-value words as null."""
    return C.operator_registry(read_table(spark, root, "operators"))


def operator_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Exchange agency ids mapped to operator codes."""
    return C.operator_crosswalk(read_table(spark, root, "operators"))


def flatten_feed_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive listed in the saved listing responses."""
    return C.flatten_feed_listings(read_table(spark, root, "feed_listings"))


def listings_to_catalog(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Catalog rows for listed archives of mapped agencies."""
    return C.listings_to_catalog(read_table(spark, root, "feed_listings"), read_table(spark, root, "operators"), tz)


def refresh_feed_catalog(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Append newly listed archives to the catalog and store the result as a new snapshot.

    The new version is written under ``catalog_root`` (by default the
    session's shared work folder); earlier versions stay readable.  The
    returned DataFrame reads the snapshot just written.
    """
    catalog = read_table(spark, root, "feed_catalog")
    new_rows = C.listings_to_catalog(read_table(spark, root, "feed_listings"), read_table(spark, root, "operators"))
    refreshed = C.append_new_archives(catalog, new_rows)
    target = catalog_root or f"{checkpoint_root(spark)}/feed_catalog"
    return spark.read.parquet(write_snapshot(refreshed, target))


def first_feed_per_operator_year(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The first catalog row of each operator and year, in file order."""
    return C.first_feed_per_operator_year(read_table(spark, root, "feed_catalog"), k)


def pending_feeds(spark: SparkSession, root: str, sources=None, skip_years=()) -> DataFrame:
    """Catalog rows the archive job should process now."""
    return C.pending_feeds(read_table(spark, root, "feed_catalog"), sources, skip_years)


def feed_paths(spark: SparkSession, root: str) -> DataFrame:
    """Feed id, base name, output folder and storage path per catalog row."""
    return C.feed_paths(read_table(spark, root, "feed_catalog"))
