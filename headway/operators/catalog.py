"""The feed catalog: which archived feeds exist, where they came from, what to process.

The catalog has one row per archive file (``index`` is its position in
file order).  Listing responses from an archive exchange add new rows;
the archive job picks the first feed of each operator and year that is
not yet processed.  The operator registry is a small fixed dimension, so
its crosswalk is broadcast; catalog and listings grow with the archive
and are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.text import null_if_sentinel, strip_blanks, strip_zip

CATALOG_COLUMNS = [
    "index",
    "filename",
    "year",
    "date_exported",
    "operator",
    "pathname",
    "source",
    "s3pathname",
    "processed",
    "stops_processed",
]

REGISTRY_TEXT = [
    "org_id",
    "name",
    "short_name",
    "primary_mode",
    "other_modes",
    "siri_operator_ref",
    "website",
    "time_zone",
    "dataexchange_id",
]

LISTING_SOURCE = "gtfs_data_exchange"


def operator_registry(operators: DataFrame) -> DataFrame:
    """One row per operator with trimmed text and missing-value words read as null."""
    return operators.select("private_code", *[null_if_sentinel(c).alias(c) for c in REGISTRY_TEXT])


def operator_crosswalk(operators: DataFrame) -> DataFrame:
    """Exchange agency id to operator code, for operators that have a mapping."""
    mapped = F.col("dataexchange_id").isNotNull() & (strip_blanks("dataexchange_id") != "")
    return operators.where(mapped).select(F.col("private_code").alias("operator"), "dataexchange_id")


def flatten_feed_listings(listings: DataFrame) -> DataFrame:
    """One row per archive listed in each saved listing response."""
    return listings.select("response_id", "agency_key", "fetched_at", F.inline(F.col("data.datafiles")))


def listings_to_catalog(listings: DataFrame, operators: DataFrame, tz: str = "UTC") -> DataFrame:
    """Catalog rows for archives listed by agencies that map to an operator.

    ``date_added`` (epoch seconds) is truncated to whole seconds and read in
    ``tz`` to give the export date and year.  Repeated listings are kept.
    """
    flat = flatten_feed_listings(listings)
    xwalk = F.broadcast(operator_crosswalk(operators))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("SECOND", F.floor("date_added"), epoch)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return flat.join(xwalk, flat["agency_key"] == xwalk["dataexchange_id"]).select(
        "filename",
        F.year(local).cast("int").alias("year"),
        F.date_format(local, "yyyy.MM.dd").alias("date_exported"),
        "operator",
        F.col("file_url").alias("pathname"),
        F.lit(LISTING_SOURCE).alias("source"),
    )


def append_new_archives(catalog: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The catalog unchanged plus listed archives it does not name yet.

    Every repeated listing of a new archive is appended, as the listing
    source gives no way to tell repeats apart.  New rows get default status
    and fresh indexes above every existing one, assigned per partition
    without moving rows to one task.
    """
    known = catalog.select("filename").distinct()
    fresh = new_rows.join(known, "filename", "left_anti")
    top = catalog.select(F.coalesce(F.max("index"), F.lit(-1)).alias("m")).scalar()
    appended = fresh.select(
        (top + 1 + F.monotonically_increasing_id()).cast("bigint").alias("index"),
        "filename",
        "year",
        "date_exported",
        "operator",
        "pathname",
        "source",
        F.lit(None).cast("string").alias("s3pathname"),
        F.lit(False).alias("processed"),
        F.lit(0).cast("int").alias("stops_processed"),
    )
    return catalog.select(*CATALOG_COLUMNS).unionByName(appended)


def first_feed_per_operator_year(catalog: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` catalog rows with the least index in each operator and year."""
    if k == 1:
        first = catalog.groupBy("operator", "year").agg(F.min(F.struct(*CATALOG_COLUMNS)).alias("r"))
        return first.select(*[F.col(f"r.{c}").alias(c) for c in CATALOG_COLUMNS])
    w = Window.partitionBy("operator", "year").orderBy("index")
    return (
        catalog.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") <= k)
        .select(*CATALOG_COLUMNS)
    )


def pending_feeds(
    catalog: DataFrame,
    sources: Sequence[str] | None = None,
    skip_years: Sequence[int] = (),
) -> DataFrame:
    """Feeds to archive now: first of their operator and year, not yet processed.

    Selection happens before the filters, so an operator-year whose first
    feed is already processed contributes nothing.
    """
    first = first_feed_per_operator_year(catalog)
    cond = F.col("stops_processed") == 0
    if sources is not None:
        cond = cond & F.col("source").isin(*sources)
    if skip_years:
        cond = cond & ~F.col("year").isin(*skip_years)
    return first.where(F.coalesce(cond, F.lit(False))).select(
        "index",
        strip_zip("filename").alias("feed_id"),
        "filename",
        "year",
        "date_exported",
        "operator",
        "source",
        "s3pathname",
    )


def feed_paths(catalog: DataFrame) -> DataFrame:
    """Feed id, archive base name, output folder and storage path of each catalog row."""
    s3 = F.col("s3pathname")
    return catalog.select(
        "index",
        strip_zip("filename").alias("feed_id"),
        F.substring_index("pathname", "/", -1).alias("base_name"),
        F.concat_ws("/", F.col("year").cast("string"), "operator", "date_exported", "source").alias("output_prefix"),
        F.when(s3.isNull() | s3.isin("", "NA", "na"), F.lit(None).cast("string")).otherwise(s3).alias("s3"),
    )


def catalog_feed_keys(catalog: DataFrame) -> DataFrame:
    """Operator, year, export date and index of each feed, from its least-index catalog row."""
    keyed = catalog.where(F.col("filename").endswith(".zip")).select(
        strip_zip("filename").alias("feed_id"),
        F.struct("index", "operator", "year", "date_exported").alias("r"),
    )
    return keyed.groupBy("feed_id").agg(F.min("r").alias("r")).select(
        "feed_id", "r.operator", "r.year", "r.date_exported", "r.index"
    )
