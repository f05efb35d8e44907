"""Historical archive jobs over a table folder.

``historical_archive`` is the batch job: it picks the pending feeds from
the catalog, checks that each has the core timetable tables, writes the
stop, hop and route layers and the stop frequencies of the feeds that
pass (partitioned by run, year and operator), and stores the updated
catalog as a new snapshot.  A later run with the same ``state_root``
reads that snapshot, so it only processes feeds still pending, and a
second full run processes nothing.  A feed that fails is recorded with
its reason and does not stop the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.text import strip_zip
from headway.operators import archive as A
from headway.operators import catalog as C
from headway.operators import history as H
from headway.operators import reach
from headway.operators import shapes as G
from headway.operators.counties import county_service
from headway.plans.timetable import Timetable
from headway.session import new_run_folder, stored
from headway.sinks.snapshots import read_latest, write_snapshot
from headway.sources.tables import GTFS_TABLES, Feeds, read_table

STATUS_COLUMNS = [
    "index",
    "filename",
    "year",
    "operator",
    "source",
    "processed",
    "stops_processed",
    "succeeded",
    "error_message",
    "stops_count",
    "hops_count",
]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in GTFS_TABLES}


def stop_layer(spark: SparkSession, root: str) -> DataFrame:
    """Stop points of every feed with visit and route counts."""
    f = Feeds.read(spark, root)
    return A.stop_layer(f.stops, f.stop_times, f.trips)


def hop_layer(spark: SparkSession, root: str) -> DataFrame:
    """Directed stop-to-stop hops with trip counts and lengths."""
    f = Feeds.read(spark, root)
    return A.hop_layer(f.stop_times, f.stops)


def service_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates each service of each feed runs."""
    return A.service_dates(read_table(spark, root, "calendar"))


def stop_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Departures, first, last and busiest hour per stop and service date."""
    f = Feeds.read(spark, root)
    return A.stop_frequencies(f.stop_times, f.trips, f.calendar)


def shape_lines(spark: SparkSession, root: str) -> DataFrame:
    """One ordered line per shape with point count and length."""
    return G.shape_lines(read_table(spark, root, "shapes"))


def route_layer(spark: SparkSession, root: str) -> DataFrame:
    """One multi-line per route from the shapes its trips use."""
    f = Feeds.read(spark, root)
    return G.route_layer(f.routes, f.trips, G.shape_lines(f.shapes))


def interpolate_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Blank visit times filled by linear interpolation within each trip."""
    return A.interpolate_stop_times(read_table(spark, root, "stop_times"))


def validate_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per feed counts of the problems a lenient load reports."""
    return A.validate_feeds(read_table(spark, root, "feed_catalog"), _tables(spark, root))


def load_gtfs_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write typed, feed-partitioned timetable tables and return per-feed row counts.

    Ids stay text, times become unwrapped seconds (malformed ones null) and
    calendar dates become dates; each table is written under
    ``out_root/<table>`` partitioned by ``feed_id``.  Nothing is parsed
    in a way that can fail, so one bad feed cannot stop the load.
    """
    tables = _tables(spark, root)
    target = out_root or new_run_folder(spark, "typed_feeds")
    for name, df in A.typed_tables(tables).items():
        df.hint("rebalance", "feed_id").write.mode("overwrite").partitionBy("feed_id").parquet(f"{target}/{name}")
    return A.table_row_counts(tables)


def operator_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Routes added and removed and weekday trips between consecutive feeds of an operator."""
    t = _tables(spark, root)
    ids = A.feeds_with_rows({k: t[k] for k in A.CORE_TABLES})
    return H.operator_snapshot_changes(read_table(spark, root, "feed_catalog"), ids, t["routes"], t["trips"], t["calendar"])


def qualifying_routes_by_operator_year(spark: SparkSession, root: str) -> DataFrame:
    """Per operator and year: feeds, peak bus routes, qualifying routes and share."""
    tt = Timetable.read(spark, root)
    t = _tables(spark, root)
    ids = A.feeds_with_rows({k: t[k] for k in A.CORE_TABLES})
    return H.qualifying_routes_by_operator_year(
        read_table(spark, root, "feed_catalog"), ids, tt.pattern_headways, tt.qualifying_routes
    )


def weekday_service_by_operator_year(spark: SparkSession, root: str) -> DataFrame:
    """Per operator and year: weekday trips, visits and served stops."""
    t = _tables(spark, root)
    return H.weekday_service_by_operator_year(
        read_table(spark, root, "feed_catalog"), t["stop_times"], t["trips"], t["calendar"]
    )


def archive_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Service days and longest gap of every operator and calendar year."""
    return H.archive_coverage(read_table(spark, root, "feed_catalog"), service_dates(spark, root))


def county_service_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Operators, served stops and weekday visits of every county and year."""
    t = _tables(spark, root)
    feeds = C.first_feed_per_operator_year(read_table(spark, root, "feed_catalog")).where(F.col("filename").endswith(".zip"))
    named = feeds.select(strip_zip("filename").alias("feed_id"), "operator", "year")
    return county_service(named, t["stop_times"], t["trips"], t["calendar"], t["stops"], read_table(spark, root, "counties"))


def reachable_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops reached within an hour on a weekday morning from each feed's busiest stop."""
    f = Feeds.read(spark, root)
    return reach.reachable_stops(f.stop_times, f.trips, f.calendar, f.stops)


def feed_outcomes(pending: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Success flag and reason per pending feed: the first core table without rows fails it."""
    out = pending.select("index", "feed_id")
    for name in A.CORE_TABLES:
        present = tables[name].select("feed_id").distinct().withColumn(f"has_{name}", F.lit(True))
        out = out.join(present, "feed_id", "left")
    reason = None
    for name in A.CORE_TABLES:
        cond = F.col(f"has_{name}").isNull()
        reason = F.when(cond, F.lit(f"missing {name}")) if reason is None else reason.when(cond, F.lit(f"missing {name}"))
    return out.select("index", "feed_id", reason.alias("error_message")).withColumn(
        "succeeded", F.col("error_message").isNull()
    )


def _run_folder(spark: SparkSession, layer_root: str, run_id: str) -> tuple[str, bool]:
    """The folder of a run's layer and whether it is finished; an unfinished one is left and a new one named."""
    attempt = 0
    while True:
        path = f"{layer_root}/run_id={run_id}" + (f"_{attempt}" if attempt else "")
        if _exists(spark, f"{path}/_SUCCESS") or not _exists(spark, path):
            return path, _exists(spark, path)
        attempt += 1


def tables_of_feeds(tables: dict[str, DataFrame], feeds: DataFrame) -> dict[str, DataFrame]:
    """The rows of the given feeds in every table.

    A feed is one row beside its very many visits, so the feeds are sent to the
    tables.  A shuffle by feed would bring all visits of the largest one into one task.
    """
    ids = F.broadcast(feeds.select("feed_id"))
    return {name: df.join(ids, "feed_id", "left_semi") for name, df in tables.items()}


def archive_feeds(spark: SparkSession, pending: DataFrame, tables: dict[str, DataFrame], state_root: str) -> DataFrame:
    """Write the layers of the given pending feeds and return their status rows.

    Returns (index, succeeded, error_message, stops_count, hops_count)
    for every pending row.  Layers of feeds that pass the check are written
    under ``state_root/layers/<layer>`` partitioned by run, year and operator;
    counts are read back from what was written.  The run is named after its
    feeds: when one stopped before its status was saved, the next call finds
    the finished layers and writes only the missing ones.
    """
    outcomes = stored(feed_outcomes(pending, tables), "feed-outcomes")
    done = outcomes.where("succeeded").join(pending.select("index", "year", "operator"), "index")
    feed_keys = F.broadcast(done.select("feed_id", "year", "operator"))
    run_id = pending.select(F.sha2(F.concat_ws(",", F.sort_array(F.collect_list("index"))), 256)).first()[0][:12]

    f = Feeds(**tables_of_feeds(tables, feed_keys))
    layers = {
        "stops": A.stop_layer(f.stops, f.stop_times, f.trips),
        "hops": A.hop_layer(f.stop_times, f.stops),
        "routes": G.route_layer(f.routes, f.trips, G.shape_lines(f.shapes)),
        "frequencies": A.stop_frequencies(f.stop_times, f.trips, f.calendar),
    }
    schemas, folders = {}, {}
    for name, layer in layers.items():
        out = layer.join(feed_keys, "feed_id").withColumn("run_id", F.lit(run_id))
        schemas[name] = out.schema
        folders[name], finished = _run_folder(spark, f"{state_root}/layers/{name}", run_id)
        if not finished:
            # Few files for each operator-year: rows are gathered by folder, and only large folders are split.
            gathered = out.drop("run_id").hint("rebalance", "year", "operator")
            gathered.write.partitionBy("year", "operator").parquet(folders[name])
    counts = None
    for name, col in (("stops", "stops_count"), ("hops", "hops_count")):
        written = spark.read.schema(schemas[name]).option("basePath", f"{state_root}/layers/{name}").parquet(folders[name])
        # A feed pending in two operator-years lies in both folders; each copy is the whole layer.
        copies = written.groupBy("feed_id", "year", "operator").agg(F.count(F.lit(1)).alias(col))
        c = copies.groupBy("feed_id").agg(F.max(col).alias(col))
        counts = c if counts is None else counts.join(c, "feed_id", "full")
    return outcomes.join(counts, "feed_id", "left").select(
        "index",
        "succeeded",
        F.coalesce("error_message", F.lit("")).alias("error_message"),
        F.when(F.col("succeeded"), F.coalesce("stops_count", F.lit(0))).cast("bigint").alias("stops_count"),
        F.when(F.col("succeeded"), F.coalesce("hops_count", F.lit(0))).cast("bigint").alias("hops_count"),
    )


def apply_status(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """The catalog with the status of the feeds just tried, which count as processed even if they failed."""
    merged = catalog.join(status, "index", "left")
    tried = F.col("succeeded").isNotNull()
    return merged.select(
        "index",
        "filename",
        "year",
        "date_exported",
        "operator",
        "pathname",
        "source",
        "s3pathname",
        F.when(tried, F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        F.when(tried, F.lit(1)).otherwise(F.col("stops_processed")).cast("int").alias("stops_processed"),
        "succeeded",
        "error_message",
        "stops_count",
        "hops_count",
    )


def historical_archive(
    spark: SparkSession,
    root: str,
    state_root: str | None = None,
    sources: Sequence[str] | None = None,
    skip_years: Sequence[int] = (),
) -> DataFrame:
    """Archive the layers of every pending feed and return the catalog with this run's status.

    ``state_root`` holds the catalog snapshots and the written layers; a
    fresh folder under the session's shared work root is used when it is
    not given.
    """
    state_root = state_root or new_run_folder(spark, "historical_archive")
    catalog = read_latest(spark, f"{state_root}/catalog")
    if catalog is None:
        catalog = read_table(spark, root, "feed_catalog")
    catalog = catalog.select(*C.CATALOG_COLUMNS)
    pending = C.pending_feeds(catalog, sources, skip_years)
    status = archive_feeds(spark, pending, _tables(spark, root), state_root)
    updated = apply_status(catalog, status)
    snapshot = spark.read.parquet(write_snapshot(updated, f"{state_root}/catalog"))
    return snapshot.select(*STATUS_COLUMNS)
