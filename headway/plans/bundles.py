"""Jobs that bring many feeds together: zipped yearly archives and the regional timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import bundles as B
from headway.operators import regional as R
from headway.operators.history import stop_changes
from headway.operators.schedule import route_means
from headway.plans.timetable import Timetable
from headway.session import new_run_folder
from headway.sources.tables import Feeds, read_table


def _unpacked(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The zipped feeds, written once and spread evenly, as one archive may hold a large part of them."""
    feeds = B.unpack_feeds(read_table(spark, root, "yearly_archives"))
    feeds.repartition(*B.FEED_KEY).write.parquet(f"{target}/feeds")
    return spark.read.parquet(f"{target}/feeds")


def _reported(feeds: DataFrame, target: str) -> DataFrame:
    """The feeds, after those that cannot be read have been listed under ``<target>/unreadable``."""
    feeds.where("error is not null").select(*B.FEED_KEY, "year", "error").write.option("header", True).csv(
        f"{target}/unreadable"
    )
    return feeds


def feed_bundles(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every feed of the yearly archives as an input of its own.

    The feeds' bytes are written under ``<out_root>/feeds``; the result lists
    them with a flat name that no other feed has, and the reason where one
    cannot be read.
    """
    flat = F.concat_ws("_", F.col("archive_id").cast("string"), F.replace("feed_path", F.lit("/"), F.lit("_")))
    return _unpacked(spark, root, out_root or new_run_folder(spark, "feed_bundles")).select(
        "archive_id", "year", "feed_path", F.when(F.col("feed_path").isNotNull(), flat).alias("input_name"),
        F.octet_length("feed").cast("bigint").alias("n_bytes"), F.col("error").isNull().alias("readable"), "error",
    )


def zipped_timetables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed visits of all zipped feeds with their trip and stop.

    Archives and feeds that cannot be read are listed as CSV under
    ``<out_root>/unreadable``.
    """
    target = out_root or new_run_folder(spark, "zipped_timetables")
    return B.bundled_visits(_reported(_unpacked(spark, root, target), target))


def archived_route_service(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Peak service of every bus route in the zipped feeds, and whether it qualifies as high-frequency.

    Each feed is opened once; its files are written as typed tables under
    ``<out_root>/<table>``, from which the same rules run as for loaded
    timetables.  Unreadable archives and feeds are listed as CSV under
    ``<out_root>/unreadable`` and change no other feed's rows.
    """
    target = out_root or new_run_folder(spark, "archived_route_service")
    feeds = _reported(_unpacked(spark, root, target), target)
    B.timetable_records(feeds).write.partitionBy("file").parquet(f"{target}/records")
    records = spark.read.schema(
        "archive_id long, feed_path string, fields array<string>, file string"
    ).parquet(f"{target}/records")
    tables = {}
    for name in B.FILE_COLUMNS:
        B.typed_table(records, name).write.parquet(f"{target}/{name}")
        tables[name] = spark.read.parquet(f"{target}/{name}")
    # A route is its feed's, whichever agency runs it.
    tables["routes"] = tables["routes"].withColumn("agency_id", F.lit(""))
    timetable = Timetable(Feeds(**tables))
    qualifying = timetable.qualifying_routes.select("feed_id", "route_id", F.lit(True).alias("qualifies"))
    service = route_means(timetable.pattern_headways).join(qualifying, ["feed_id", "route_id"], "left")
    keys = feeds.where("error is null").select(F.concat_ws("/", *B.FEED_KEY).alias("feed_id"), *B.FEED_KEY, "year").distinct()
    return service.join(keys, "feed_id").select(
        "archive_id", "feed_path", "year", "route_id", "avg_am_headway", "avg_pm_headway", "avg_am_trips", "avg_pm_trips",
        F.coalesce("qualifies", F.lit(False)).alias("qualifies"),
    )


def duplicate_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Zipped feeds that hold the same timetable as one in another folder or yearly archive."""
    target = out_root or new_run_folder(spark, "duplicate_feeds")
    B.feed_contents(_reported(_unpacked(spark, root, target), target)).write.parquet(f"{target}/contents")
    return B.feed_copies(spark.read.parquet(f"{target}/contents"))


def archived_stop_changes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stops that each operator added, dropped, moved or renamed between the years of the zipped archives.

    The stops of every operator and year are written under ``<out_root>/stops``.
    """
    target = out_root or new_run_folder(spark, "archived_stop_changes")
    B.operator_stops(_reported(_unpacked(spark, root, target), target)).write.parquet(f"{target}/stops")
    return stop_changes(spark.read.parquet(f"{target}/stops")).select(
        "operator", "year", "previous_year", "stop_id", "change", "renamed", "moved_m"
    )


def regional_timetable(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The latest timetable of every operator as one feed whose ids do not collide.

    Writes ``stop_times``, ``trips``, ``routes``, ``stops`` and ``calendar``
    under ``<out_root>``, and visits without their trip, route or stop under
    ``<out_root>/quarantine/missing=<what>``.
    """
    target = out_root or new_run_folder(spark, "regional_timetable")
    names = ("stop_times", "trips", "routes", "stops", "calendar")
    tables = {t: read_table(spark, root, t) for t in names}
    R.latest_feeds(read_table(spark, root, "feed_catalog"), tables["stop_times"]).write.parquet(f"{target}/feeds")
    feeds = spark.read.parquet(f"{target}/feeds")
    for name, ids in R.FEED_IDS.items():
        R.regional_table(tables[name], feeds, ids).write.parquet(f"{target}/{name}")
    R.regional_visits(feeds, *[tables[t] for t in names[:4]]).write.parquet(f"{target}/visits")
    visits = spark.read.parquet(f"{target}/visits")
    visits.where("missing is not null").write.partitionBy("missing").parquet(f"{target}/quarantine")
    complete = visits.where("missing is null").drop("missing")
    complete.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence").distinct().write.parquet(
        f"{target}/stop_times"
    )
    return complete
