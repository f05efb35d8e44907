"""Reconciliation between two computations of the same result.

Pattern ids from the per-feed stop table are compared with those of the
all-operator review table (whose ids carry direction names), both ways;
mean headways and trips are set side by side; route lines are compared with
those of a street-network solver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import project
from headway.functions.text import direction_name, feed_agency
from headway.operators.schedule import weekday_calendar
from headway.operators.shapes import shape_lines
from headway.sources.tables import GTFS_TABLES, Feeds


# Stands between a feed's id and its own ids in the tables of one merged feed.
_JOINT = "\x1f"
_SCOPED_IDS = ("trip_id", "stop_id", "route_id", "service_id")


def one_merged_feed(feeds: Feeds) -> Feeds:
    """All feeds as a single one whose ids carry the feed they come from."""

    def merged(table: DataFrame) -> DataFrame:
        scoped = {c: F.concat("feed_id", F.lit(_JOINT), c) for c in _SCOPED_IDS if c in table.columns}
        if "agency_id" in table.columns:
            scoped["agency_id"] = F.coalesce("agency_id", feed_agency("feed_id"))
        return table.withColumns({**scoped, "feed_id": F.lit("all")})

    tables = {t: merged(feeds.table(t)) for t in GTFS_TABLES if t != "shapes"}
    return Feeds(**tables, shapes=feeds.shapes)


def in_own_feeds(review: DataFrame) -> DataFrame:
    """Review rows of the merged feed under the feed and route id that they came with."""
    feed = F.substring_index("route_id", _JOINT, 1)
    return review.withColumns({
        "feed_id": feed, "route_id": F.substring_index("route_id", _JOINT, -1),
        "route_pattern_id": F.replace("route_pattern_id", F.concat(feed, F.lit(_JOINT)), F.lit("")),
    })


def direction_ids_in_key(key):
    """Turn direction names at the end of a ``agency-route-direction`` key back into 0 and 1."""
    return F.regexp_replace(F.regexp_replace(key, r"-Outbound$", "-0"), r"-Inbound$", "-1")


def pattern_id_sides(by_feed_rows: DataFrame, all_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pattern_id, headway, total_trips) rows of each side, ids as ``feed_id/agency-route-direction``."""
    a = by_feed_rows.select(
        F.concat_ws("/", "feed_id", "route_pattern_id").alias("pattern_id"), "headway", "total_trips"
    )
    b = all_rows.select(
        F.concat_ws("/", "feed_id", direction_ids_in_key(F.col("route_pattern_id"))).alias("pattern_id"),
        "headway",
        "total_trips",
    )
    return a, b


def diff_pattern_ids(by_feed: DataFrame, all_feeds: DataFrame) -> DataFrame:
    """Pattern ids present on one side only, with the side that has them."""
    a = by_feed.select("pattern_id").distinct()
    b = all_feeds.select("pattern_id").distinct()
    only_a = a.join(b, "pattern_id", "left_anti").select(F.lit("by_feed").alias("side"), "pattern_id")
    only_b = b.join(a, "pattern_id", "left_anti").select(F.lit("all").alias("side"), "pattern_id")
    return only_a.unionByName(only_b)


def compare_pattern_metrics(by_feed: DataFrame, all_feeds: DataFrame) -> DataFrame:
    """Mean headway and trips per pattern id on each side, for ids on both sides."""
    a = by_feed.groupBy("pattern_id").agg(
        F.avg("headway").alias("headway_by_feed"), F.avg("total_trips").alias("trips_by_feed")
    )
    b = all_feeds.groupBy("pattern_id").agg(F.avg("headway").alias("headway_all"), F.avg("total_trips").alias("trips_all"))
    return a.join(b, "pattern_id").select("pattern_id", "headway_by_feed", "headway_all", "trips_by_feed", "trips_all")


LINE_KEY = ["feed_id", "agency", "route_id", "direction"]
LINE_COLUMNS = [*LINE_KEY, "trip_headsign", "solved_id", "length_m"]


def timetable_route_lines(patterns: DataFrame, trips: DataFrame, calendar: DataFrame, shapes: DataFrame) -> DataFrame:
    """One line per route and direction of ``patterns`` with weekday shapes, and their total length."""
    services = weekday_calendar(calendar).select("feed_id", "service_id")
    used = (
        trips.join(services, ["feed_id", "service_id"], "left_semi")
        .select("feed_id", "route_id", "direction_id", "shape_id").distinct()
        .join(shape_lines(shapes).select("feed_id", "shape_id", "length_m"), ["feed_id", "shape_id"])
        .groupBy("feed_id", "route_id", "direction_id").agg(F.sum("length_m").alias("length_m"))
    )
    lines = patterns.select("feed_id", "agency", "route_id", "direction_id").distinct().alias("p").join(
        used.alias("u"),
        (F.col("p.feed_id") == F.col("u.feed_id")) & (F.col("p.route_id") == F.col("u.route_id"))
        & F.col("p.direction_id").eqNullSafe(F.col("u.direction_id")),
    )
    return lines.select(
        "p.feed_id", "p.agency", "p.route_id", direction_name("p.direction_id").alias("direction"),
        F.lit(None).cast("string").alias("trip_headsign"), F.lit(None).cast("bigint").alias("solved_id"), "u.length_m",
    )


def solved_route_lines(solved: DataFrame) -> DataFrame:
    """The solver's lines with their length along the points."""
    x, y = project("point.lon", "point.lat")
    points = solved.select("solved_id", F.posexplode("points").alias("at", "point")).select(
        "solved_id", "at", x.alias("x"), y.alias("y")
    )
    along = Window.partitionBy("solved_id").orderBy("at")
    step = F.hypot(F.col("x") - F.lag("x").over(along), F.col("y") - F.lag("y").over(along))
    lengths = points.withColumn("step", step).groupBy("solved_id").agg(F.coalesce(F.sum("step"), F.lit(0.0)).alias("length_m"))
    return solved.join(lengths, "solved_id", "left").select(*LINE_COLUMNS).fillna(0.0, ["length_m"])


def unmatched_lines(lines: DataFrame, others: DataFrame) -> DataFrame:
    """The lines whose feed, agency, route and direction no other line has; nulls match nulls."""
    known = others.select(*[F.col(c).alias(f"other_{c}") for c in LINE_KEY]).distinct()
    same = F.lit(True)
    for c in LINE_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"other_{c}"))
    return lines.join(known, same, "left_anti").select(*LINE_COLUMNS)
