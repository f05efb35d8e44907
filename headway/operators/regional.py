"""One timetable for the region from the latest feed of every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.times import clock_text, service_seconds
from headway.operators.catalog import catalog_feed_keys

# The columns of each table that name something within one feed.
FEED_IDS = {
    "trips": ["route_id", "service_id", "trip_id", "shape_id", "block_id"],
    "routes": ["route_id"],
    "stops": ["stop_id", "zone_id"],
    "calendar": ["service_id"],
}


def latest_feeds(catalog: DataFrame, stop_times: DataFrame) -> DataFrame:
    """``feed_id`` and ``operator`` of each operator's latest feed that has visits."""
    loaded = catalog_feed_keys(catalog).join(stop_times.select("feed_id").distinct(), "feed_id", "left_semi")
    latest = F.max_by("feed_id", F.struct("year", "date_exported", "index"))
    return loaded.groupBy("operator").agg(latest.alias("feed_id"))


def regional_id(name: str) -> Column:
    """An id with its operator in front, unique in the region."""
    return F.concat("operator", F.lit(":"), name).alias(name)


def regional_table(table: DataFrame, feeds: DataFrame, ids: list[str]) -> DataFrame:
    """The distinct rows of the chosen feeds with regional ids."""
    rows = table.join(feeds, "feed_id")
    return rows.select(*[regional_id(c) if c in ids else c for c in table.columns if c != "feed_id"]).distinct()


def regional_visits(
    feeds: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Distinct visits of the chosen feeds with regional ids.

    ``missing`` names the first of trip, route and stop that a visit lacks,
    and is null for complete ones.
    """
    visits = stop_times.join(feeds, "feed_id").select(
        "feed_id", "operator", "trip_id", "stop_id", "stop_sequence",
        *[clock_text(service_seconds(c)).alias(c) for c in ("arrival_time", "departure_time")],
    ).distinct()
    known_trips = trips.select("feed_id", "trip_id", "route_id", "service_id", F.lit(True).alias("has_trip")).distinct()
    known_routes = routes.select("feed_id", "route_id", F.lit(True).alias("has_route")).distinct()
    known_stops = stops.select("feed_id", "stop_id", F.lit(True).alias("has_stop")).distinct()
    joined = (
        visits.join(known_trips, ["feed_id", "trip_id"], "left").join(known_routes, ["feed_id", "route_id"], "left")
        .join(known_stops, ["feed_id", "stop_id"], "left")
    )
    missing = F.when(F.col("has_trip").isNull(), "trip").when(F.col("has_route").isNull(), "route").when(
        F.col("has_stop").isNull(), "stop"
    )
    return joined.select(
        "operator", *map(regional_id, ("route_id", "service_id", "trip_id", "stop_id")), "stop_sequence",
        "arrival_time", "departure_time", missing.alias("missing"),
    )
