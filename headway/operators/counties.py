"""Which county a stop lies in, and the weekday service of each county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.archive import visits_by_trip
from headway.operators.layers import county_polygons
from headway.operators.schedule import weekday_calendar

# Height in degrees of the strips in which points meet county edges.
STRIP = 0.01


def counties_of_points(points: DataFrame, counties: DataFrame) -> DataFrame:
    """``county_fip`` of every distinct (lon, lat); points outside all counties have none.

    A point lies inside when a line to its east crosses the county's rings an
    odd number of times, which leaves holes out.  Points meet only edges that
    pass through their strip of latitude.
    """
    places = points.select("lon", "lat").distinct()
    rings = county_polygons(counties).select("county_fip", F.explode(F.flatten("polys")).alias("ring"))
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    corner = lambda p, n: F.struct(F.get(p, F.lit(0)).alias("lon"), F.get(p, F.lit(1)).alias("lat")).alias(n)
    edges = rings.select("county_fip", F.explode(F.zip_with("ring", following, lambda p, q: F.struct(corner(p, "a"), corner(q, "b")))).alias("e"))
    strip = lambda lat: F.floor(lat / STRIP)
    edges = edges.select("county_fip", "e.*").where("a.lat != b.lat").select("*", F.explode(
        F.sequence(strip(F.least("a.lat", "b.lat")), strip(F.greatest("a.lat", "b.lat")))
    ).alias("strip"))
    crosses = (F.col("a.lat") > F.col("lat")) != (F.col("b.lat") > F.col("lat"))
    at = F.col("a.lon") + (F.col("lat") - F.col("a.lat")) * (F.col("b.lon") - F.col("a.lon")) / (F.col("b.lat") - F.col("a.lat"))
    inside = places.withColumn("strip", strip(F.col("lat"))).join(edges, "strip").where(crosses & (at > F.col("lon"))).groupBy(
        "lon", "lat", "county_fip"
    ).agg(F.count("*").alias("n")).where("n % 2 = 1")
    return places.join(inside.drop("n"), ["lon", "lat"], "left")


def county_service(
    feeds: DataFrame, stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, stops: DataFrame, counties: DataFrame
) -> DataFrame:
    """Operators, served stops and weekday visits of every year and county.

    ``feeds`` names each year's feeds (feed_id, operator, year).  Visits at
    stops outside every county form a row without county.  A stop with two
    positions counts in both, but only once in one county.
    """
    services = weekday_calendar(calendar).select("feed_id", "service_id")
    weekday = trips.join(services, ["feed_id", "service_id"], "left_semi").select("feed_id", "trip_id")
    counted = stop_times.join(feeds.select("feed_id"), "feed_id", "left_semi")
    visits = visits_by_trip(counted).join(weekday, ["feed_id", "trip_id"], "left_semi").groupBy("feed_id", "stop_id").agg(
        F.count("*").alias("visits")
    )
    placed = stops.where("stop_lon is not null and stop_lat is not null").select(
        "feed_id", "stop_id", F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat")
    )
    located = placed.join(counties_of_points(placed, counties), ["lon", "lat"]).select("feed_id", "stop_id", "county_fip").distinct()
    served = visits.join(located, ["feed_id", "stop_id"]).join(feeds, "feed_id")
    # A feed may stand for two operators in one year: its visits count once, its operators both.
    once = served.groupBy("year", "county_fip", "feed_id", "stop_id").agg(
        F.first("visits").alias("visits"), F.collect_set("operator").alias("operators")
    )
    totals = once.groupBy("year", "county_fip").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("operators")))).cast("long").alias("operators"),
        F.count("*").alias("stops_served"), F.sum("visits").alias("weekday_visits"),
    )
    names = counties.select("county_fip", "county_name")
    return totals.join(names, "county_fip", "left").select(
        "year", "county_fip", "county_name", "operators", "stops_served", "weekday_visits"
    )
