"""Spatial jobs: projected stops, high-frequency and transfer stops, stations, layers.

Distances are in metres in UTM zone 10N.  Neighbour searches are grid
equi-joins (``headway.operators.proximity``); stop-to-route distances
join each distinct stop point to its route's segments once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import config
from headway.functions.geo import project, with_projection, with_unprojection
from headway.operators import layers as L
from headway.operators import proximity as X
from headway.operators import schedule as S
from headway.operators import shapes as G
from headway.operators.catalog import catalog_feed_keys
from headway.operators.outlines import geojson_polygons
from headway.operators.schedule import ROUTE, weekday_calendar
from headway.plans.timetable import StoredTimetable
from headway.session import new_run_folder
from headway.sources.tables import Feeds, read_table

HF_STOP_COLUMNS = [
    "feed_id", "agency", "route_id", "direction_id", "route_pattern_id", "trip_headsign", "stop_id",
    "stop_sequence", "total_trips", "headway", "period", "tpa_criteria", "stop_lon", "stop_lat", "x", "y",
    "cnt_adjacent_hf_routes", "cnt_adjacent_routes", "lgcl_adjacent_hf_routes", "dst_frm_rte",
]


class Network(StoredTimetable):
    """The timetable chain plus the geometry of weekday route shapes."""

    @cached_property
    def weekday_route_shapes(self) -> DataFrame:
        f = self.feeds
        return G.weekday_route_shapes(f.trips, weekday_calendar(f.calendar))

    @cached_property
    def shape_lines(self) -> DataFrame:
        return G.shape_lines(self.feeds.shapes)

    @cached_property
    def route_segments(self) -> DataFrame:
        return G.route_segment_arrays(self.weekday_route_shapes, G.shape_segments(self.feeds.shapes))

    @cached_property
    def qualifying_shapes(self) -> DataFrame:
        """Distinct weekday shapes (feed_id, route_id, shape_id) of qualifying routes."""
        routes = self.qualifying_routes.select("feed_id", "route_id").distinct()
        return self.weekday_route_shapes.join(routes, ["feed_id", "route_id"], "left_semi")

    @cached_property
    def qualifying_segments(self) -> DataFrame:
        """Projected segments of those shapes; the points of all others are left out before any are projected."""
        wanted = self.qualifying_shapes.select(*G.SHAPE).distinct()
        return G.shape_segments(self.feeds.shapes.join(wanted, G.SHAPE, "left_semi"))

    def high_frequency_stops(self, radius: float = config.TRANSFER_METRES, scope: str = "feed") -> DataFrame:
        rows = (
            self.stops_in_both_periods.join(self.qualifying_routes.select(*ROUTE), ROUTE, "left_semi")
            .where(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull())
        )
        rows = with_projection(rows, "stop_lon", "stop_lat")
        rows = X.other_route_neighbours(rows, radius, scope)
        segments = G.route_segment_arrays(self.qualifying_shapes, self.qualifying_segments)
        rows = X.distance_to_route(rows, segments, config.ROUTE_LINE_BUFFER)
        return rows.withColumn("lgcl_adjacent_hf_routes", F.col("cnt_adjacent_hf_routes") > 0).withColumnRenamed(
            "dist_m", "dst_frm_rte"
        ).select(*HF_STOP_COLUMNS)

    @cached_property
    def transfer_stops(self) -> DataFrame:
        return self.high_frequency_stops().where("lgcl_adjacent_hf_routes")


def stops_projected(spark: SparkSession, root: str) -> DataFrame:
    """All stops with UTM zone 10N coordinates and the coordinates projected back."""
    stops = read_table(spark, root, "stops").where(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull())
    x, y = project("stop_lon", "stop_lat")
    p = stops.select("feed_id", "stop_id", "stop_lon", "stop_lat", x.alias("x"), y.alias("y"))
    return with_unprojection(p, "x", "y", "lon_back", "lat_back")


def high_frequency_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops of qualifying routes served in both peaks, with transfer neighbours and distance from the route."""
    return Network.read(spark, root).high_frequency_stops()


def transfer_stops(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency stops within a fifth of a mile of a high-frequency stop on another route."""
    return Network.read(spark, root).transfer_stops


def hf_stops_wkt(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency stops as a flat table with a WKT point."""
    hf = Network.read(spark, root).high_frequency_stops()
    return hf.select("feed_id", "stop_id", "route_id", "period", L.point_wkt("stop_lon", "stop_lat").alias("wkt"))


def stop_route_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every stop a route serves on weekdays to that route's weekday shapes."""
    net = Network.read(spark, root)
    f = net.feeds
    wk_trips = f.trips.join(
        weekday_calendar(f.calendar).select("feed_id", "service_id").distinct(), ["feed_id", "service_id"], "left_semi"
    ).select("feed_id", "trip_id", "route_id").distinct()
    served = f.stop_times.select("feed_id", "trip_id", "stop_id").distinct().join(wk_trips, ["feed_id", "trip_id"])
    served = served.select("feed_id", "route_id", "stop_id").distinct()
    located = served.join(
        f.stops.where(F.col("stop_lon").isNotNull() & F.col("stop_lat").isNotNull()).select(
            "feed_id", "stop_id", "stop_lon", "stop_lat"
        ),
        ["feed_id", "stop_id"],
    )
    located = with_projection(located, "stop_lon", "stop_lat")
    out = X.distance_to_route(located, net.route_segments, config.ROUTE_LINE_BUFFER)
    return out.select("feed_id", "route_id", "stop_id", "stop_lon", "stop_lat", "n_shapes", "dist_m")


def qualifying_route_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Weekday shapes of qualifying routes with the routes' AM and PM statistics."""
    net = Network.read(spark, root)
    q = net.qualifying_routes
    return (
        q.join(net.weekday_route_shapes, ["feed_id", "route_id"])
        .join(net.shape_lines, ["feed_id", "shape_id"])
        .select(
            "feed_id", "agency", "route_id", "shape_id", "avg_am_headway", "avg_pm_headway", "avg_am_trips",
            "avg_pm_trips", "points", "length_m",
        )
    )


def eligible_stations(spark: SparkSession, root: str) -> DataFrame:
    """Non-bus stations that count toward priority areas."""
    return L.eligible_stations(read_table(spark, root, "stations"))


def flag_systems(spark: SparkSession, root: str) -> DataFrame:
    """One-hot system flags on eligible stations."""
    return L.flag_systems(L.eligible_stations(read_table(spark, root, "stations")))


def major_stops_of(transfer: DataFrame, stations: DataFrame) -> DataFrame:
    """Union of high-frequency transfer bus stops and eligible stations in one point layer."""
    bus = transfer.select(
        F.col("agency").alias("agency_id"),
        "route_id",
        F.col("route_pattern_id").alias("agency_stop_id"),
        F.col("stop_id").alias("stop_name_or_id"),
        F.lit("Bus").alias("system_type"),
        F.lit("Existing/Built").alias("project_status"),
        F.lit(None).cast("string").alias("project_description"),
        F.lit(None).cast("string").alias("stop_description"),
        F.col("headway").alias("bus_headway"),
        F.col("period").alias("bus_peak_period"),
        F.col("trip_headsign").alias("bus_headsign"),
        F.col("total_trips").alias("bus_total_trips"),
        F.col("direction_id").alias("bus_direction_id"),
        F.col("stop_lon").alias("lon"),
        F.col("stop_lat").alias("lat"),
    )
    elig = L.eligible_stations(stations)
    st = stations.select("station_key", "route_id", "agency_stop_id", "project_description", "stop_description")
    rail = elig.join(st, "station_key").select(
        "agency_id",
        "route_id",
        "agency_stop_id",
        F.col("stop_name").alias("stop_name_or_id"),
        F.col("system").alias("system_type"),
        F.col("status_clean").alias("project_status"),
        "project_description",
        "stop_description",
        F.lit(None).cast("int").alias("bus_headway"),
        F.lit(None).cast("string").alias("bus_peak_period"),
        F.lit(None).cast("string").alias("bus_headsign"),
        F.lit(None).cast("bigint").alias("bus_total_trips"),
        F.lit(None).cast("int").alias("bus_direction_id"),
        "lon",
        "lat",
    )
    return bus.unionByName(rail)


def _disc_rings(stops: DataFrame, radius: float, sides: int) -> DataFrame:
    """Located stops with projected ``x``, ``y`` and the ``ring`` around them."""
    located = with_projection(stops.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "lon", "lat")
    return located.withColumn("ring", L.disc_ring(F.col("x"), F.col("y"), radius, sides))


def _write_features(rows: DataFrame, geometry: Column, path: str) -> None:
    """Write one GeoJSON feature a line: ``geometry`` is GeoJSON text, all other columns are properties."""
    properties = F.struct(*[c for c in rows.columns if c not in ("lon", "lat", "geometry", "key")])
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), F.to_json(properties), F.lit("}")
    )
    rows.select(feature.alias("value")).write.mode("overwrite").text(path)


def write_major_stop_layers(
    stops: DataFrame, target: str, radius: float = config.HALF_MILE, sides: int = config.RING_SIDES
) -> None:
    """Write located stops as GeoJSON points, and the discs around them as GeoJSON polygons.

    Both layers hold one feature a line, in longitude and latitude.  Stops at
    the same place share the work for their disc.
    """
    point = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    located = stops.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    _write_features(located, F.to_json(point), f"{target}/points")
    # A place is a few bytes but its disc is much work, so places are spread however small they are together.
    tasks = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = _disc_rings(located.select("lon", "lat").repartition(tasks, "lon", "lat").distinct(), radius, sides)
    rings = places.select(F.struct("lon", "lat").alias("key"), F.lit(0).alias("place"), F.col("ring").alias("points"))
    discs = located.withColumn("key", F.struct("lon", "lat")).join(geojson_polygons(rings), "key")
    _write_features(discs, F.col("geometry"), f"{target}/discs")


def major_stops(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """High-frequency bus transfer stops and eligible stations as one point layer.

    The points and the half-mile discs around them are also written as
    GeoJSON under ``out_root``, by default a fresh folder in the shared work
    folder.
    """
    target = out_root or new_run_folder(spark, "major_stops")
    rows = major_stop_rows(spark, root)
    rows.write.mode("overwrite").parquet(f"{target}/table")
    stops = spark.read.schema(rows.schema).parquet(f"{target}/table")
    write_major_stop_layers(stops, target)
    return stops


def major_stop_rows(spark: SparkSession, root: str) -> DataFrame:
    return major_stops_of(Network.read(spark, root).transfer_stops, read_table(spark, root, "stations"))


def major_stop_buffers(
    spark: SparkSession, root: str, radius: float = config.HALF_MILE, sides: int = config.RING_SIDES
) -> DataFrame:
    """Half-mile ring around each major stop, keeping its identifiers."""
    return _disc_rings(major_stop_rows(spark, root), radius, sides).select(
        "agency_stop_id",
        "stop_name_or_id",
        "system_type",
        "x",
        "y",
        F.lit(float(radius)).alias("radius_m"),
        "ring",
        F.lit(L.ring_area(radius, sides)).alias("area_m2"),
    )


def regional_transfer_stops(spark: SparkSession, root: str, radius: float = config.TRANSFER_METRES) -> DataFrame:
    """High-frequency stops near high-frequency stops of other routes or operators, one feed per operator."""
    feeds = Feeds.read(spark, root)
    keys = catalog_feed_keys(read_table(spark, root, "feed_catalog"))
    present = keys.join(feeds.stop_times.select("feed_id").distinct(), "feed_id", "left_semi")
    best = present.groupBy("operator").agg(
        F.max(F.struct("year", "date_exported", "index", "feed_id")).alias("b")
    ).select(F.col("b.feed_id").alias("feed_id"))
    # The operator's latest feed counts even if it has no high-frequency stop.
    latest = replace(feeds, stop_times=feeds.stop_times.join(best, "feed_id", "left_semi"))
    rows = Network(latest).high_frequency_stops(radius)
    key = ["feed_id", "route_id", "stop_lon", "stop_lat"]
    pts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("w"), F.first("x").alias("x"), F.first("y").alias("y"))

    def differ(col, l, r):
        return (col(f"{l}.feed_id") != col(f"{r}.feed_id")) | (col(f"{l}.route_id") != col(f"{r}.route_id"))

    counts = X.neighbour_counts(pts, radius, [], key, differ, ["feed_id"])
    same_feed_other = X.neighbour_counts(
        pts, radius, ["feed_id"], key, lambda col, l, r: col(f"{l}.route_id") != col(f"{r}.route_id"), ["feed_id"]
    ).select(*key, F.col("n_distinct").alias("same_feed_hit"))
    out = rows.join(counts, key, "left").join(same_feed_other, key, "left")
    return out.select(
        "feed_id",
        "stop_id",
        "route_id",
        "direction_id",
        "trip_headsign",
        "stop_sequence",
        "period",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("cnt_adjacent_rows"),
        (F.coalesce("n_distinct", F.lit(0)) - F.coalesce("same_feed_hit", F.lit(0))).cast("bigint").alias(
            "cnt_adjacent_feeds"
        ),
    )


def planned_route_lines(spark: SparkSession, root: str) -> DataFrame:
    """Planned route lines rebuilt from delta-coded topology."""
    return L.planned_route_lines(read_table(spark, root, "planned_topology"))


def county_layer(spark: SparkSession, root: str) -> DataFrame:
    """County polygons with part, hole and vertex counts and projected area."""
    return L.county_layer(read_table(spark, root, "counties"))
