"""Projection, neighbour joins, distances, layers and areas against closed forms and brute force."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from headway.functions.geo import project, with_projection, with_unprojection
from headway.functions.times import clock_text
from headway.operators import proximity as X
from headway.plans import catalog as PC
from headway.plans import exports as PE
from headway.plans import timetable as PT


def test_projection_control_point_and_round_trip(spark):
    df = spark.createDataFrame([(-123.0, 38.0), (-122.41, 37.77), (-121.5, 38.6)], "lon double, lat double")
    x, y = project("lon", "lat")
    p = with_unprojection(df.select("*", x.alias("x"), y.alias("y")), "x", "y", "lon_back", "lat_back").collect()
    assert abs(p[0].x - 500000.000) < 0.01 and abs(p[0].y - 4205815.020) < 0.01
    assert all(abs(r.lon_back - r.lon) < 1e-8 and abs(r.lat_back - r.lat) < 1e-8 for r in p)


def test_later_filters_do_not_project_again(spark):
    df = spark.createDataFrame([(-123.0, 38.0), (-122.41, 37.77), (None, 38.6)], "lon double, lat double")
    east = with_projection(df, "lon", "lat").where("x > 500001")
    assert [r.lon for r in east.collect()] == [-122.41]
    plan = east._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "sinh" in line.lower()]


def _rows(spark, pts):
    return spark.createDataFrame(pts, "feed_id string, route_id string, stop_lon double, stop_lat double, x double, y double")


def test_neighbour_join_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    pts = []
    for i in range(300):
        x, y = rnd.uniform(0, 3000), rnd.uniform(0, 3000)
        pts.append((f"f{i % 2}", f"r{rnd.randint(0, 5)}", x / 1000.0, y / 1000.0, x, y))
    pts += [pts[0], pts[0], pts[3]]
    got = {
        (r.feed_id, r.route_id, r.stop_lon, r.stop_lat): (r.cnt_adjacent_hf_routes, r.cnt_adjacent_routes)
        for r in X.other_route_neighbours(_rows(spark, pts), 321.869).collect()
    }
    for a in pts:
        near = [b for b in pts if b[0] == a[0] and b[1] != a[1] and math.hypot(a[4] - b[4], a[5] - b[5]) <= 321.869]
        assert got[(a[0], a[1], a[2], a[3])] == (len(near), len({b[1] for b in near}))


def test_transfer_distance_is_inclusive(spark):
    pts = [("f", "r1", 0.0, 0.0, 0.0, 0.0), ("f", "r2", 1.0, 0.0, 321.0, 0.0), ("f", "r3", 2.0, 0.0, 1000.0, 0.0),
           ("f", "r4", 3.0, 0.0, 1323.0, 0.0)]
    got = {r.route_id: r.cnt_adjacent_hf_routes for r in X.other_route_neighbours(_rows(spark, pts), 321.869).collect()}
    assert got == {"r1": 1, "r2": 1, "r3": 0, "r4": 0}


def test_distance_to_route_is_a_plain_aggregate(spark):
    segs = [{"x1": 0.0, "y1": 0.0, "x2": 10.0, "y2": 0.0}, {"x1": 0.0, "y1": 50.0, "x2": 10.0, "y2": 50.0}]
    kind = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
    routes = spark.createDataFrame([("f", "r1", 1, segs)], f"feed_id string, route_id string, n_shapes int, segs {kind}")
    pts = [("f", "r1", 0.0, 0.0, 5.0, 3.0), ("f", "r1", 0.0, 1.0, 5.0, 46.0), ("f", "r2", 0.0, 0.0, 5.0, 3.0)]
    out = X.distance_to_route(_rows(spark, pts), routes)
    assert {(r.route_id, r.stop_lat): (r.n_shapes, r.dist_m) for r in out.collect()} == {
        ("r1", 0.0): (1, 3.0), ("r1", 1.0): (1, 4.0), ("r2", 0.0): (0, None)
    }
    assert "lambda" not in out._jdf.queryExecution().optimizedPlan().toString().lower()


def test_distance_to_route_offsets_thin_buffer(spark):
    rows = _rows(spark, [("f", "r", 0.0, 0.0, 50.0, 30.0), ("f", "q", 1.0, 1.0, 0.0, 0.0)])
    segs = spark.createDataFrame(
        [("f", "r", 1, [(0.0, 0.0, 100.0, 0.0)])], "feed_id string, route_id string, n_shapes int, "
        "segs array<struct<x1:double,y1:double,x2:double,y2:double>>"
    )
    got = {r.route_id: r.dist_m for r in X.distance_to_route(rows, segs, 0.10).collect()}
    assert abs(got["r"] - 29.9) < 1e-9 and got["q"] is None


def test_exports_round_trip(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-")
    feats = PE.export_stop_geojson(spark, sf001, out_root=f"{scratch}/geo")
    import json

    one = feats.first()
    parsed = json.loads(one.feature)
    assert parsed["geometry"]["type"] == "Point" and parsed["properties"]["stop_id"] == one.stop_id
    PE.ordered_timetable_export(spark, sf001, out_root=f"{scratch}/csv")
    kept = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    csv = spark.read.options(**kept).csv(f"{scratch}/csv/timetable")
    text = lambda df: Counter(df.where("trip_headsign <> ''").select("trip_id", "trip_headsign", "arrival_text").collect())
    assert text(csv) == text(PT.Timetable.read(spark, sf001).peak_visits.withColumn("arrival_text", clock_text(F.col("arrival_s"))))
    manifest = PE.export_geopackage(spark, sf001, out_root=f"{scratch}/gpkg")
    back = PE.read_geopackage_layer(spark, f"{scratch}/gpkg", "stops")
    assert back.count() == sum(r.stops for r in manifest.collect())
