"""Stop times filled, counted and exported for many feeds at once."""

from __future__ import annotations

import glob
import re
import tempfile

from headway.operators import archive as A
from headway.plans.archive import tables_of_feeds
from headway.plans.exports import export_stop_geojson
from headway.sources.tables import GTFS_TABLES

STOP_TIMES = "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return sum("Exchange" in line for line in plan(df).splitlines())


def test_blanks_are_filled_among_distinct_visits_with_one_shuffle(spark):
    rows = [
        ("f", "t", "08:00:00", "08:00:00", "a", 1),
        ("f", "t", "08:00:00", "08:00:00", "a", 1),
        ("f", "t", "", None, "b", 2),
        ("f", "t", None, "", "c", 5),
        ("f", "t", "08:09:00", "08:09:00", "d", 9),
        ("f", "t", " ", " ", "e", 10),
    ]
    filled = A.interpolate_stop_times(spark.createDataFrame(rows, STOP_TIMES))
    assert shuffles(filled) == 1
    found = {r["stop_id"]: (r["arrival_s"], r["departure_s"], r["interpolated"]) for r in filled.collect()}
    assert filled.count() == 5
    assert found == {
        "a": (28800, 28800, False),
        "b": (28980, 28980, True),
        "c": (29160, 29160, True),
        "d": (29340, 29340, False),
        "e": (None, None, False),
    }


def timetable(spark):
    """Two feeds of 40 stops, each stop with a repeated visit by two routes."""
    stops = [(f, f"s{i}", "Stop", 37.5, -122.0 - i / 100, "z") for f in "fg" for i in range(40)]
    visits = [(f, t, "08:00:00", "08:00:00", f"s{i}", i) for f in "fg" for t in ("t1", "t2", "t2") for i in range(40)]
    trips = [(f, f"r{t}", "wk", f"t{t}") for f in "fg" for t in (1, 2)]
    return {
        "stops": spark.createDataFrame(
            stops, "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double, zone_id string"
        ),
        "stop_times": spark.createDataFrame(visits, STOP_TIMES),
        "trips": spark.createDataFrame(trips, "feed_id string, route_id string, service_id string, trip_id string"),
    }


def test_visits_are_shuffled_whole_only_once(spark):
    t = timetable(spark)
    layer = A.stop_layer(t["stops"], t["stop_times"], t["trips"])
    assert {(r.visit_count, r.route_count) for r in layer.collect()} == {(2, 2)}
    assert layer.count() == 80
    hops = A.hop_layer(t["stop_times"], t["stops"])
    assert {r.trip_count for r in hops.collect()} == {2}
    assert hops.count() == 78
    for df in (layer, hops):
        assert not re.search(r"hashpartitioning\([^)]*arrival_time", plan(df))


def test_visits_are_counted_by_route_before_routes_are_gathered(spark):
    """Gathering the routes of single visits would sort and spill all visits of an archive."""
    t = timetable(spark)
    more = spark.createDataFrame([("f", "r2", "wk", "t1"), ("f", "r2", "wk", "t1")], t["trips"].schema)
    layer = A.stop_layer(t["stops"], t["stop_times"], t["trips"].unionByName(more))
    assert {(r.feed_id, r.visit_count, r.route_count) for r in layer.collect()} == {("f", 2, 2), ("g", 2, 2)}
    assert re.search(r" HashAggregate\(keys=\[feed_id#\d+, stop_id#\d+, routes#\d+\]", plan(layer))


def test_repeated_visits_are_dropped_by_one_sort(spark):
    """A hash table of whole visits would take far more memory."""
    t = timetable(spark)
    visits = A.visits_by_trip(t["stop_times"])
    assert sorted(visits.collect()) == sorted(t["stop_times"].distinct().select(visits.columns).collect())
    hops = A.hop_layer(t["stop_times"], t["stops"])
    for df in (visits, hops):
        assert not re.search(r"Aggregate\(keys=\[[^\]]*arrival_time", plan(df))


def test_choosing_feeds_does_not_shuffle_their_visits(spark):
    t = timetable(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visits = tables_of_feeds(t, t["trips"].where("feed_id = 'f'"))["stop_times"]
        assert visits.count() == 120
        assert "hashpartitioning" not in plan(visits)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_feed_is_exported_to_one_file(spark):
    """However many tasks hold a feed's stops; files would otherwise number feeds times tasks."""
    root = tempfile.mkdtemp(prefix="run-")
    tables = timetable(spark)
    for name in GTFS_TABLES:
        tables.get(name, tables["trips"]).write.parquet(f"{root}/{name}.parquet")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        features = export_stop_geojson(spark, root, out_root=f"{root}/geo")
        assert features.count() == 80
    finally:
        spark.conf.unset(merging)
    assert {f: len(glob.glob(f"{root}/geo/features/feed_id={f}/part-*")) for f in "fg"} == {"f": 1, "g": 1}
