"""Centerlines, reachable stops, county service and overlapping periods on small hand-made feeds."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from headway.operators import counties as Y
from headway.operators import schedule as S
from headway.plans import archive as PA

DAYS = [*S.WEEKDAYS, "saturday", "sunday"]


def calendar(spark, rows):
    return spark.createDataFrame(
        [(f, s, *([1] * n + [0] * (7 - n))) for f, s, n in rows],
        "feed_id string, service_id string, " + ", ".join(f"{d} int" for d in DAYS),
    )


def test_a_visit_counts_in_every_period_that_holds_it(spark):
    visits = spark.createDataFrame([(t,) for t in (0, 5, 10, 15, 20)], "arrival_s int")
    got = S.in_periods(visits, [("a", 0, 15), ("b", 5, 20)]).collect()
    assert sorted(map(tuple, got)) == [(5, "a"), (10, "a"), (10, "b"), (15, "b")]
    apart = S.in_periods(visits, [("a", 0, 10), ("b", 10, 20)]).collect()
    assert sorted(map(tuple, apart)) == [(5, "a"), (15, "b")]


def search(visits, near, origin, start, end):
    """Earliest arrivals by trying every ride and walk until nothing improves."""
    best, changed = {origin: start}, True
    while changed:
        found = []
        for trip in {v[0] for v in visits}:
            own = [v for v in visits if v[0] == trip]
            found += [(b[1], b[3]) for a in own for b in own if a[1] in best and best[a[1]] <= a[4] <= b[3] and b[2] > a[2]]
        found += [(b, best[a] + 300) for a, b in near if a in best]
        changed = False
        for stop, time in found:
            if time <= end and time < best.get(stop, end + 1):
                best[stop], changed = time, True
    return best


def test_county_service_with_hole_and_open_water(spark):
    square = lambda a, b: [[a, a], [b, a], [b, b], [a, b], [a, a]]
    shapes = [("1", "Outer", {"type": "Polygon", "coordinates": [square(0, 9), square(3, 6)]}),
              ("2", "Inner", {"type": "MultiPolygon", "coordinates": [[square(3, 6)]]})]
    counties = spark.createDataFrame([(i, n, json.dumps(g)) for i, n, g in shapes], "county_fip string, county_name string, geometry string")
    stops = spark.createDataFrame(
        [("f", "out", 1.0, 1.5), ("f", "in", 4.5, 4.2), ("f", "sea", 20.0, 1.0), ("f", "two", 1.0, 2.0), ("f", "two", 4.0, 4.0),
         ("f", "two", 1.0, 2.5), ("f", "none", None, None)],
        "feed_id string, stop_id string, stop_lat double, stop_lon double",
    )
    visits = [("f", "t", s, i) for i, s in enumerate(["out", "in", "sea", "two", "none", "out"])]
    stop_times = spark.createDataFrame([*visits, visits[0], ("f", "w", "out", 1)], "feed_id string, trip_id string, stop_id string, stop_sequence int")
    trips = spark.createDataFrame([("f", "t", "wk"), ("f", "t", "wk"), ("f", "w", "we")], "feed_id string, trip_id string, service_id string")
    feeds = spark.createDataFrame([("f", "A", 2015), ("f", "B", 2015)], "feed_id string, operator string, year int")
    got = Y.county_service(feeds, stop_times, trips, calendar(spark, [("f", "wk", 5), ("f", "we", 4)]), stops, counties)
    assert {tuple(r) for r in got.collect()} == {
        (2015, "1", "Outer", 2, 2, 3), (2015, "2", "Inner", 2, 2, 2), (2015, None, None, 2, 1, 1),
    }


def test_feed_of_two_operator_years_is_counted_once(spark, sf001):
    read = lambda t: spark.read.parquet(f"{sf001}/{t}.parquet")
    feed = read("stop_times").join(read("calendar"), "feed_id", "left_semi").first().feed_id
    pending = spark.createDataFrame(
        [(1, feed, 2014, "A"), (2, feed, 2015, "A")], "index long, feed_id string, year int, operator string"
    )
    tables = PA._tables(spark, sf001)
    got = PA.archive_feeds(spark, pending, tables, f"{tempfile.mkdtemp(prefix='run-')}/state").collect()
    count = lambda layer: layer(spark, sf001).where(F.col("feed_id") == feed).count()
    assert {(r["index"], r.stops_count, r.hops_count) for r in got} == {
        (i, count(PA.stop_layer), count(PA.hop_layer)) for i in (1, 2)
    }


def test_county_visits_are_shuffled_by_trip_only(spark):
    visits = spark.createDataFrame(
        [("f", "t", "s", 1, "08:00:00"), ("f", "t", "s", 1, "08:00:00"), ("g", "t", "s", 1, "08:00:00")],
        "feed_id string, trip_id string, stop_id string, stop_sequence int, arrival_time string",
    )
    trips = spark.createDataFrame([("f", "t", "w"), ("g", "t", "w")], "feed_id string, trip_id string, service_id string")
    stops = spark.createDataFrame([("f", "s", 0.5, 0.5), ("g", "s", 0.5, 0.5)], "feed_id string, stop_id string, stop_lon double, stop_lat double")
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
    counties = spark.createDataFrame([("1", "One", square)], "county_fip string, county_name string, geometry string")
    feeds = spark.createDataFrame([("f", "op", 2020)], "feed_id string, operator string, year int")
    out = Y.county_service(feeds, visits, trips, calendar(spark, [("f", "w", 5), ("g", "w", 5)]), stops, counties)
    assert [tuple(r) for r in out.collect()] == [(2020, "1", "One", 1, 1, 1)]
    shuffles = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "arrival_time" in line.split("hashpartitioning")[1]]
