"""Zipped feeds and the regional timetable on small hand-made inputs with known answers."""

from __future__ import annotations

import io
import tempfile
import zipfile

from headway.operators import bundles as B
from headway.operators import regional as R
from headway.plans import bundles as PB


def zipped(files: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)
    return out.getvalue()


# Made-up feeds: a byte-order mark, other column order, a folder of its own, a line break in quotes, no trips.txt.
PLAIN = zipped({
    "stop_times.txt": b"trip_id,arrival_time,departure_time,stop_id,stop_sequence\n01,25:10:00,,S,1\n02,abc,6:05:00,T,x\n",
    "trips.txt": b"route_id,service_id,trip_id,direction_id\n7,wk,01,1\n",
    "stops.txt": b"stop_id,stop_name,stop_lat,stop_lon\nS,\" A, \"\"b\"\"\r\nc\",37.5,-122\n",
})
SHUFFLED = zipped({"gtfs/stop_times.txt": b"\xef\xbb\xbfstop_id,stop_sequence,trip_id\r\nS,2,01\r\n\r\n"})


def test_feeds_of_nested_archives(spark):
    archive = zipped({"A.ZIP": PLAIN, "old/x/A.zip": SHUFFLED, "readme.txt": b"hello", "cut.zip": PLAIN[:80]})
    table = spark.createDataFrame([(1, 2015, archive), (2, 2016, b"<html>error")], "archive_id long, year int, content binary")
    feeds = B.unpack_feeds(table).cache()
    readable = {(r.archive_id, r.feed_path): r.error is None for r in feeds.collect()}
    assert readable == {(1, "A.ZIP"): True, (1, "old/x/A.zip"): True, (1, "cut.zip"): False, (2, None): False}
    got = {tuple(r)[1:] for r in B.bundled_visits(feeds).collect()}
    assert got == {
        ("A.ZIP", "01", "7", "wk", None, 1, "S", ' A, "b"\r\nc', 37.5, -122.0, 1, 90600, None),
        ("A.ZIP", "02", None, None, None, None, "T", None, None, None, None, None, 21900),
        ("old/x/A.zip", "01", None, None, None, None, "S", None, None, None, 2, None, None),
    }


def test_regional_visits_keep_complete_ones_and_name_what_is_missing(spark):
    feeds = spark.createDataFrame([("a1", "07")], "feed_id string, operator string")
    visits = [("a1", "1", "S", 1), ("a1", "1", "S", 1), ("a1", "1", "X", 2), ("a1", "2", "S", 1), ("a1", "9", "S", 1), ("b", "1", "S", 1)]
    stop_times = spark.createDataFrame(
        [(f, t, "25:10:00", " 6:05:00", s, n) for f, t, s, n in visits],
        "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int",
    )
    trips = spark.createDataFrame([("a1", "1", "R", "wk"), ("a1", "2", "Q", "wk")], "feed_id string, trip_id string, route_id string, service_id string")
    routes = spark.createDataFrame([("a1", "R")], "feed_id string, route_id string")
    stops = spark.createDataFrame([("a1", "S"), ("a1", "S")], "feed_id string, stop_id string")
    rows = R.regional_visits(feeds, stop_times, trips, routes, stops).collect()
    assert sorted((r.trip_id, r.stop_id, r.missing or "") for r in rows) == [
        ("07:1", "07:S", ""), ("07:1", "07:X", "stop"), ("07:2", "07:S", "route"), ("07:9", "07:S", "trip"),
    ]
    assert {(r.arrival_time, r.departure_time) for r in rows} == {("25:10:00", "06:05:00")}


def test_regional_timetable_is_one_consistent_feed(spark, sf001):
    target = f"{tempfile.mkdtemp(prefix='run-')}/regional"
    got = PB.regional_timetable(spark, sf001, target)
    read = lambda t: spark.read.parquet(f"{target}/{t}")
    assert got.count() > 0 and got.select("trip_id").distinct().join(read("trips"), "trip_id", "left_anti").isEmpty()
    assert got.select("stop_id").distinct().join(read("stops"), "stop_id", "left_anti").isEmpty()
    assert read("feeds").count() == read("feeds").select("operator").distinct().count()


def frequent_feed(every: int) -> bytes:
    """A made-up bus route with a trip each way every ``every`` minutes in both peaks, and a tram."""
    trips, visits = [], []
    for direction in (0, 1):
        for start in (6 * 60 + 1, 15 * 60 + 1):
            for minute in range(start, start + 238, every):
                trip = f"{direction}-{minute}"
                trips.append(f"7,wk,{trip},{direction}")
                visits += [f"{trip},{minute // 60}:{minute % 60:02d}:00,,{stop},{n}" for n, stop in enumerate("ST")]
    return zipped({
        "stop_times.txt": "\n".join(["trip_id,arrival_time,departure_time,stop_id,stop_sequence", *visits, "x,8:00:00,,S,1"]).encode(),
        "trips.txt": "\n".join(["route_id,service_id,trip_id,direction_id", *trips, "8,wk,x,0"]).encode(),
        "routes.txt": b"route_type,route_id\n3,7\n0,8\n",
        "stops.txt": b"stop_id,stop_name,stop_lat,stop_lon\nS,s,37.5,-122\nT,t,,\n",
        "calendar.txt": b"service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday\nwk,1,1,1,1,1,0,0\n",
    })


def test_route_service_of_archives(spark):
    often, seldom = frequent_feed(10), frequent_feed(60)
    first = zipped({"A.zip": often, "old/A.zip": seldom, "none.zip": PLAIN})
    second = zipped({"A.zip": often, "cut.zip": often[:300]})
    folder = f"{tempfile.mkdtemp(prefix='run-')}/tables"
    spark.createDataFrame(
        [(1, 2014, first), (2, 2015, second), (3, 2015, b"<html>error")], "archive_id long, year int, content binary"
    ).write.parquet(f"{folder}/yearly_archives.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in PB.archived_route_service(spark, folder, f"{folder}/out").collect()}
    assert got == {
        (1, "A.zip", 2014): ("7", 10.0, 10.0, 24.0, 24.0, True),
        (2, "A.zip", 2015): ("7", 10.0, 10.0, 24.0, 24.0, True),
        (1, "old/A.zip", 2014): ("7", 60.0, 60.0, 4.0, 4.0, False),
    }
    unreadable = spark.read.option("header", True).csv(f"{folder}/out/unreadable")
    assert {(r.archive_id, r.feed_path) for r in unreadable.collect()} == {("2", "cut.zip"), ("3", None)}
    assert spark.read.parquet(f"{folder}/out/stops").where("stop_id = 'T' and stop_lat is null").count() == 3
