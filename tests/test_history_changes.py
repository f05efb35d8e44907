"""Copies of feeds, changed stops and yearly corridor areas on small made-up inputs with known answers."""

from __future__ import annotations

import io
import math
import tempfile
import zipfile

from headway.operators import history as H
from headway.plans import bundles as PB


def zipped(files: dict[str, bytes], packing: int = zipfile.ZIP_STORED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", packing) as z:
        for name, data in files.items():
            z.writestr(name, data)
    return out.getvalue()


def archives(spark, *rows) -> str:
    folder = f"{tempfile.mkdtemp(prefix='run-')}/tables"
    spark.createDataFrame(list(rows), "archive_id long, year int, content binary").write.parquet(f"{folder}/yearly_archives.parquet")
    return folder


def test_feeds_are_copies_whatever_their_layout(spark):
    plain = zipped({"stops.txt": b"stop_id,stop_name\n1,A\n2,B\n2,B\n", "trips.txt": b"trip_id\n"})
    written_otherwise = zipped(
        {"x/stops.txt": b'\xef\xbb\xbfstop_name,zone_id,stop_id\r\n"B",,2\r\n\r\nA,,1\r\nB,,2', "notes.md": b"new"}, zipfile.ZIP_DEFLATED
    )
    fewer_repeats = zipped({"stops.txt": b"stop_id,stop_name\n1,A\n2,B\n"})
    other_case = zipped({"stops.txt": b"stop_id,stop_name\n1,a\n2,B\n2,B\n"})
    swapped = zipped({"stops.txt": b"stop_id,stop_name\nA,1\nB,2\nB,2\n"})
    folder = archives(
        spark, (1, 2015, zipped({"b.zip": plain, "a/b.zip": fewer_repeats, "cut.zip": plain[:90]})),
        (2, 2014, zipped({"z.ZIP": written_otherwise, "c.zip": other_case, "Z.zip": plain, "s.zip": swapped})), (3, 2013, b"<html>error"),
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in PB.duplicate_feeds(spark, folder).collect()}
    assert got == {
        (1, "b.zip"): (2015, 3, 2, "Z.zip", True), (2, "z.ZIP"): (2014, 3, 2, "Z.zip", True),
        (2, "Z.zip"): (2014, 3, 2, "Z.zip", False), (1, "a/b.zip"): (2015, 1, 1, "a/b.zip", False),
        (2, "c.zip"): (2014, 1, 2, "c.zip", False), (2, "s.zip"): (2014, 1, 2, "s.zip", False),
    }


def test_stop_changes_between_years(spark):
    def feed(*stops: str) -> bytes:
        return zipped({"stops.txt": "\n".join(["stop_id,stop_name,stop_lat,stop_lon", *stops]).encode()})

    old = feed("1,A,37.5,-122", "2,B,37.5,-122", "3,,37.5,-122", "4,D,,", "5,E,37.5,-122", ",none,1,1")
    more = feed("1,A,37.5,-122", "1,A2,37.6,-122")
    new = feed("1,A2,37.6,-122", "1,A,37.5,-122", "2,B,37.501,-122", "2,B,38,-122", "3,C,x,-122", "4,D,37.5,-122", "6,F,37.5,-122")
    folder = archives(
        spark, (1, 2012, zipped({"XY.zip": old, "old/XY.ZIP": more, "one.zip": old})), (2, 2013, zipped({"XY.zip": feed()})),
        (3, 2015, zipped({"XY.zip": new})),
    )
    got = {r.stop_id: r for r in PB.archived_stop_changes(spark, folder).collect()}
    assert {(r.operator, r.year, r.previous_year) for r in got.values()} == {("XY", 2015, 2012)}
    assert {k: (r.change, r.renamed) for k, r in got.items()} == {
        "1": ("kept", False), "2": ("kept", False), "3": ("kept", True), "4": ("kept", False), "5": ("dropped", None), "6": ("added", None),
    }
    assert got["1"].moved_m == 0 and [got[k].moved_m for k in "3456"] == [None] * 4
    assert math.isclose(got["2"].moved_m, 111, rel_tol=0.01)  # a thousandth of a degree of latitude


def test_latest_feed_stands_until_the_next_one(spark):
    rows = [(1, "a1", "A", 2010, "2010.01.01"), (2, "a2", "A", 2010, "2010.05.01"), (3, "a3", "A", 2013, "2013.01.01"),
            (4, "b1", "B", 2011, "2011.01.01"), (5, "a1", "A", 2015, "2015.01.01"), (6, "none", "B", 2016, "2016.01.01")]
    catalog = spark.createDataFrame(
        [(i, f"{f}.zip", o, y, d) for i, f, o, y, d in rows], "index long, filename string, operator string, year int, date_exported string"
    )
    ids = spark.createDataFrame([("a1",), ("a2",), ("a3",), ("b1",)], "feed_id string")
    standing = H.standing_feeds(catalog, ids)
    assert sorted((r.year, r.feed_id) for r in standing.collect()) == [
        (2010, "a2"), (2011, "a2"), (2011, "b1"), (2012, "a2"), (2012, "b1"), (2013, "a3"), (2013, "b1"),
    ]
    assert H.standing_feeds(catalog, ids.limit(0)).count() == 0
    # made-up strips: a2 covers 0 to 100, b1 covers 60 to 150, a3 nothing
    spans = spark.createDataFrame(
        [(f, row, lo, hi) for row in range(10) for f, lo, hi in (("a2", 0.0, 100.0), ("b1", 60.0, 150.0))],
        "feed_id string, row long, lo double, hi double",
    )
    got = sorted(tuple(r) for r in H.yearly_area_changes(spans, standing, 2.0).collect())
    assert got == [(2010, 2000.0, None, None), (2011, 3000.0, 1000.0, 0.0), (2012, 3000.0, 0.0, 0.0), (2013, 1800.0, 0.0, 1200.0)]


def test_weekday_visits_are_shuffled_by_trip_only(spark):
    visits = spark.createDataFrame(
        [("f", "t", "s", 1, "08:00:00"), ("f", "t", "s", 1, "08:00:00"), ("f", "t", "s", 2, "08:09:00"), ("g", "t", "s", 1, "08:00:00")],
        "feed_id string, trip_id string, stop_id string, stop_sequence int, arrival_time string",
    )
    trips = spark.createDataFrame([("f", "t", "w"), ("g", "t", "w")], "feed_id string, trip_id string, service_id string")
    days = ", ".join(f"{d} int" for d in ("monday", "tuesday", "wednesday", "thursday", "friday"))
    calendar = spark.createDataFrame([("f", "w", 1, 1, 1, 1, 1)], f"feed_id string, service_id string, {days}")
    catalog = spark.createDataFrame(
        [(1, "f.zip", "op", 2020, "2020-01-01")], "index long, filename string, operator string, year int, date_exported string"
    )
    out = H.weekday_service_by_operator_year(catalog, visits, trips, calendar)
    assert [tuple(r) for r in out.collect()] == [("op", 2020, 1, 2, 1)]
    shuffles = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "arrival_time" in line.split("hashpartitioning")[1]]
