"""Line reconciliation and archive coverage on small hand-made tables with known answers."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from headway.operators import history as H
from headway.operators import reconcile as R


def test_unmatched_lines_match_nulls_and_exact_text(spark):
    schema = "feed_id string, agency string, route_id string, direction string, trip_headsign string, solved_id long, length_m double"
    row = lambda feed, route, direction, n=None: (feed, "A", route, direction, None, n, 1.0)
    ours = spark.createDataFrame([row("f", "25", None), row("f", "7", "Inbound"), row("g", "7", "Inbound")], schema)
    theirs = spark.createDataFrame([row("f", "25", None, 1), row("f", "7", "Outbound", 2), row("f", "25A", None, 3)], schema)
    assert {(r.feed_id, r.route_id) for r in R.unmatched_lines(ours, theirs).collect()} == {("f", "7"), ("g", "7")}
    assert {r.solved_id for r in R.unmatched_lines(theirs, ours).collect()} == {2, 3}


def test_solved_line_length(spark):
    points = [(-122.0, 37.0), (-122.0, 37.1), (-122.0, 37.0)]
    solved = spark.createDataFrame(
        [(1, "f", "A", "r", None, None, 3, points), (2, "f", "A", "r", None, None, 0, [])],
        "solved_id long, feed_id string, agency string, route_id string, direction string, trip_headsign string, "
        "stop_count int, points array<struct<lon:double,lat:double>>",
    )
    got = {r.solved_id: r.length_m for r in R.solved_route_lines(solved).collect()}
    assert abs(got[1] - 2 * 11097) < 30 and got[2] == 0


def test_coverage_lists_years_without_service(spark):
    catalog = spark.createDataFrame(
        [(1, "a.zip", "X", 2010, "2010.01.01"), (2, "b.zip", "X", 2010, "2010.01.01")],
        "index long, filename string, operator string, year int, date_exported string",
    )
    day = lambda *d: dt.date(*d)
    dates = [("a", day(2010, 1, 1)), ("b", day(2010, 1, 1)), ("a", day(2010, 12, 30)), ("b", day(2012, 1, 3)), ("c", day(2015, 1, 1))]
    rows = H.archive_coverage(catalog, spark.createDataFrame(dates, "feed_id string, service_date date")).orderBy("year").collect()
    assert [(r.year, r.feeds, r.covered_days, r.longest_gap_days) for r in rows] == [
        (2010, 2, 2, 362), (2011, 0, 0, 365), (2012, 1, 1, 363)
    ]
    assert rows[1].first_date is None and abs(rows[2].share - 1 / 366) < 1e-12
