"""Timetable jobs against their plain-SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from headway.operators import schedule as S
from headway.plans import timetable as T
from headway.plans import timetable_sql as Q

JOBS = [
    "normalize_stop_times", "peak_visits", "distinct_peak_visits", "stop_headways", "hf_stop_headways",
    "pattern_headways", "hf_pattern_headways", "tpa_criteria", "both_directions_or_loop", "qualifying_routes",
    "nearly_qualifying_routes", "non_qualifying_routes", "route_direction_stats", "hf_pattern_stops",
    "hf_stop_locations", "stops_in_both_periods", "peak_listing",
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    df = getattr(T, job)(spark, root)
    assert_same_rows(df, duck(root), getattr(Q, job.upper() + "_SQL"))


def test_route_stop_lists_matches_sql(spark, sf01):
    df = T.route_stop_lists(spark, sf01)
    assert_same_rows(df, duck(sf01), Q.ROUTE_STOP_LISTS_SQL)


def test_time_parsing_rules(spark):
    rows = [("a", t) for t in ["06:05:00", "6:05:00", " 07:00:00 ", "25:10:00", "30:15:00", "47:59:59",
                                "48:00:00", "24:60:00", "abc", "", None, "7:5:00", "123:00:00", "-1:00:00"]]
    st = spark.createDataFrame(
        [(f, "t", i, "s", 1, t) for i, (f, t) in enumerate(rows)],
        "feed_id string, trip_id string, arrival_time string, stop_id string, stop_sequence int, departure_time string",
    ).withColumn("arrival_time", __import__("pyspark.sql.functions", fromlist=["col"]).col("departure_time"))
    from headway.operators.schedule import normalize_stop_times

    got = [(r.arrival_s, r.arrival_wrapped, r.arrival_text) for r in normalize_stop_times(st).orderBy("stop_sequence", "trip_id").collect()]
    want_s = [21900, 21900, 25200, 90600, 108900, 172799, None, None, None, None, None, None, None, None]
    assert sorted([g[0] for g in got], key=lambda v: (v is None, v)) == sorted(want_s, key=lambda v: (v is None, v))
    texts = {g[0]: g[2] for g in got if g[0] is not None}
    assert texts[90600] == "01:10:00" and texts[108900] == "06:15:00" and texts[21900] == "06:05:00"


def test_headway_rounding_half_even(spark):
    from headway.operators.schedule import stop_headways

    rows = []
    for stop, n in [("s15", 15), ("s16", 16), ("s32", 32), ("s96", 96)]:
        rows += [("f", "A", "r", 0, "h", stop, 1, 21700 + i, "AM Peak") for i in range(n)]
    dv = spark.createDataFrame(
        rows,
        "feed_id string, agency string, route_id string, direction_id int, trip_headsign string, stop_id string, "
        "stop_sequence int, arrival_s int, period string",
    )
    got = {r.stop_id: r.headway for r in stop_headways(dv).collect()}
    assert got == {"s15": 16, "s16": 15, "s32": 8, "s96": 2}


def test_interpolation_reaches_whole_seconds(spark):
    from headway.operators.archive import interpolate_stop_times

    visits = [("f", "t", "00:00:00" if i == 0 else "00:03:00" if i == 10 else None, None, f"s{i}", i) for i in range(11)]
    schema = "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"
    got = {r.stop_sequence: r.arrival_s for r in interpolate_stop_times(spark.createDataFrame(visits, schema)).collect()}
    assert got == {i: 18 * i for i in range(11)}


def _visits(spark):
    """Invented visits: repeated ones, one at each end of a period, and one at a stop that is not listed."""
    rows = [("a", t) for t in (0, 1, 5, 5, 9, 10, 12, 20)] + [("b", 7), ("unlisted", 7)]
    times = spark.createDataFrame(
        [("f", "t", s, 1, a) for s, a in rows],
        "feed_id string, trip_id string, stop_id string, stop_sequence int, arrival_s int",
    )
    patterns = spark.createDataFrame(
        [("f", "t", "A", "r", None, "Town")],
        "feed_id string, trip_id string, agency string, route_id string, direction_id int, trip_headsign string",
    )
    stops = spark.createDataFrame([("f", "a"), ("f", "a"), ("f", "b")], "feed_id string, stop_id string")
    return times, patterns, stops


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_overlapping_periods_are_counted_from_one_shuffle_of_visits(spark):
    times, patterns, _ = _visits(spark)
    visits = times.join(patterns.hint("broadcast"), ["feed_id", "trip_id"])
    periods = [("0", 0, 10), ("1", 4, 15), ("2", 30, 40)]
    got = S.overlapping_headways(visits, periods)
    assert _shuffles(got) == 1
    expected = S.stop_headways(S.distinct_peak_visits(S.in_periods(visits, periods)))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert {(r.stop_id, r.period): r.trips for r in got.collect() if r.stop_id == "a"} == {("a", "0"): 3, ("a", "1"): 4}


def test_stops_are_looked_up_after_visits_are_counted(spark):
    times, patterns, stops = _visits(spark)
    got = S.known_stop_headways(times.withColumn("period", F.col("trip_id")), patterns.hint("broadcast"), stops.hint("broadcast"))
    # One shuffle of the visits and one to make the stops distinct.
    assert _shuffles(got) == 2
    assert {r.stop_id: r.trips for r in got.collect()} == {"a": 7, "b": 1}
