"""Weekday peak service of bus patterns: visits, headways and criteria.

A *pattern* is ``(feed_id, agency, route_id, direction_id, trip_headsign)``.
Headways come from counts of distinct visits in a peak window, not from
gaps between arrivals: a stop with ``n`` distinct visits in a 240-minute
window has a headway of ``round(240 / n)`` minutes (half to even).  The
high-frequency threshold applies to stop rows before any averaging.

Every function takes and returns DataFrames covering all feeds at once.
The only large input is ``stop_times``; it is filtered to peak windows
before it meets the other tables, and every later step works on
aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions.text import dash_key, direction_name, feed_agency, is_loop
from headway.functions.times import clock_text, service_seconds, with_parsed_times, wrap_day

PATTERN = ["feed_id", "agency", "route_id", "direction_id", "trip_headsign"]
ROUTE = ["feed_id", "agency", "route_id"]
STOP_ROW = PATTERN + ["stop_id", "stop_sequence", "period"]
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")


def normalize_stop_times(stop_times: DataFrame) -> DataFrame:
    """Arrival and departure as unwrapped seconds, wrapped clock seconds and text."""
    timed = with_parsed_times(
        stop_times,
        {"arrival_s": service_seconds("arrival_time"), "departure_s": service_seconds("departure_time")},
        ["feed_id", "trip_id", "stop_id", "stop_sequence"],
    )
    return timed.withColumn("arrival_wrapped", wrap_day(F.col("arrival_s"))).withColumn(
        "arrival_text", clock_text(F.col("arrival_wrapped"))
    )


def weekday_calendar(calendar: DataFrame, days: Sequence[str] = WEEKDAYS) -> DataFrame:
    """Calendar rows whose service runs on every one of ``days`` (date ranges ignored)."""
    cond = F.lit(True)
    for d in days:
        cond = cond & (F.col(d) == 1)
    return calendar.where(cond)


def in_periods(visits: DataFrame, periods: Sequence[tuple[str, int, int]], time: str = "arrival_s") -> DataFrame:
    """Visits strictly inside a period, tagged with its name; one in several periods comes once for each."""
    inside = [F.when((F.col(time) > lo) & (F.col(time) < hi), F.lit(name)) for name, lo, hi in periods]
    ordered = sorted(periods, key=lambda p: p[1])
    if all(a[2] <= b[1] for a, b in zip(ordered, ordered[1:])):
        return visits.withColumn("period", F.coalesce(*inside)).where("period is not null")
    return visits.withColumn("period", F.explode(F.array_compact(F.array(*inside))))


def trip_patterns(
    trips: DataFrame,
    routes: DataFrame,
    calendar: DataFrame,
    route_types: Sequence[int] = (config.BUS_ROUTE_TYPE,),
    days: Sequence[str] = WEEKDAYS,
) -> DataFrame:
    """Trips of the chosen route types on full-weekday services, with their pattern.

    Inner joins keep the multiplicity of repeated route or calendar rows,
    as a relational join of the source tables would.
    """
    r = routes.where(F.col("route_type").isin(*route_types)).select(
        "feed_id", "route_id", F.coalesce(F.col("agency_id"), feed_agency("feed_id")).alias("agency")
    )
    c = weekday_calendar(calendar, days).select("feed_id", "service_id")
    t = trips.select("feed_id", "trip_id", "route_id", "service_id", "direction_id", "trip_headsign")
    return t.join(r, ["feed_id", "route_id"]).join(c, ["feed_id", "service_id"])


def peak_times(stop_times: DataFrame, peaks: Sequence[tuple[str, int, int]] = config.PEAKS) -> DataFrame:
    """Visits of any trip inside a peak window, with clock seconds instead of time texts, tagged by period."""
    timed = with_parsed_times(
        stop_times,
        {"arrival_s": wrap_day(service_seconds("arrival_time"))},
        ["feed_id", "trip_id", "stop_id", "stop_sequence"],
    )
    return in_periods(timed, peaks)


def peak_visits(times: DataFrame, patterns: DataFrame, stops: DataFrame) -> DataFrame:
    """Visits of ``peak_times`` by the trips of ``trip_patterns`` at known stops."""
    known_stops = stops.select("feed_id", "stop_id")
    return (
        times.join(patterns, ["feed_id", "trip_id"])
        .join(known_stops, ["feed_id", "stop_id"])
        .select(
            "feed_id",
            "agency",
            "route_id",
            "direction_id",
            "trip_headsign",
            "trip_id",
            "service_id",
            "stop_id",
            "stop_sequence",
            "arrival_s",
            "period",
        )
    )


def distinct_peak_visits(visits: DataFrame) -> DataFrame:
    """One row per pattern, stop, sequence, time and period; trips and services collapse.

    Visits are dealt out by stop row, so that counting them needs no further shuffle.
    """
    return visits.select(*PATTERN, "stop_id", "stop_sequence", "arrival_s", "period").repartition(*STOP_ROW).distinct()


def _with_headway(counts: DataFrame, minutes: int) -> DataFrame:
    return counts.withColumn("headway", F.bround(F.lit(float(minutes)) / F.col("trips"), 0).cast("int")).select(
        *STOP_ROW, "trips", "headway"
    )


def stop_headways(distinct_visits: DataFrame, minutes: int = config.HEADWAY_MINUTES) -> DataFrame:
    """Trips and headway (minutes, rounded half to even) per pattern, stop, sequence and period."""
    return _with_headway(distinct_visits.groupBy(*STOP_ROW).agg(F.count(F.lit(1)).alias("trips")), minutes)


def overlapping_headways(
    visits: DataFrame, periods: Sequence[tuple[str, int, int]], minutes: int = config.HEADWAY_MINUTES
) -> DataFrame:
    """``stop_headways`` in each of many overlapping periods, from visits that may repeat.

    A stop's visits are gathered once and counted for all periods side by
    side, so the work does not multiply by the periods that hold a visit.
    """
    row = [c for c in STOP_ROW if c != "period"]
    time = F.col("arrival_s")
    counts = (
        visits.select(*row, "arrival_s").repartition(*row).distinct()
        .groupBy(*row).agg(*[F.count_if((time > lo) & (time < hi)).alias(f"in_{name}") for name, lo, hi in periods])
    )
    found = F.array(*[F.struct(F.lit(name).alias("period"), F.col(f"in_{name}").alias("trips")) for name, *_ in periods])
    return _with_headway(counts.select(*row, F.inline(found)).where("trips > 0"), minutes)


def at_known_stops(headways: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop rows whose stop is listed; cheaper than looking up the stop of every visit before counting.

    A semi join would be moved below the counting, back to all visits.
    """
    known = stops.select("feed_id", "stop_id").distinct()
    return headways.join(known, ["feed_id", "stop_id"]).select(*headways.columns)


def known_stop_headways(times: DataFrame, patterns: DataFrame, stops: DataFrame) -> DataFrame:
    """``stop_headways`` of the distinct ``peak_visits``, with stops looked up after the visits are counted."""
    visits = times.join(patterns, ["feed_id", "trip_id"])
    return at_known_stops(stop_headways(distinct_peak_visits(visits)), stops)


def high_frequency_stops(headways: DataFrame, below: int = config.HF_HEADWAY_BELOW) -> DataFrame:
    """Stop rows whose headway is below the threshold."""
    return headways.where(F.col("headway") < below)


def pattern_headways(headways: DataFrame) -> DataFrame:
    """Per pattern and period, means of trips and headway, each rounded half to even."""
    return headways.groupBy(*PATTERN, "period").agg(
        F.bround(F.avg("trips"), 0).cast("bigint").alias("total_trips"),
        F.bround(F.avg("headway"), 0).cast("int").alias("headway"),
    )


def tpa_criteria(hf_patterns: DataFrame) -> DataFrame:
    """Label each high-frequency pattern by the number of such patterns on its route and period."""
    w = Window.partitionBy(*ROUTE, "period")
    return (
        hf_patterns.withColumn("pattern_count", F.count(F.lit(1)).over(w))
        .withColumn("is_loop", is_loop("trip_headsign"))
        .withColumn(
            "tpa_criteria",
            F.when((F.col("pattern_count") >= 2) | F.col("is_loop"), F.lit(config.MEETS)).otherwise(
                F.lit(config.DOES_NOT_MEET)
            ),
        )
    )


def both_directions_or_loop(hf_patterns: DataFrame) -> DataFrame:
    """Patterns whose route runs both directions in the period, or which are loops."""
    w = Window.partitionBy(*ROUTE, "period")
    has0 = F.coalesce(F.bool_or(F.col("direction_id") == 0).over(w), F.lit(False))
    has1 = F.coalesce(F.bool_or(F.col("direction_id") == 1).over(w), F.lit(False))
    return (
        hf_patterns.withColumn("__keep", (has0 & has1) | is_loop("trip_headsign"))
        .where(F.col("__keep"))
        .drop("__keep")
    )


def _period_means(df: DataFrame, keys: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Unrounded per-period means of headway and trips, one row per key (null for a missing period)."""
    am, pm = config.AM, config.PM
    return df.groupBy(*keys).agg(
        F.avg(F.when(F.col("period") == am, F.col("headway"))).alias(f"{prefix}am_headway"),
        F.avg(F.when(F.col("period") == pm, F.col("headway"))).alias(f"{prefix}pm_headway"),
        F.avg(F.when(F.col("period") == am, F.col("total_trips"))).alias(f"{prefix}am_trips"),
        F.avg(F.when(F.col("period") == pm, F.col("total_trips"))).alias(f"{prefix}pm_trips"),
    )


def route_means(patterns: DataFrame) -> DataFrame:
    """Per route, unrounded AM and PM means over its patterns; a period without patterns gives null."""
    return _period_means(patterns, ROUTE)


def qualifying_routes(kept_patterns: DataFrame) -> DataFrame:
    """Routes with kept patterns in both peaks, with their AM and PM statistics."""
    return _period_means(kept_patterns, ROUTE).where(
        F.col("avg_am_headway").isNotNull() & F.col("avg_pm_headway").isNotNull()
    )


def nearly_qualifying_routes(kept_patterns: DataFrame) -> DataFrame:
    """Routes with kept patterns in exactly one peak."""
    m = _period_means(kept_patterns, ROUTE)
    return m.where(F.col("avg_am_headway").isNull() != F.col("avg_pm_headway").isNull())


def frequency_by_period(headways: DataFrame, below: int = config.HF_HEADWAY_BELOW) -> DataFrame:
    """Per route and period of ``headways``: patterns, frequent patterns, and whether the route is high-frequency then.

    ``meets`` is true when frequent patterns run both ways or loop;
    ``headway`` is their unrounded mean headway.
    """
    key = [*ROUTE, "period"]
    frequent = pattern_headways(high_frequency_stops(headways, below))
    kept = both_directions_or_loop(frequent).select(*key, F.lit(2).alias("kind"), "headway")
    rows = (
        pattern_headways(headways).select(*key, F.lit(0).alias("kind"), "headway")
        .unionByName(frequent.select(*key, F.lit(1).alias("kind"), "headway")).unionByName(kept)
    )
    return rows.groupBy(*key).agg(
        F.count_if(F.col("kind") == 0).alias("patterns"), F.count_if(F.col("kind") == 1).alias("frequent_patterns"),
        F.bool_or(F.col("kind") == 2).alias("meets"), F.avg(F.when(F.col("kind") == 2, F.col("headway"))).alias("headway"),
    )


def non_qualifying_routes(all_patterns: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Peak bus routes that do not qualify, with means over all their peak patterns."""
    return _period_means(all_patterns, ROUTE).join(qualifying.select(*ROUTE), ROUTE, "left_anti")


def route_direction_stats(hf_patterns: DataFrame) -> DataFrame:
    """Per route and direction, unrounded AM and PM means over high-frequency patterns."""
    return _period_means(hf_patterns, ["feed_id", "agency", "route_id", "direction_id"], prefix="")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other; the key columns appear once (from the left)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def hf_pattern_stops(headways: DataFrame, criteria: DataFrame) -> DataFrame:
    """Every peak stop row of a high-frequency pattern with the pattern's figures and label."""
    c = criteria.select(*PATTERN, "period", "total_trips", "headway", "pattern_count", "tpa_criteria")
    s = headways.select(*PATTERN, "stop_id", "stop_sequence", "period")
    return join_null_safe(s, c, PATTERN + ["period"]).select(
        *PATTERN, "stop_id", "stop_sequence", "period", "total_trips", "headway", "pattern_count", "tpa_criteria"
    )


def hf_stop_locations(pattern_stops: DataFrame, stops: DataFrame) -> DataFrame:
    """High-frequency pattern stops with coordinates and a route pattern id."""
    s = stops.select("feed_id", "stop_id", "stop_lon", "stop_lat")
    return pattern_stops.join(s, ["feed_id", "stop_id"]).select(
        "feed_id",
        "agency",
        "route_id",
        "direction_id",
        dash_key("agency", "route_id", "direction_id").alias("route_pattern_id"),
        "trip_headsign",
        "stop_id",
        "stop_sequence",
        "total_trips",
        "headway",
        "period",
        "tpa_criteria",
        "stop_lon",
        "stop_lat",
    )


def stops_in_both_periods(rows: DataFrame) -> DataFrame:
    """Rows whose stop is served in both peaks, by the same or another route."""
    w = Window.partitionBy("feed_id", "stop_id")
    in_am = F.bool_or(F.col("period") == config.AM).over(w)
    in_pm = F.bool_or(F.col("period") == config.PM).over(w)
    return rows.withColumn("__keep", in_am & in_pm).where(F.col("__keep")).drop("__keep")


def peak_listing(visits: DataFrame, criteria: DataFrame) -> DataFrame:
    """Every peak arrival of a high-frequency pattern with its figures and label."""
    c = criteria.select(*PATTERN, "period", "total_trips", "headway", "tpa_criteria")
    return join_null_safe(visits, c, PATTERN + ["period"]).select(
        "feed_id",
        "agency",
        "route_id",
        direction_name("direction_id").alias("direction"),
        "trip_headsign",
        "trip_id",
        "stop_id",
        "stop_sequence",
        clock_text(F.col("arrival_s")).alias("arrival_text"),
        "period",
        "total_trips",
        "headway",
        "tpa_criteria",
    )


def route_stop_lists(hf_patterns: DataFrame, visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Ordered distinct stops of each high-frequency pattern, with coordinates."""
    pats = hf_patterns.select(*PATTERN).distinct()
    stop_rows = visits.select(*PATTERN, "stop_id", "stop_sequence").distinct()
    kept = join_null_safe(stop_rows, pats, PATTERN, "left_semi")
    located = kept.join(stops.select("feed_id", "stop_id", "stop_lat", "stop_lon"), ["feed_id", "stop_id"])
    w = Window.partitionBy(*PATTERN).orderBy("stop_sequence", "stop_id", "stop_lat", "stop_lon")
    return located.select(
        *PATTERN,
        F.row_number().over(w).cast("int").alias("stop_order"),
        "stop_id",
        "stop_sequence",
        "stop_lat",
        "stop_lon",
    )


def review_table(criteria: DataFrame) -> DataFrame:
    """High-frequency patterns with direction names and route-period keys, for review."""
    return criteria.select(
        "feed_id",
        "agency",
        "route_id",
        direction_name("direction_id").alias("direction"),
        "trip_headsign",
        "period",
        dash_key("agency", "route_id", direction_name("direction_id")).alias("route_pattern_id"),
        dash_key("agency", "route_id", "period").alias("route_period_id"),
        "total_trips",
        "headway",
        "pattern_count",
        "tpa_criteria",
    )
