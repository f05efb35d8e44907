"""High-frequency bus service jobs over all feeds of a table folder.

Each public function takes a session and the folder holding the tables
(``stop_times.parquet``, ``trips.parquet``, ...) and returns a lazy
DataFrame.  They share one chain of operators, built by ``Timetable``:

    stop_times -> peak visits -> distinct visits -> stop headways
      -> high-frequency stop rows -> pattern headways -> criteria
      -> both directions or loop -> qualifying routes

The chain reads ``stop_times`` once per job, filters it to peak windows
before any join, and aggregates before every further shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import config
from headway.operators import schedule as S
from headway.session import stored
from headway.sources.tables import Feeds


class Timetable:
    """Lazily built stages of the weekday peak analysis of all feeds."""

    def __init__(self, feeds: Feeds, hf_below: int = config.HF_HEADWAY_BELOW, peak_times: DataFrame | None = None):
        """``peak_times`` replaces the feeds' visits where their times are parsed already."""
        self.feeds = feeds
        self.hf_below = hf_below
        self.peak_times = S.peak_times(feeds.stop_times) if peak_times is None else peak_times

    @classmethod
    def read(cls, spark: SparkSession, root: str, **kw) -> "Timetable":
        return cls(Feeds.read(spark, root), **kw)

    @cached_property
    def trip_patterns(self) -> DataFrame:
        f = self.feeds
        return S.trip_patterns(f.trips, f.routes, f.calendar)

    @cached_property
    def peak_visits(self) -> DataFrame:
        return S.peak_visits(self.peak_times, self.trip_patterns, self.feeds.stops)

    @cached_property
    def distinct_peak_visits(self) -> DataFrame:
        return S.distinct_peak_visits(self.peak_visits)

    @cached_property
    def stop_headways(self) -> DataFrame:
        return S.known_stop_headways(self.peak_times, self.trip_patterns, self.feeds.stops)

    @cached_property
    def hf_stop_headways(self) -> DataFrame:
        return S.high_frequency_stops(self.stop_headways, self.hf_below)

    @cached_property
    def pattern_headways(self) -> DataFrame:
        return S.pattern_headways(self.stop_headways)

    @cached_property
    def hf_pattern_headways(self) -> DataFrame:
        return S.pattern_headways(self.hf_stop_headways)

    @cached_property
    def tpa_criteria(self) -> DataFrame:
        return S.tpa_criteria(self.hf_pattern_headways)

    @cached_property
    def both_directions_or_loop(self) -> DataFrame:
        return S.both_directions_or_loop(self.hf_pattern_headways)

    @cached_property
    def qualifying_routes(self) -> DataFrame:
        return S.qualifying_routes(self.both_directions_or_loop)

    @cached_property
    def nearly_qualifying_routes(self) -> DataFrame:
        return S.nearly_qualifying_routes(self.both_directions_or_loop)

    @cached_property
    def non_qualifying_routes(self) -> DataFrame:
        return S.non_qualifying_routes(self.pattern_headways, self.qualifying_routes)

    @cached_property
    def route_direction_stats(self) -> DataFrame:
        return S.route_direction_stats(self.hf_pattern_headways)

    @cached_property
    def hf_pattern_stops(self) -> DataFrame:
        return S.hf_pattern_stops(self.stop_headways, self.tpa_criteria)

    @cached_property
    def hf_stop_locations(self) -> DataFrame:
        return S.hf_stop_locations(self.hf_pattern_stops, self.feeds.stops)

    @cached_property
    def stops_in_both_periods(self) -> DataFrame:
        return S.stops_in_both_periods(self.hf_stop_locations)

    @cached_property
    def peak_listing(self) -> DataFrame:
        return S.peak_listing(self.peak_visits, self.tpa_criteria)

    @cached_property
    def route_stop_lists(self) -> DataFrame:
        return S.route_stop_lists(self.hf_pattern_headways, self.peak_visits, self.feeds.stops)

    @cached_property
    def review_table(self) -> DataFrame:
        return S.review_table(self.tpa_criteria)


class StoredTimetable(Timetable):
    """The same stages for jobs that use stop headways in several branches: they are written once and read back."""

    @cached_property
    def stop_headways(self) -> DataFrame:
        return stored(S.known_stop_headways(self.peak_times, self.trip_patterns, self.feeds.stops), "stop-headways")


def normalize_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Visit times parsed into service seconds and wrapped clock times."""
    return S.normalize_stop_times(Feeds.read(spark, root).stop_times)


def peak_visits(spark: SparkSession, root: str) -> DataFrame:
    """Weekday bus visits in the morning or afternoon peak, tagged by period."""
    return Timetable.read(spark, root).peak_visits


def distinct_peak_visits(spark: SparkSession, root: str) -> DataFrame:
    """Peak visits with repeated trips and overlapping services collapsed."""
    return Timetable.read(spark, root).distinct_peak_visits


def stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Trips and headway per pattern, stop, sequence and period."""
    return Timetable.read(spark, root).stop_headways


def hf_stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Stop rows with a headway under 16 minutes."""
    return Timetable.read(spark, root).hf_stop_headways


def pattern_headways(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean trips and headway per pattern and period over all peak stops."""
    return Timetable.read(spark, root).pattern_headways


def hf_pattern_headways(spark: SparkSession, root: str) -> DataFrame:
    """Rounded means per pattern and period over high-frequency stop rows only."""
    return Timetable.read(spark, root).hf_pattern_headways


def tpa_criteria(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency patterns labelled by the number of such patterns on their route."""
    return Timetable.read(spark, root).tpa_criteria


def both_directions_or_loop(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency patterns of routes running both directions in the period, or loops."""
    return Timetable.read(spark, root).both_directions_or_loop


def qualifying_routes(spark: SparkSession, root: str) -> DataFrame:
    """Bus routes every 15 minutes or better, both ways or looping, in both weekday peaks."""
    return Timetable.read(spark, root).qualifying_routes


def nearly_qualifying_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes passing the direction-or-loop test in exactly one peak."""
    return Timetable.read(spark, root).nearly_qualifying_routes


def non_qualifying_routes(spark: SparkSession, root: str) -> DataFrame:
    """Peak bus routes that do not qualify, with means over all their peak stops."""
    return Timetable.read(spark, root).non_qualifying_routes


def route_direction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean AM and PM headway and trips per route and direction over high-frequency patterns."""
    return Timetable.read(spark, root).route_direction_stats


def hf_pattern_stops(spark: SparkSession, root: str) -> DataFrame:
    """Every peak stop of a high-frequency pattern with the pattern's figures."""
    return Timetable.read(spark, root).hf_pattern_stops


def hf_stop_locations(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency pattern stops with coordinates and route pattern id."""
    return Timetable.read(spark, root).hf_stop_locations


def stops_in_both_periods(spark: SparkSession, root: str) -> DataFrame:
    """High-frequency stop rows whose stop is served in both peaks."""
    return Timetable.read(spark, root).stops_in_both_periods


def peak_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every peak arrival of high-frequency patterns, for review."""
    return Timetable.read(spark, root).peak_listing


def route_stop_lists(spark: SparkSession, root: str) -> DataFrame:
    """Ordered distinct stops of each high-frequency pattern."""
    return Timetable.read(spark, root).route_stop_lists


def frequency_by_window(spark: SparkSession, root: str, hours: int = 4) -> DataFrame:
    """Whether each bus route is high-frequency in the ``hours`` after every full hour of the day.

    Windows overlap, and a visit counts in each one that holds it.  As in the
    peaks, both ends and the last minute are left out.
    """
    f = Feeds.read(spark, root)
    day = S.peak_times(f.stop_times, peaks=(("day", -1, 86400),))
    visits = day.join(S.trip_patterns(f.trips, f.routes, f.calendar), ["feed_id", "trip_id"])
    windows = [(str(h), 3600 * h, 3600 * (h + hours) - 60) for h in range(25 - hours)]
    headways = S.at_known_stops(S.overlapping_headways(visits, windows), f.stops)
    routes = S.frequency_by_period(stored(headways, "window-headways"))
    return routes.select(
        *S.ROUTE, F.col("period").cast("int").alias("window_start"), "patterns", "frequent_patterns", "meets", "headway"
    )
