"""Service history across archived feeds: per operator and year, and between snapshots.

A feed's operator, year and export date come from its least-index catalog
row (``<feed_id>.zip``).  Feeds without a catalog row are left out; so
are catalog rows without timetable rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.archive import visits_by_trip, weekday_trips
from headway.operators.areas import union_area
from headway.operators.catalog import catalog_feed_keys
from headway.operators.outlines import merged_spans
from headway.session import stored


def archived_feeds(catalog: DataFrame, feed_ids: DataFrame) -> DataFrame:
    """Feeds with timetable rows and a catalog row: feed_id, operator, year, date_exported, index."""
    return catalog_feed_keys(catalog).join(feed_ids, "feed_id", "left_semi")


def operator_snapshot_changes(
    catalog: DataFrame, feed_ids: DataFrame, routes: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Routes added and removed and weekday trips before and after, per consecutive feed pair of an operator."""
    feeds = archived_feeds(catalog, feed_ids)
    w = Window.partitionBy("operator").orderBy("date_exported", "index")
    pairs = (
        feeds.withColumn("feed_before", F.lag("feed_id").over(w))
        .where(F.col("feed_before").isNotNull())
        .select("operator", "feed_before", F.col("feed_id").alias("feed_after"))
    )
    route_ids = routes.select("feed_id", "route_id").distinct()
    after_routes = pairs.join(route_ids.withColumnRenamed("feed_id", "feed_after"), "feed_after")
    before_routes = pairs.join(route_ids.withColumnRenamed("feed_id", "feed_before"), "feed_before")
    added = (
        after_routes.join(
            route_ids.withColumnRenamed("feed_id", "feed_before"), ["feed_before", "route_id"], "left_anti"
        )
        .groupBy("operator", "feed_after")
        .agg(F.count(F.lit(1)).alias("routes_added"))
    )
    removed = (
        before_routes.join(
            route_ids.withColumnRenamed("feed_id", "feed_after"), ["feed_after", "route_id"], "left_anti"
        )
        .groupBy("operator", "feed_after")
        .agg(F.count(F.lit(1)).alias("routes_removed"))
    )
    wk = weekday_trips(trips, calendar).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(added, ["operator", "feed_after"], "left")
        .join(removed, ["operator", "feed_after"], "left")
        .join(wk.select(F.col("feed_id").alias("feed_before"), F.col("n").alias("wb")), "feed_before", "left")
        .join(wk.select(F.col("feed_id").alias("feed_after"), F.col("n").alias("wa")), "feed_after", "left")
        .select(
            "operator",
            "feed_before",
            "feed_after",
            F.coalesce("routes_added", F.lit(0)).cast("bigint").alias("routes_added"),
            F.coalesce("routes_removed", F.lit(0)).cast("bigint").alias("routes_removed"),
            F.coalesce("wb", F.lit(0)).cast("bigint").alias("weekday_trips_before"),
            F.coalesce("wa", F.lit(0)).cast("bigint").alias("weekday_trips_after"),
        )
    )


def qualifying_routes_by_operator_year(
    catalog: DataFrame, feed_ids: DataFrame, pattern_headways: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Per operator and year: feeds, peak bus routes, qualifying routes and their share."""
    feeds = archived_feeds(catalog, feed_ids).select("feed_id", "operator", "year")
    per_feed = feeds.groupBy("operator", "year").agg(F.count(F.lit(1)).alias("feeds"))
    peak = (
        pattern_headways.select("feed_id", "agency", "route_id")
        .distinct()
        .join(feeds, "feed_id")
        .groupBy("operator", "year")
        .agg(F.count(F.lit(1)).alias("peak_bus_routes"))
    )
    qual = qualifying.join(feeds, "feed_id").groupBy("operator", "year").agg(F.count(F.lit(1)).alias("qualifying"))
    out = per_feed.join(peak, ["operator", "year"], "left").join(qual, ["operator", "year"], "left")
    pbr = F.coalesce("peak_bus_routes", F.lit(0)).cast("bigint")
    q = F.coalesce("qualifying", F.lit(0)).cast("bigint")
    return out.select(
        "operator",
        "year",
        F.col("feeds").cast("bigint").alias("feeds"),
        pbr.alias("peak_bus_routes"),
        q.alias("qualifying"),
        F.when(pbr > 0, q / pbr).alias("share"),
    )


def weekday_service_by_operator_year(
    catalog: DataFrame, stop_times: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Per operator and year: weekday trips, their distinct visits and the stops they serve."""
    keys = catalog_feed_keys(catalog).select("feed_id", "operator", "year")
    wk = weekday_trips(trips, calendar).join(keys, "feed_id")
    trips_n = wk.groupBy("operator", "year").agg(F.count(F.lit(1)).alias("weekday_trips"))
    counted = stop_times.join(keys.select("feed_id"), "feed_id", "left_semi")
    at_stops = (
        visits_by_trip(counted)
        .join(wk, ["feed_id", "trip_id"])
        .groupBy("operator", "year", "feed_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    served = at_stops.groupBy("operator", "year").agg(
        F.sum("visits").alias("weekday_visits"), F.count(F.lit(1)).alias("stops_served")
    )
    return (
        trips_n.join(served, ["operator", "year"], "left")
        .select(
            "operator",
            "year",
            F.col("weekday_trips").cast("bigint").alias("weekday_trips"),
            F.coalesce("weekday_visits", F.lit(0)).cast("bigint").alias("weekday_visits"),
            F.coalesce("stops_served", F.lit(0)).cast("bigint").alias("stops_served"),
        )
    )


def archive_coverage(catalog: DataFrame, service_dates: DataFrame) -> DataFrame:
    """Per operator and calendar year: feeds with service, days covered and the longest run of days without.

    All years from an operator's first service date to its last are listed.
    """
    dated = service_dates.select("feed_id", "service_date").distinct().join(
        catalog_feed_keys(catalog).select("feed_id", "operator"), "feed_id"
    ).withColumn("year", F.year("service_date"))
    feeds = dated.groupBy("operator", "year").agg(F.count_distinct("feed_id").alias("feeds"))
    before = Window.partitionBy("operator", "year").orderBy("service_date")
    days = dated.select("operator", "year", "service_date").distinct().withColumn(
        "gap", F.datediff("service_date", F.coalesce(F.lag("service_date").over(before), F.make_date(F.col("year") - 1, F.lit(12), F.lit(31)))) - 1
    )
    covered = days.groupBy("operator", "year").agg(
        F.count("*").alias("covered_days"), F.max("gap").alias("gap"),
        F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
    )
    years = dated.groupBy("operator").agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    last_day = F.make_date("year", F.lit(12), F.lit(31))
    open_end = F.coalesce(F.datediff(last_day, "last_date"), F.dayofyear(last_day))
    return years.join(feeds, ["operator", "year"], "left").join(covered, ["operator", "year"], "left").select(
        "operator",
        "year",
        F.coalesce("feeds", F.lit(0)).cast("bigint").alias("feeds"),
        F.coalesce("covered_days", F.lit(0)).cast("bigint").alias("covered_days"),
        (F.coalesce("covered_days", F.lit(0)) / F.dayofyear(last_day)).alias("share"),
        F.greatest(F.coalesce("gap", F.lit(0)), open_end).alias("longest_gap_days"),
        "first_date",
        "last_date",
    )


def standing_feeds(catalog: DataFrame, feed_ids: DataFrame) -> DataFrame:
    """The feed (year, operator, feed_id) that stands for each operator in each year.

    That is the operator's latest feed of the year, or of the last year before
    that has one.  Years run to the last one of any feed.
    """
    feeds = archived_feeds(catalog, feed_ids)
    last = feeds.agg(F.max("year")).first()[0]
    latest = feeds.groupBy("operator", "year").agg(F.max(F.struct("date_exported", "index", "feed_id")).alias("r"))
    until = F.lead("year").over(Window.partitionBy("operator").orderBy("year")) - 1
    return latest.withColumn("until", F.coalesce(until, F.lit(last).cast("int"))).select(
        F.explode(F.sequence("year", "until")).alias("year"), "operator", "r.feed_id"
    )


def yearly_area_changes(feed_spans: DataFrame, standing: DataFrame, step: float) -> DataFrame:
    """Area covered in each year by its standing feeds, with what was gained and lost since the year before.

    ``feed_spans`` has scan-line spans (feed_id, row, lo, hi).  The area that
    two neighbouring years cover together tells both changes.
    """
    spans = feed_spans.join(standing.select("feed_id", "year"), "feed_id")
    merged = stored(merged_spans(spans.select(F.col("year").alias("region"), "row", "lo", "hi")), "year-spans")
    areas = union_area(merged, ["region"], step).select(F.col("region").alias("year"), "area_m2")
    pairs = merged.union(merged.withColumn("region", F.col("region") + 1))
    together = union_area(pairs, ["region"], step).select(F.col("region").alias("year"), F.col("area_m2").alias("both"))
    area, both = F.coalesce("area_m2", F.lit(0.0)), F.coalesce("both", F.lit(0.0))
    before = F.lag(area).over(Window.orderBy("year"))  # one row a year
    return standing.select("year").distinct().join(areas, "year", "left").join(together, "year", "left").select(
        "year", area.alias("area_m2"), F.when(before.isNotNull(), F.greatest(both - before, F.lit(0.0))).alias("gained_m2"),
        F.when(before.isNotNull(), F.greatest(both - area, F.lit(0.0))).alias("lost_m2"),
    )


def stop_changes(stops: DataFrame) -> DataFrame:
    """Stops added, dropped and kept between an operator's consecutive years with stops.

    ``stops`` has distinct rows (operator, year, stop_id, stop_name, x, y).
    For kept stops, ``renamed`` tells whether their sets of names differ and
    ``moved_m`` is the least distance between an old and a new position.
    """
    order = Window.partitionBy("operator").orderBy("year")
    years = stops.select("operator", "year").distinct().withColumn("previous_year", F.lag("year").over(order))
    years = years.where("previous_year is not null")
    earlier = stops.withColumnRenamed("year", "previous_year").join(years, ["operator", "previous_year"])
    key = ["operator", "year", "previous_year", "stop_id"]
    columns = [*key, "stop_name", "x", "y"]
    both = stops.join(years, ["operator", "year"]).select(*columns, F.lit(True).alias("new")).union(
        earlier.select(*columns, F.lit(False))
    )
    sides = [F.bool_or("new").alias("after"), F.bool_or(~F.col("new")).alias("before")]
    names = both.groupBy(*key, "stop_name").agg(*sides).groupBy(*key).agg(
        F.bool_or("after").alias("after"), F.bool_or("before").alias("before"),
        F.bool_or(F.col("after") != F.col("before")).alias("renamed"),
    )
    # Most stops keep a position; only the others have their positions compared.
    spots = both.where("x is not null").groupBy(*key, "x", "y").agg(*sides)
    stayed = spots.where("after and before").select(*key, F.lit(0.0).alias("moved_m")).distinct()
    left = spots.join(stayed, key, "left_anti")
    old = left.where("before").select(*key, F.col("x").alias("old_x"), F.col("y").alias("old_y"))
    moved = left.where("after").join(old, key).groupBy(*key).agg(
        F.min(F.hypot(F.col("x") - F.col("old_x"), F.col("y") - F.col("old_y"))).alias("moved_m")
    )
    kept = F.col("after") & F.col("before")
    return names.join(stayed.union(moved), key, "left").select(
        *key, F.when(kept, "kept").when(F.col("after"), "added").otherwise("dropped").alias("change"),
        F.when(kept, F.col("renamed")).alias("renamed"), "moved_m",
    )
