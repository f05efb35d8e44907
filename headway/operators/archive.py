"""Historical archive layers: stops, hops, service dates, stop frequencies, feed checks.

Everything runs over all feeds together, keyed by ``feed_id``.  Visits are
made distinct before counting (archives repeat rows), hops come from a
window per trip, and departures per service date are computed once per
distinct set of services running that day, then joined to the dates, so
the work does not multiply by the number of days in a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import UTM10N, TransverseMercator, project
from headway.functions.text import feed_agency, strip_zip
from headway.functions.times import gtfs_date, is_blank_time, service_seconds, with_parsed_times
from headway.operators.schedule import WEEKDAYS, weekday_calendar

DAY_COLUMNS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
CORE_TABLES = ("stop_times", "trips", "routes", "stops", "calendar")


def stop_positions(stops: DataFrame, crs: TransverseMercator = UTM10N) -> DataFrame:
    """One projected position per (feed_id, stop_id), null when the stop has no single known position."""
    agg = stops.groupBy("feed_id", "stop_id").agg(
        F.count_if(F.col("stop_lat").isNull() | F.col("stop_lon").isNull()).alias("n_null"),
        F.min("stop_lat").alias("lat_lo"),
        F.max("stop_lat").alias("lat_hi"),
        F.min("stop_lon").alias("lon_lo"),
        F.max("stop_lon").alias("lon_hi"),
    )
    single = (F.col("n_null") == 0) & (F.col("lat_lo") == F.col("lat_hi")) & (F.col("lon_lo") == F.col("lon_hi"))
    lon = F.when(single, F.col("lon_lo"))
    lat = F.when(single, F.col("lat_lo"))
    x, y = project(lon, lat, crs)
    return agg.select("feed_id", "stop_id", x.alias("x"), y.alias("y"))


def visits_by_trip(stop_times: DataFrame) -> DataFrame:
    """Distinct visits dealt out and sorted by trip, so that later steps on trips neither shuffle nor sort them.

    Equal visits are neighbours after the sort, of which the first is kept.  The
    memory this takes is that of one sort, whereas ``distinct`` holds all visits twice.
    """
    known = ("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")
    columns = sorted(stop_times.columns, key=lambda c: known.index(c) if c in known else len(known))
    equal = Window.partitionBy(*columns).orderBy(columns[-1])
    return (
        stop_times.repartition("feed_id", "trip_id")
        .withColumn("nth", F.row_number().over(equal))
        .where("nth = 1")
        .drop("nth")
    )


def stop_layer(stops: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop points of every feed with their distinct-visit and route counts."""
    points = (
        stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
        .select("feed_id", "stop_id", "stop_name", "stop_lat", "stop_lon")
        .distinct()
    )
    # Null route ids count as one route, so they are kept inside structs.
    trip_routes = trips.groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_set(F.struct("route_id"))).alias("routes"))
    # Visits are counted by the routes of their trip first: only few rows for each stop are left to gather.
    counts = (
        visits_by_trip(stop_times)
        .join(trip_routes, ["feed_id", "trip_id"], "left")
        .groupBy("feed_id", "stop_id", "routes")
        .agg(F.count(F.lit(1)).alias("visits"))
        .groupBy("feed_id", "stop_id")
        .agg(F.sum("visits").alias("visit_count"), F.collect_set("routes").alias("routes"))
        .withColumn("route_count", F.size(F.array_distinct(F.flatten("routes"))))
        .drop("routes")
    )
    return (
        points.join(counts, ["feed_id", "stop_id"], "left")
        .select(
            "feed_id",
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            F.coalesce("visit_count", F.lit(0)).cast("bigint").alias("visit_count"),
            F.coalesce("route_count", F.lit(0)).cast("bigint").alias("route_count"),
        )
    )


def trip_hops(stop_times: DataFrame) -> DataFrame:
    """Consecutive stops of each trip (distinct visits ordered by sequence, then stop id)."""
    visits = visits_by_trip(stop_times)
    w = Window.partitionBy("feed_id", "trip_id").orderBy("stop_sequence", "stop_id", "arrival_time", "departure_time")
    return (
        visits.withColumn("to_stop_id", F.lead("stop_id").over(w))
        .where(F.col("to_stop_id").isNotNull())
        .select("feed_id", "trip_id", F.col("stop_id").alias("from_stop_id"), "to_stop_id")
    )


def hop_layer(stop_times: DataFrame, stops: DataFrame, crs: TransverseMercator = UTM10N) -> DataFrame:
    """Directed hops with the number of distinct trips using each and its length in metres."""
    hops = trip_hops(stop_times).distinct()
    counted = hops.groupBy("feed_id", "from_stop_id", "to_stop_id").agg(F.count(F.lit(1)).alias("trip_count"))
    pos = stop_positions(stops, crs)
    a = pos.select("feed_id", F.col("stop_id").alias("from_stop_id"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    b = pos.select("feed_id", F.col("stop_id").alias("to_stop_id"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    return (
        counted.join(a, ["feed_id", "from_stop_id"], "left")
        .join(b, ["feed_id", "to_stop_id"], "left")
        .select(
            "feed_id",
            "from_stop_id",
            "to_stop_id",
            F.col("trip_count").cast("bigint").alias("trip_count"),
            F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")).alias("length_m"),
        )
    )


def service_dates(calendar: DataFrame) -> DataFrame:
    """Dates each service runs: inside its date range and on a weekday flagged 1."""
    cal = calendar.select(
        "feed_id",
        "service_id",
        gtfs_date("start_date").alias("start"),
        gtfs_date("end_date").alias("end"),
        F.array(*[F.col(d) for d in DAY_COLUMNS]).alias("flags"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))
    days = cal.select(
        "feed_id", "service_id", "flags", F.explode(F.sequence("start", "end")).alias("service_date")
    ).where(F.get(F.col("flags"), F.dayofweek("service_date") - 1) == 1)
    return (
        days.select("feed_id", "service_id", "service_date")
        .distinct()
        .withColumn("weekday", F.lower(F.date_format("service_date", "EEEE")))
    )


def stop_frequencies(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per stop and service date: departures, first and last, and the busiest 60 minutes.

    Dates with the same set of running services share one computation:
    departures are grouped by (feed, service set, stop), and the per-date
    rows come from joining those figures to the dates of each set, which is
    known by its first date.  Trips
    meet their sets before their visits, which are far more numerous.
    """
    dates = service_dates(calendar)
    day_sets = dates.groupBy("feed_id", "service_date").agg(
        F.array_sort(F.collect_set("service_id")).alias("services")
    ).withColumn("set_key", F.min("service_date").over(Window.partitionBy("feed_id", "services")))
    members = (
        day_sets.select("feed_id", "set_key", "services")
        .distinct()
        .select("feed_id", "set_key", F.explode("services").alias("service_id"))
    )
    trip_sets = (
        trips.select("feed_id", "trip_id", "service_id")
        .join(members, ["feed_id", "service_id"])
        .select("feed_id", "trip_id", "set_key")
        .distinct()
    )
    deps = with_parsed_times(
        stop_times, {"dep_s": service_seconds("departure_time")}, ["feed_id", "trip_id", "stop_id"]
    ).where(F.col("dep_s").isNotNull())
    at_once = (
        visits_by_trip(deps)
        .join(trip_sets, ["feed_id", "trip_id"])
        .repartition("feed_id", "set_key", "stop_id")
        .groupBy("feed_id", "set_key", "stop_id", "dep_s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("feed_id", "set_key", "stop_id").orderBy("dep_s").rangeBetween(0, 3599)
    stats = (
        at_once.withColumn("in_hour", F.sum("n").over(w))
        .groupBy("feed_id", "set_key", "stop_id")
        .agg(
            F.sum("n").alias("departures"),
            F.min("dep_s").alias("first_departure"),
            F.max("dep_s").alias("last_departure"),
            F.max("in_hour").alias("peak_hour_departures"),
        )
    )
    return day_sets.select("feed_id", "service_date", "set_key").join(stats, ["feed_id", "set_key"]).select(
        "feed_id",
        "stop_id",
        "service_date",
        F.col("departures").cast("bigint").alias("departures"),
        F.col("first_departure").cast("int").alias("first_departure"),
        F.col("last_departure").cast("int").alias("last_departure"),
        F.col("peak_hour_departures").cast("bigint").alias("peak_hour_departures"),
    )


def interpolate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Fill blank times linearly on stop position between the nearest timed stops of a trip.

    One sort for each trip serves everything: it drops repeated rows, numbers
    the stops and finds the timed ones around a blank.
    """
    columns = stop_times.columns
    visits = with_parsed_times(
        stop_times, {"a": service_seconds("arrival_time"), "d": service_seconds("departure_time")}, columns
    )
    first = ["stop_sequence", "stop_id", "arrival_time", "departure_time"]
    rest = [c for c in columns if c not in ("feed_id", "trip_id", *first)]
    order = Window.partitionBy("feed_id", "trip_id").orderBy(*first, *rest)
    # Equal rows share a rank, and only the first of them has it as its row number.
    visits = (
        visits.withColumns({"pos": F.dense_rank().over(order), "nth": F.row_number().over(order), "rank": F.rank().over(order)})
        .where("nth = rank")
        .drop("nth", "rank")
    )
    trip = f"partition by feed_id, trip_id order by {', '.join(f'`{c}`' for c in [*first, *rest])}"

    def fill(col: str):
        known = f"if({col} is null, null, struct(pos as p, {col} as t))"
        prev = F.expr(f"lag({known}) ignore nulls over ({trip})")
        nxt = F.expr(f"lead({known}) ignore nulls over ({trip})")
        # whole numbers up to the one division, so that exact results are not rounded down
        passed = (nxt["t"] - prev["t"]) * (F.col("pos") - prev["p"])
        value = (prev["t"] + F.floor(passed / (nxt["p"] - prev["p"]))).cast("int")
        return F.coalesce(F.col(col), value)

    filled = visits.withColumn("arrival_s", fill("a")).withColumn("departure_s", fill("d"))
    return filled.select(
        "feed_id",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_s",
        "departure_s",
        (
            (F.col("a").isNull() & F.col("arrival_s").isNotNull())
            | (F.col("d").isNull() & F.col("departure_s").isNotNull())
        ).alias("interpolated"),
    )


def feeds_with_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct feed ids present in any of the given tables."""
    ids = None
    for df in tables.values():
        part = df.select("feed_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def validate_feeds(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed counts of bad and blank times, repeated visits, orphans, repeated stops, missing tables."""
    st = tables["stop_times"]
    feeds = (
        catalog.where(F.col("filename").endswith(".zip"))
        .select(strip_zip("filename").alias("feed_id"))
        .unionByName(feeds_with_rows(tables))
        .distinct()
    )
    times = st.groupBy("feed_id").agg(
        F.count_if(~is_blank_time("arrival_time") & service_seconds("arrival_time").isNull()).alias("bad_times"),
        F.count_if(is_blank_time("arrival_time")).alias("blank_times"),
    )
    dups = (
        st.groupBy(*st.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("feed_id")
        .agg(F.sum(F.col("n") - 1).alias("duplicate_visits"))
    )
    orphan_trips = (
        st.join(tables["trips"].select("feed_id", "trip_id").distinct(), ["feed_id", "trip_id"], "left_anti")
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("orphan_trips"))
    )
    orphan_stops = (
        st.join(tables["stops"].select("feed_id", "stop_id").distinct(), ["feed_id", "stop_id"], "left_anti")
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("orphan_stops"))
    )
    dup_stops = (
        tables["stops"]
        .groupBy("feed_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("duplicate_stop_ids"))
    )
    present = None
    for name in CORE_TABLES:
        flag = tables[name].select("feed_id").distinct().withColumn(f"has_{name}", F.lit(1))
        present = flag if present is None else present.join(flag, "feed_id", "full")
    missing = sum(F.when(F.col(f"has_{n}").isNull(), 1).otherwise(0) for n in CORE_TABLES)
    present = present.select("feed_id", *[f"has_{n}" for n in CORE_TABLES])
    out = feeds
    for part in (times, dups, orphan_trips, orphan_stops, dup_stops, present):
        out = out.join(part, "feed_id", "left")
    return out.select(
        "feed_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("bad_times", "blank_times", "duplicate_visits", "orphan_trips", "orphan_stops", "duplicate_stop_ids")
        ],
        missing.cast("int").alias("missing_tables"),
        (missing == 0).alias("ok"),
    )


def typed_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Timetable tables with ids as text, times as unwrapped seconds and calendar dates as dates."""
    st = tables["stop_times"]
    out = dict(tables)
    out["stop_times"] = with_parsed_times(
        st,
        {"arrival_s": service_seconds("arrival_time"), "departure_s": service_seconds("departure_time")},
        [c for c in st.columns if c not in ("arrival_time", "departure_time")],
    )
    cal = tables["calendar"]
    out["calendar"] = cal.withColumn("start_date", gtfs_date("start_date")).withColumn("end_date", gtfs_date("end_date"))
    out["routes"] = tables["routes"].withColumn("agency_id", F.coalesce(F.col("agency_id"), feed_agency("feed_id")))
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Input and distinct row counts per feed and table."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.groupBy("feed_id").agg(
                F.lit(name).alias("table_name"),
                F.sum("n").cast("bigint").alias("rows_in"),
                F.count(F.lit(1)).cast("bigint").alias("rows_distinct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekday_trips(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (feed_id, trip_id) of trips on full-weekday services."""
    services = weekday_calendar(calendar, WEEKDAYS).select("feed_id", "service_id").distinct()
    return trips.join(services, ["feed_id", "service_id"], "left_semi").select("feed_id", "trip_id").distinct()
