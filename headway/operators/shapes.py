"""Shape points to lines, route multi-lines and distances to route lines.

Shape points are projected row by row (UTM zone 10N by default), so every
length is a plain sum over consecutive points computed with a window per
shape.  A line is gathered into one array only per shape or route, whose
size is bounded by the physical route, never by the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geo import UTM10N, TransverseMercator, project

SHAPE = ["feed_id", "shape_id"]


def projected_shape_points(shapes: DataFrame, crs: TransverseMercator = UTM10N) -> DataFrame:
    """Distinct shape points with projected coordinates and the step from the previous point."""
    pts = shapes.select(
        "feed_id", "shape_id", "shape_pt_sequence", F.col("shape_pt_lon").alias("lon"), F.col("shape_pt_lat").alias("lat")
    ).distinct()
    x, y = project("lon", "lat", crs)
    pts = pts.withColumns({"x": x, "y": y})
    w = Window.partitionBy(*SHAPE).orderBy("shape_pt_sequence", "lon", "lat")
    return (
        pts.withColumn("px", F.lag("x").over(w))
        .withColumn("py", F.lag("y").over(w))
        .withColumn("step_m", F.coalesce(F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py")), F.lit(0.0)))
    )


def shape_lines(shapes: DataFrame, crs: TransverseMercator = UTM10N) -> DataFrame:
    """One line per shape: its points in sequence order, their number and length in metres."""
    pts = projected_shape_points(shapes, crs)
    agg = pts.groupBy(*SHAPE).agg(
        F.array_sort(F.collect_list(F.struct("shape_pt_sequence", "lon", "lat"))).alias("seq_pts"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.sum("step_m").alias("length_m"),
    )
    return agg.select(
        *SHAPE,
        F.transform("seq_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("points"),
        "n_points",
        "length_m",
    )


def shape_segments(shapes: DataFrame, crs: TransverseMercator = UTM10N) -> DataFrame:
    """Consecutive point pairs of every shape, projected: (feed_id, shape_id, x1, y1, x2, y2)."""
    pts = projected_shape_points(shapes, crs)
    n = pts.groupBy(*SHAPE).agg(F.count(F.lit(1)).alias("n"))
    segs = pts.where(F.col("px").isNotNull()).select(
        *SHAPE, F.col("px").alias("x1"), F.col("py").alias("y1"), F.col("x").alias("x2"), F.col("y").alias("y2")
    )
    single = (
        pts.join(n.where(F.col("n") == 1), SHAPE)
        .select(*SHAPE, F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    )
    return segs.unionByName(single)


def route_layer(routes: DataFrame, trips: DataFrame, lines: DataFrame) -> DataFrame:
    """One multi-line per route from the distinct shapes its trips use, with route attributes."""
    used = trips.where(F.col("shape_id").isNotNull()).select("feed_id", "route_id", "shape_id").distinct()
    with_lines = used.join(lines, SHAPE)
    per_route = with_lines.groupBy("feed_id", "route_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_shapes"),
        F.array_sort(F.collect_list(F.struct("shape_id", "points"))).alias("sp"),
        F.sum("length_m").alias("length_m"),
    )
    attrs = routes.select("feed_id", "route_id", "route_short_name", "route_long_name", "route_type").distinct()
    return attrs.join(per_route, ["feed_id", "route_id"]).select(
        "feed_id",
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_type",
        "n_shapes",
        F.transform("sp", lambda s: s["points"]).alias("lines"),
        "length_m",
    )


def weekday_route_shapes(trips: DataFrame, weekday_calendar: DataFrame) -> DataFrame:
    """Distinct (feed_id, route_id, shape_id) used by trips of full-weekday services."""
    services = weekday_calendar.select("feed_id", "service_id").distinct()
    return (
        trips.where(F.col("shape_id").isNotNull())
        .join(services, ["feed_id", "service_id"], "left_semi")
        .select("feed_id", "route_id", "shape_id")
        .distinct()
    )


def route_segment_arrays(route_shapes: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (feed_id, route_id): number of shapes and the array of their projected segments."""
    joined = route_shapes.join(segments, SHAPE)
    return joined.groupBy("feed_id", "route_id").agg(
        F.countDistinct("shape_id").cast("int").alias("n_shapes"),
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("segs"),
    )
