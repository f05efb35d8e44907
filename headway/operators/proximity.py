"""Distance joins between projected points, as grid equi-joins.

Points are bucketed into square cells as wide as the search radius, so
every neighbour lies in the same or one of the eight surrounding cells.
One side is expanded to its 3 x 3 block and joined on the cell key, then
the exact distance filters the candidates.  Rows at the same location on
the same route are collapsed to one weighted point first, so a dense hub
costs one candidate per route rather than one per pattern and period.
The plan is a sort-merge or hash equi-join; there is no cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.geo import point_segment_distance

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def cells(df: DataFrame, radius: float) -> DataFrame:
    return df.withColumn("cx", F.floor(F.col("x") / radius)).withColumn("cy", F.floor(F.col("y") / radius))


def block(df: DataFrame) -> DataFrame:
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    return (
        df.withColumn("o", F.explode(offsets))
        .withColumn("cx", F.col("cx") + F.col("o.dx"))
        .withColumn("cy", F.col("cy") + F.col("o.dy"))
        .drop("o")
    )


def neighbour_counts(
    points: DataFrame,
    radius: float,
    partition_keys: Sequence[str],
    group_keys: Sequence[str],
    is_neighbour,
    distinct_of: Sequence[str],
) -> DataFrame:
    """Weighted neighbour counts per distinct point.

    ``points`` has ``x``, ``y``, the ``group_keys`` identifying a point, and
    a weight column ``w``.  Candidates share ``partition_keys`` and a cell
    block; ``is_neighbour(left, right)`` decides which pairs count (the
    exact distance test ``<= radius`` is applied too).  Returns
    ``group_keys`` with ``n_rows`` (sum of neighbour weights) and
    ``n_distinct`` (distinct values of ``distinct_of`` among neighbours).
    """
    left = cells(points, radius).alias("l")
    right_cols = list(dict.fromkeys([*partition_keys, *group_keys, *distinct_of, "x", "y", "w"]))
    right = block(cells(points.select(*right_cols), radius)).alias("r")
    on = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*partition_keys, "cx", "cy"]]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    dist = F.hypot(F.col("l.x") - F.col("r.x"), F.col("l.y") - F.col("r.y"))
    pairs = left.join(right, cond).where((dist <= radius) & is_neighbour(F.col, "l", "r"))
    return pairs.groupBy(*[F.col(f"l.{k}").alias(k) for k in group_keys]).agg(
        F.sum(F.col("r.w")).alias("n_rows"),
        F.count_distinct(*[F.col(f"r.{k}") for k in distinct_of]).alias("n_distinct"),
    )


def other_route_neighbours(rows: DataFrame, radius: float, scope: str = "feed") -> DataFrame:
    """Count, for each row, the other rows on a different route within ``radius`` metres.

    ``rows`` needs feed_id, route_id, stop_lon, stop_lat, x and y.  With
    ``scope="feed"`` only rows of the same feed are compared; with
    ``scope="region"`` rows of every feed are.  Adds
    ``cnt_adjacent_hf_routes`` (neighbour rows, 0 if none) and
    ``cnt_adjacent_routes`` (their distinct routes).
    """
    key = ["feed_id", "route_id", "stop_lon", "stop_lat"]
    pts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("w"), F.first("x").alias("x"), F.first("y").alias("y"))
    part = ["feed_id"] if scope == "feed" else []

    def differ(col, l, r):
        other_route = col(f"{l}.route_id") != col(f"{r}.route_id")
        if scope == "feed":
            return other_route
        return (col(f"{l}.feed_id") != col(f"{r}.feed_id")) | other_route

    counts = neighbour_counts(pts, radius, part, key, differ, ["feed_id", "route_id"])
    return (
        rows.join(counts, key, "left")
        .withColumn("cnt_adjacent_hf_routes", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint"))
        .withColumn("cnt_adjacent_routes", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint"))
        .drop("n_rows", "n_distinct")
    )


def distance_to_route(rows: DataFrame, route_segments: DataFrame, offset: float = 0.0) -> DataFrame:
    """Add ``dist_m``: least distance from each row's point to its route's segments, less ``offset``.

    ``route_segments`` has one row per (feed_id, route_id) with ``segs`` and
    ``n_shapes``; a route without segments gives null.  Distances are
    computed once per distinct point and route, then joined back.
    """
    key = ["feed_id", "route_id", "stop_lon", "stop_lat"]
    pts = rows.select(*key, "x", "y").dropDuplicates(key)
    # One row per point and segment: the least distance is then a plain compiled aggregate.
    pairs = pts.join(route_segments, ["feed_id", "route_id"], "left").select(
        *key, "x", "y", "n_shapes", F.explode_outer("segs").alias("s")
    )
    apart = point_segment_distance(F.col("x"), F.col("y"), *[F.col(f"s.{c}") for c in ("x1", "y1", "x2", "y2")])
    least = pairs.groupBy(*key).agg(F.max("n_shapes").alias("n_shapes"), F.min(apart).alias("raw"))
    d = least.select(
        *key,
        F.coalesce(F.col("n_shapes"), F.lit(0)).cast("int").alias("n_shapes"),
        F.when(F.col("raw").isNotNull(), F.greatest(F.col("raw") - F.lit(offset), F.lit(0.0))).alias("dist_m"),
    )
    return rows.join(d, key, "left")
