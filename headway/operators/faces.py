"""Polygons of a map whose pieces share their edges.

The map comes as spans: stretches of scan lines that each belong to one piece.
Where the piece changes along a line lies a border point.  A border point is
tied to the one on the next line that divides the same two pieces, if both
pieces overlap there.  Points without a partner end halfway between the lines,
where a level edge separates what lies below from what lies above.  Every edge
is made once and knows the piece on either side, so that neighbours share it
and nothing overlaps or stays uncovered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import config
from headway.session import stored

RINGS = "array<array<array<struct<x:double,y:double>>>>"


def border_points(spans: DataFrame) -> DataFrame:
    """Points (row, x) where the piece changes from ``before`` to ``after``; empty text is no piece.

    ``spans`` has ``piece`` (text), ``row``, ``lo`` and ``hi``, and no two
    spans of a row overlap.  ``since`` and ``until`` are the neighbouring points.
    """
    ends = F.explode(F.array(
        F.struct(F.col("lo").alias("x"), F.col("piece").alias("after"), F.lit(None).cast("string").alias("before")),
        F.struct(F.col("hi").alias("x"), F.lit(None).cast("string").alias("after"), F.col("piece").alias("before")),
    ))
    points = spans.select("row", ends.alias("e")).groupBy("row", F.col("e.x").alias("x")).agg(
        F.coalesce(F.max("e.before"), F.lit("")).alias("before"), F.coalesce(F.max("e.after"), F.lit("")).alias("after")
    ).where("before != after")
    line = Window.partitionBy("row").orderBy("x")
    return points.select(
        "*", F.coalesce(F.lag("x").over(line), F.lit(float("-inf"))).alias("since"),
        F.coalesce(F.lead("x").over(line), F.lit(float("inf"))).alias("until"),
    )


def half_borders(points: DataFrame) -> DataFrame:
    """Where the border from every point meets the levels halfway to the next and the last line.

    Returns the points with ``level`` (halfway between the rows ``level`` and
    ``level + 1``) and ``at``, the place on it.  Partners meet in the middle;
    points between partnered ones keep their order.
    """
    upper = points.select("before", "after", (F.col("row") - 1).alias("row"), *[F.col(c).alias(f"up_{c}") for c in ("x", "since", "until")])
    overlap = (F.greatest("since", "up_since") < F.least("x", "up_x")) & (F.greatest("x", "up_x") < F.least("until", "up_until"))
    partners = points.join(upper, ["row", "before", "after"]).where(overlap)
    meeting = partners.select(F.col("row").alias("level"), ((F.col("x") + F.col("up_x")) / 2).alias("middle"), F.explode(F.array(
        F.struct("row", "x"), F.struct((F.col("row") + 1).alias("row"), F.col("up_x").alias("x"))
    )).alias("p")).select("level", "p.*", "middle")
    both = points.select("*", F.explode(F.array(F.col("row"), F.col("row") - 1)).alias("level"))
    order = Window.partitionBy("row", "level").orderBy("x")
    known = F.when(F.col("middle").isNotNull(), F.struct("x", "middle"))
    both = both.join(meeting, ["level", "row", "x"], "left").select(
        "row", "x", "before", "after", "level", "middle",
        F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("l"),
        F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("r"),
    )
    between = F.col("l.middle") + (F.col("x") - F.col("l.x")) * (F.col("r.middle") - F.col("l.middle")) / (F.col("r.x") - F.col("l.x"))
    beside = F.col("x") + F.coalesce(F.col("l.middle") - F.col("l.x"), F.col("r.middle") - F.col("r.x"), F.lit(0.0))
    at = F.when(F.col("middle").isNotNull(), F.col("middle")).when(F.col("l").isNotNull() & F.col("r").isNotNull(), between).otherwise(beside)
    return both.select("row", "x", "before", "after", "level", at.alias("at"))


def level_edges(halves: DataFrame) -> DataFrame:
    """Level edges (level, start, end) between a piece ``below`` and another one ``above``."""
    here = halves.groupBy("level", "at").agg(*[
        F.max(F.when(side, F.struct("x", "after")))["after"].alias(name)
        for name, side in (("below", F.col("row") == F.col("level")), ("above", F.col("row") > F.col("level")))
    ])
    order = Window.partitionBy("level").orderBy("at")
    edges = here.select(
        "level", F.col("at").alias("start"), F.lead("at").over(order).alias("end"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(order), F.lit("")).alias(c) for c in ("below", "above")],
    )
    return edges.where("end is not null and below != above")


def piece_edges(halves: DataFrame, step: float) -> DataFrame:
    """Directed edges (piece, x1, y1, x2, y2) with the piece on their left; each edge between two pieces comes twice."""
    line, level = (F.col("row") + 0.5) * step, (F.col("level") + 1) * F.lit(float(step))
    rising = F.col("row") == F.col("level")
    upright = halves.select(
        F.when(rising, F.col("x")).otherwise(F.col("at")).alias("x1"), F.when(rising, line).otherwise(level).alias("y1"),
        F.when(rising, F.col("at")).otherwise(F.col("x")).alias("x2"), F.when(rising, level).otherwise(line).alias("y2"),
        F.col("before").alias("left"), F.col("after").alias("right"),
    )
    flat = level_edges(halves).select(
        F.col("start").alias("x1"), level.alias("y1"), F.col("end").alias("x2"), level.alias("y2"),
        F.col("above").alias("left"), F.col("below").alias("right"),
    )
    sides = F.explode(F.array(
        F.struct(F.col("left").alias("piece"), "x1", "y1", "x2", "y2"),
        F.struct(F.col("right").alias("piece"), F.col("x2").alias("x1"), F.col("y2").alias("y1"), F.col("x1").alias("x2"), F.col("y1").alias("y2")),
    ))
    return upright.unionByName(flat).select(sides.alias("e")).select("e.*").where("piece != ''")


def simple_rings(edges: pd.DataFrame) -> Iterator[np.ndarray]:
    """Closed rings (first point repeated) that use every edge once and meet no point twice."""
    following = defaultdict(list)
    for x1, y1, x2, y2 in edges[["x1", "y1", "x2", "y2"]].itertuples(index=False):
        following[x1, y1].append((x2, y2))
    for start in list(following):
        while following[start]:
            path, place = [start], {start: 0}
            while path:
                ahead = following[path[-1]]
                if not ahead:
                    break
                point = ahead.pop()
                if point in place:
                    first = place[point]
                    yield np.array([*path[first:], point])
                    for passed in path[first + 1 :]:
                        del place[passed]
                    del path[first + 1 :]
                else:
                    place[point] = len(path)
                    path.append(point)


def ring_area(ring: np.ndarray) -> float:
    """Signed area, positive for rings that run anticlockwise."""
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def encloses(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    crossed = (y1 > point[1]) != (y2 > point[1])
    at = x1[crossed] + (point[1] - y1[crossed]) * (x2[crossed] - x1[crossed]) / (y2[crossed] - y1[crossed])
    return bool((at > point[0]).sum() % 2)


def _polygons(edges: pd.DataFrame) -> pd.DataFrame:
    """Outer rings, each followed by its holes, with the area and the length of all rings."""
    rings = [(ring_area(ring), ring) for ring in simple_rings(edges)]
    outer = sorted(((area, ring) for area, ring in rings if area > 0), key=lambda r: r[0])
    parts = [[ring] for _, ring in outer]
    for area, hole in rings:
        if area < 0:
            middle = (hole[0] + hole[1]) / 2  # no other ring of the piece has a point here
            parts[next(i for i, (size, ring) in enumerate(outer) if size > -area and encloses(ring, middle))].append(hole)
    length = sum(float(np.hypot(*np.diff(ring, axis=0).T).sum()) for _, ring in rings)
    polygons = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in parts]
    return pd.DataFrame({
        "piece": [edges["piece"].iloc[0]], "polygons": [polygons], "area_m2": [sum(a for a, _ in rings)], "perimeter_m": [length],
    })


def piece_polygons(spans: DataFrame, step: float = config.SPAN_STEP) -> DataFrame:
    """``polygons``, ``area_m2`` and ``perimeter_m`` of every ``piece`` of a map given as spans.

    The edges of one piece are joined to rings in one task; their number is
    bounded by the land that the piece covers, however many routes and stops
    formed it.
    """
    halves = stored(half_borders(stored(border_points(spans), "border-points")), "half-borders")
    return piece_edges(halves, step).groupBy("piece").applyInPandas(
        _polygons, f"piece string, polygons {RINGS}, area_m2 double, perimeter_m double"
    )
