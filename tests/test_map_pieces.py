"""Map pieces as polygons: areas, holes and shared edges of shapes with known answers."""

from __future__ import annotations

import math

import pytest

from headway.operators.faces import piece_polygons


def disc(row: int, cx: float, cy: float, r: float) -> tuple[float, float] | None:
    dy = (row + 0.5) * 10 - cy
    return (cx - math.sqrt(r * r - dy * dy), cx + math.sqrt(r * r - dy * dy)) if abs(dy) < r else None


def read(spark, spans):
    got = piece_polygons(spark.createDataFrame(spans, "piece string, row long, lo double, hi double")).collect()
    edges = {}
    for r in got:
        for ring in (ring for part in r.polygons for ring in part):
            points = [(p.x, p.y) for p in ring]
            assert points[0] == points[-1] and len(set(points)) == len(points) - 1
            for edge in zip(points, points[1:]):
                assert edge not in edges  # pieces do not overlap
                edges[edge] = r.piece
    return {r.piece: r for r in got}, edges


def test_ring_around_a_disc_shares_every_inner_edge(spark):
    spans = []
    for row in range(-60, 60):
        outer, inner = disc(row, 3.3, 0, 500), disc(row, 40, 17, 200)
        if outer and inner:
            spans += [("ring", row, outer[0], inner[0]), ("core", row, *inner), ("ring", row, inner[1], outer[1])]
        elif outer:
            spans.append(("ring", row, *outer))
    pieces, edges = read(spark, spans)
    ring, core = pieces["ring"], pieces["core"]
    assert [len(part) for part in ring.polygons] == [2] and [len(part) for part in core.polygons] == [1]
    assert core.area_m2 == pytest.approx(math.pi * 200**2, rel=2e-3)
    assert ring.area_m2 + core.area_m2 == pytest.approx(math.pi * 500**2, rel=1e-3)
    assert core.perimeter_m == pytest.approx(2 * math.pi * 200, rel=0.02)
    inner = [edge for edge, piece in edges.items() if piece == "core"]
    assert all(edges.get((b, a)) == "ring" for a, b in inner)


def test_three_pieces_leave_no_gap_where_one_ends(spark):
    # "b" ends between two lines, and "a" and "c" close up above it; "a" comes back further right.
    spans = [("a", 0, 0.0, 100.0), ("b", 0, 100.0, 160.0), ("c", 0, 160.0, 300.0), ("a", 0, 400.0, 450.0),
             ("a", 1, 0.0, 130.0), ("c", 1, 130.0, 300.0)]
    pieces, edges = read(spark, spans)
    outside = sum(a[0] * b[1] - b[0] * a[1] for a, b in edges if (b, a) not in edges) / 2
    assert sum(p.area_m2 for p in pieces.values()) == pytest.approx(outside) and outside == pytest.approx(6500)
    assert len(pieces["a"].polygons) == 2


def test_no_spans_no_pieces(spark):
    assert piece_polygons(spark.createDataFrame([], "piece string, row long, lo double, hi double")).isEmpty()
