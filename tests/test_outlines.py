"""Outlines of dissolved areas against closed forms."""

from __future__ import annotations

import json
import math

from headway import config
from headway.plans.spatial import write_major_stop_layers


def _near(value, expected, share=0.005):
    assert abs(value / expected - 1) < share, (value, expected)


def test_major_stop_layers_read_back(spark, tmp_path):
    # Two stops at one place, one elsewhere, and one without a place.
    stops = spark.createDataFrame(
        [("a", -122.4, 37.8), ("b", -122.4, 37.8), ("c", -122.1, 37.5), ("d", None, 37.5)],
        "stop_name_or_id string, lon double, lat double",
    )
    write_major_stop_layers(stops, str(tmp_path))

    def features(layer):
        rows = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/{layer}").collect()]
        return {f["properties"]["stop_name_or_id"]: f["geometry"] for f in rows}

    points, discs = features("points"), features("discs")
    assert {k: g["coordinates"] for k, g in points.items()} == {"a": [-122.4, 37.8], "b": [-122.4, 37.8], "c": [-122.1, 37.5]}
    assert set(discs) == set(points) and discs["a"] == discs["b"]
    for name, disc in discs.items():
        (ring,) = disc["coordinates"]
        lon, lat = points[name]["coordinates"]
        metres = [math.hypot((x - lon) * 111_320 * math.cos(math.radians(lat)), (y - lat) * 111_000) for x, y in ring]
        assert ring[0] == ring[-1] and all(abs(m / 804.672 - 1) < 0.01 for m in metres)


def scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD")
