"""Export jobs: GeoJSON stop features, sorted timetable CSV, GeoPackage files per feed.

Every writer runs in the executors: text and CSV through Spark's own
writers partitioned by feed, GeoPackages through one grouped pandas step
per feed.  Rows are gathered by feed before they are written, so the number
of files follows the number of feeds, not feeds times tasks.  Output folders default to fresh folders under the session's
shared work root.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.times import clock_text
from headway.operators import archive as A
from headway.operators import shapes as G
from headway.plans.timetable import Timetable
from headway.session import new_run_folder
from headway.sinks import geopackage as GP
from headway.sources.tables import Feeds

TIMETABLE_SORT = ["agency", "route_id", "direction_id", "trip_headsign", "stop_sequence", "arrival_text"]


def stop_features(stop_layer: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per stop-layer row."""
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"), F.array("stop_lon", "stop_lat").alias("coordinates")).alias("geometry"),
            F.struct("stop_id", "stop_name", "visit_count", "route_count").alias("properties"),
        )
    )
    return stop_layer.select("feed_id", "stop_id", feature.alias("feature"))


def export_stop_geojson(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write each feed's stops as GeoJSON features (one per line) and return the features.

    Features go to ``<out_root>/features/feed_id=<feed>/`` as text; a
    FeatureCollection per feed goes to ``<out_root>/collections/``.
    """
    f = Feeds.read(spark, root)
    feats = stop_features(A.stop_layer(f.stops, f.stop_times, f.trips))
    target = out_root or new_run_folder(spark, "stop_geojson")
    gathered = feats.select("feed_id", "feature").hint("rebalance", "feed_id")
    gathered.write.mode("overwrite").partitionBy("feed_id").text(f"{target}/features")
    written = spark.read.schema("value string, feed_id string").text(f"{target}/features").select(
        "feed_id", F.col("value").alias("feature"), F.get_json_object("value", "$.properties.stop_id").alias("stop_id")
    )
    collections = written.groupBy("feed_id").agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.collect_list("feature"), ","),
            F.lit("]}"),
        ).alias("value")
    )
    collections.write.mode("overwrite").partitionBy("feed_id").text(f"{target}/collections")
    return written.select("feed_id", "stop_id", "feature")


def ordered_timetable_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write each feed's weekday peak timetable as CSV sorted inside every file, nulls last."""
    tt = Timetable.read(spark, root)
    rows = tt.peak_visits.select(
        "feed_id",
        "agency",
        "route_id",
        "direction_id",
        "trip_headsign",
        "trip_id",
        "stop_id",
        "stop_sequence",
        clock_text(F.col("arrival_s")).alias("arrival_text"),
        "period",
    )
    target = out_root or new_run_folder(spark, "timetable_csv")
    (
        rows.hint("rebalance", "feed_id")
        .sortWithinPartitions("feed_id", *[F.col(c).asc_nulls_last() for c in TIMETABLE_SORT])
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("feed_id")
        .csv(f"{target}/timetable")
    )
    return rows


def _feed_package(target: str):
    def build(key, stops: pd.DataFrame, routes: pd.DataFrame) -> pd.DataFrame:
        feed_id = key[0]
        con = GP.new_database()
        GP.add_layer(
            con,
            "stops",
            "POINT",
            ["stop_id", "stop_name", "visit_count", "route_count"],
            stops[["stop_id", "stop_name", "visit_count", "route_count"]].itertuples(index=False, name=None),
            [GP.point_blob(float(a), float(b)) for a, b in zip(stops["stop_lon"], stops["stop_lat"])],
        )
        lines = [[[(float(p["lon"]), float(p["lat"])) for p in line] for line in ls] for ls in routes["lines"]]
        GP.add_layer(
            con,
            "routes",
            "MULTILINESTRING",
            ["route_id", "route_short_name", "route_long_name", "route_type", "length_m"],
            routes[["route_id", "route_short_name", "route_long_name", "route_type", "length_m"]].itertuples(
                index=False, name=None
            ),
            [GP.multiline_blob(ls) for ls in lines],
        )
        con.commit()
        data = con.serialize()
        con.close()
        path = f"{target}/{feed_id}.gpkg"
        size = GP.write_bytes_atomically(data, path)
        return pd.DataFrame(
            {
                "feed_id": [feed_id],
                "path": [path],
                "stops": [len(stops)],
                "routes": [len(routes)],
                "bytes": [size],
            }
        )

    return build


def export_geopackage(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write one GeoPackage per feed (stop and route layers) and return the manifest of files written."""
    f = Feeds.read(spark, root)
    stops = A.stop_layer(f.stops, f.stop_times, f.trips)
    routes = G.route_layer(f.routes, f.trips, G.shape_lines(f.shapes))
    target = out_root or new_run_folder(spark, "geopackage")
    manifest = (
        stops.groupBy("feed_id")
        .cogroup(routes.groupBy("feed_id"))
        .applyInPandas(_feed_package(target), "feed_id string, path string, stops long, routes long, bytes long")
    )
    written = f"{target}/_manifest"
    manifest.write.mode("overwrite").parquet(written)
    return spark.read.parquet(written)


LAYER_COLUMNS = "source string, fid long, geometry_type string, lines array<array<array<double>>>, attributes string"


def read_geopackage_layer(spark: SparkSession, paths: str, layer: str) -> DataFrame:
    """Read one named layer from many GeoPackage files into one table.

    Returns ``source`` (file path), ``fid``, ``geometry_type``, ``lines`` (each
    a list of [lon, lat]; a point is a line of one), the first point's
    ``lon``/``lat`` and the other attributes as a JSON text.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gpkg").load(paths).select("path", "content")

    def read(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                df = GP.read_layer(bytes(content), layer)
                attrs = df.drop(columns=["fid", "geometry_type", "lines"])
                out.append(
                    pd.DataFrame(
                        {
                            "source": path,
                            "fid": df["fid"].astype("int64"),
                            "geometry_type": df["geometry_type"],
                            "lines": df["lines"],
                            "attributes": [json.dumps(r, default=str) for r in attrs.to_dict("records")],
                        }
                    )
                )
            if out:
                yield pd.concat(out, ignore_index=True)

    layers = files.mapInPandas(read, LAYER_COLUMNS)
    first = F.get(F.get("lines", F.lit(0)), F.lit(0))
    return layers.withColumns({"lon": F.get(first, F.lit(0)), "lat": F.get(first, F.lit(1))})


def read_geopackage_layers(spark: SparkSession, root: str, layer: str = "stops") -> DataFrame:
    """Export the per-feed GeoPackages of the tables, then read one layer back from all of them."""
    manifest = export_geopackage(spark, root)
    folder = manifest.select("path").first()
    if folder is None:
        return spark.createDataFrame([], f"{LAYER_COLUMNS}, lon double, lat double")
    return read_geopackage_layer(spark, folder["path"].rsplit("/", 1)[0], layer)
