"""Reading the timetable, catalog and layer tables.

All feeds live in one table per GTFS file, keyed by ``feed_id``; ids are
only unique within a feed, so every join key carries ``feed_id``.  Tables
are read lazily from Parquet so filters and column pruning reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

GTFS_TABLES = ("stop_times", "trips", "routes", "stops", "calendar", "shapes")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The timetable tables of many feeds, each with a ``feed_id`` column."""

    stop_times: DataFrame
    trips: DataFrame
    routes: DataFrame
    stops: DataFrame
    calendar: DataFrame
    shapes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(**{t: read_table(spark, root, t) for t in GTFS_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
