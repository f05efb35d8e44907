"""Catalog, archive and history jobs against their plain-SQL statements and hand-made cases."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from headway.operators import archive as A
from headway.operators import catalog as C
from headway.plans import archive as PA
from headway.plans import archive_sql as QA
from headway.plans import catalog as PC
from headway.plans import catalog_sql as QC

CATALOG_JOBS = ["operator_registry", "operator_crosswalk", "flatten_feed_listings", "listings_to_catalog",
                "first_feed_per_operator_year", "pending_feeds", "feed_paths"]
ARCHIVE_JOBS = ["stop_layer", "service_dates", "stop_frequencies", "interpolate_stop_times", "validate_feeds",
                "load_gtfs_feeds", "weekday_service_by_operator_year", "operator_snapshot_changes",
                "qualifying_routes_by_operator_year"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job", CATALOG_JOBS)
def test_catalog_job_matches_sql(spark, request, folder, job):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(PC, job)(spark, root), duck(root), getattr(QC, job.upper() + "_SQL"))


@pytest.mark.parametrize("job", ARCHIVE_JOBS)
def test_archive_job_matches_sql(spark, sf01, job):
    assert_same_rows(getattr(PA, job)(spark, sf01), duck(sf01), getattr(QA, job.upper() + "_SQL"))


@pytest.mark.parametrize("job", ["stop_layer", "interpolate_stop_times", "validate_feeds", "stop_frequencies"])
def test_archive_job_matches_sql_on_odd_rows(spark, odd, job):
    assert_same_rows(getattr(PA, job)(spark, odd), duck(odd), getattr(QA, job.upper() + "_SQL"))


CAT_SCHEMA = ("index bigint, filename string, year int, date_exported string, operator string, pathname string, "
              "source string, s3pathname string, processed boolean, stops_processed int")


def test_pending_skips_group_whose_first_feed_is_done(spark):
    rows = [
        (0, "a_1.zip", 2015, "2015.01.01", "A", "p/a_1.zip", "s", None, True, 1),
        (1, "a_2.zip", 2015, "2015.02.01", "A", "p/a_2.zip", "s", None, False, 0),
        (2, "b_1.zip", 2015, "2015.01.01", "07", "p/b_1.zip", "s", "NA", False, 0),
        (3, "b_2.zip", 2016, "2016.01.01", "07", "p/b_2.zip", "s", "", False, None),
    ]
    cat = spark.createDataFrame(rows, CAT_SCHEMA)
    got = {r["index"] for r in C.pending_feeds(cat).collect()}
    assert got == {2}
    paths = {r["index"]: r.s3 for r in C.feed_paths(cat).collect()}
    assert paths[2] is None and paths[3] is None


def test_append_new_archives_keeps_repeats_and_raises_indexes(spark):
    cat = spark.createDataFrame([(5, "x.zip", 2015, "2015.01.01", "A", "p", "s", None, True, 1)], CAT_SCHEMA)
    new = spark.createDataFrame(
        [("x.zip", 2015, "2015.01.01", "A", "u1", "gtfs_data_exchange"),
         ("y.zip", 2016, "2016.01.01", "A", "u2", "gtfs_data_exchange"),
         ("y.zip", 2016, "2016.01.01", "A", "u2", "gtfs_data_exchange")],
        "filename string, year int, date_exported string, operator string, pathname string, source string",
    )
    out = C.append_new_archives(cat, new).collect()
    assert len(out) == 3
    added = [r for r in out if r.filename == "y.zip"]
    assert len({r["index"] for r in added}) == 2 and all(r["index"] > 5 for r in added)
    assert all(r.processed is False and r.stops_processed == 0 and r.s3pathname is None for r in added)


def test_listing_dates_follow_time_zone(spark):
    listings = spark.createDataFrame(
        [("r1", "ag", None, {"datafiles": [{"file_url": "u", "filename": "f.zip", "date_added": 1325376000.9}]})],
        "response_id string, agency_key string, fetched_at timestamp_ntz, "
        "data struct<datafiles: array<struct<file_url: string, filename: string, date_added: double>>>",
    )
    ops = spark.createDataFrame([("AG", "ag")], "private_code string, dataexchange_id string")
    utc = C.listings_to_catalog(listings, ops).first()
    west = C.listings_to_catalog(listings, ops, tz="America/Los_Angeles").first()
    assert (utc.date_exported, utc.year) == ("2012.01.01", 2012)
    assert (west.date_exported, west.year) == ("2011.12.31", 2011)


def test_hops_follow_sequence_not_file_order(spark):
    st = spark.createDataFrame(
        [("f", "t1", None, None, "C", 30), ("f", "t1", None, None, "A", 10), ("f", "t1", None, None, "B", 20),
         ("f", "t2", None, None, "A", 1), ("f", "t2", None, None, "B", 2), ("f", "t2", None, None, "B", 2)],
        "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int",
    )
    stops = spark.createDataFrame(
        [("f", "A", "a", 37.7, -122.3, None), ("f", "B", "b", 37.71, -122.3, None),
         ("f", "C", "c", 37.72, -122.3, None), ("f", "C", "c2", 37.73, -122.3, None)],
        "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double, zone_id string",
    )
    hops = {(r.from_stop_id, r.to_stop_id): (r.trip_count, r.length_m) for r in A.hop_layer(st, stops).collect()}
    assert set(hops) == {("A", "B"), ("B", "C")}
    assert hops[("A", "B")][0] == 2 and hops[("B", "C")][0] == 1
    assert 1100 < hops[("A", "B")][1] < 1120 and hops[("B", "C")][1] is None


@pytest.fixture
def archive_root(spark, sf001):
    """A table folder whose catalog lists every feed once and one archive without rows."""
    root = f"{tempfile.mkdtemp(prefix='run-')}/tables"
    for t in PA.GTFS_TABLES:
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    feeds = [r.feed_id for r in spark.read.parquet(f"{sf001}/trips.parquet").select("feed_id").distinct().collect()]
    rows = [(i, f"{f}.zip", 2010, "2010.01.01", f"OP{i}", f"p/{f}.zip", "s", None, False, 0) for i, f in enumerate(feeds)]
    rows.append((len(rows), "ghost_20100101.zip", 2011, "2011.01.01", "GH", "p/ghost.zip", "s", None, False, 0))
    spark.createDataFrame(rows, CAT_SCHEMA).write.parquet(f"{root}/feed_catalog.parquet")
    return root


def test_archive_second_run_processes_nothing(spark, archive_root):
    state = f"{archive_root}/state"
    first = PA.historical_archive(spark, archive_root, state_root=state).collect()
    ghost = [r for r in first if r.operator == "GH"][0]
    assert ghost.succeeded is False and ghost.error_message == "missing stop_times" and ghost.stops_processed == 1
    ok = [r for r in first if r.operator != "GH"]
    assert all(r.succeeded and r.error_message == "" and r.stops_processed == 1 and r.processed for r in ok)
    assert all(r.stops_count > 0 for r in ok)
    second = PA.historical_archive(spark, archive_root, state_root=state).collect()
    assert len(second) == len(first) and all(r.succeeded is None and r.processed for r in second)
    assert spark.read.parquet(f"{state}/layers/stops").select("run_id").distinct().count() == 1


def test_archive_stopped_before_its_status_is_saved(spark, archive_root):
    state = f"{archive_root}/state"
    tables = {t: spark.read.parquet(f"{archive_root}/{t}.parquet") for t in PA.GTFS_TABLES}
    pending = C.pending_feeds(spark.read.parquet(f"{archive_root}/feed_catalog.parquet").select(*C.CATALOG_COLUMNS))
    PA.archive_feeds(spark, pending, tables, state)  # the layers are written, then the run ends
    done = PA.historical_archive(spark, archive_root, state_root=state)
    stops = spark.read.parquet(f"{state}/layers/stops")
    assert stops.count() == stops.select("feed_id", "stop_id").distinct().count() == done.agg(F.sum("stops_count")).first()[0]
