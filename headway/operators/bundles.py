"""Timetables out of yearly archives that hold one zip file per feed."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched, zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.geo import UTM10N
from headway.functions.times import service_seconds

FEED_KEY = ["archive_id", "feed_path"]
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_RECORDS = 50_000


def _problem(feed: bytes) -> str | None:
    """Why a zipped feed cannot be read, or null."""
    try:
        broken = zipfile.ZipFile(io.BytesIO(feed)).testzip()
    except _UNREADABLE as e:
        return str(e)
    return f"{broken} is damaged" if broken else None


def unpack_feeds(archives: DataFrame) -> DataFrame:
    """One row per zipped feed of every archive, in whatever folder it lies.

    ``feed_path`` is its path inside the archive, ``feed`` its bytes and
    ``error`` the reason if it cannot be read.  An archive that cannot be
    opened gives one row without path and bytes.  Other files are left out.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, year, content in zip(batch["archive_id"], batch["year"], batch["content"]):
                try:
                    bundle = zipfile.ZipFile(io.BytesIO(content))
                except _UNREADABLE as e:
                    yield pd.DataFrame([(archive_id, year, None, None, str(e))], columns=columns)
                    continue
                for entry in bundle.infolist():
                    if entry.filename.lower().endswith(".zip"):
                        try:
                            feed = bundle.read(entry)
                            row = (archive_id, year, entry.filename, feed, _problem(feed))
                        except _UNREADABLE as e:
                            row = (archive_id, year, entry.filename, None, str(e))
                        yield pd.DataFrame([row], columns=columns)

    columns = ["archive_id", "year", "feed_path", "feed", "error"]
    return archives.select("archive_id", "year", "content").mapInPandas(
        unpack, "archive_id long, year int, feed_path string, feed binary, error string"
    )


def _file_records(feed: zipfile.ZipFile, file: str, columns: list[str]) -> Iterator[list[list[str | None]]]:
    """The records of a feed's text file in blocks, with the fields of ``columns`` bound by header name."""
    for name in [n for n in feed.namelist() if n.rsplit("/", 1)[-1] == file][:1]:
        csv.field_size_limit(1 << 30)
        with io.TextIOWrapper(feed.open(name), "utf-8-sig", "replace", newline="") as text:
            rows = csv.reader(text)
            header = {c.strip(): i for i, c in enumerate(next(rows, []))}
            places = [header.get(c, -1) for c in columns]
            for some in batched(filter(None, rows), _RECORDS):
                yield [[r[i] or None if 0 <= i < len(r) else None for i in places] for r in some]


def feed_records(feeds: DataFrame, file: str, columns: list[str]) -> DataFrame:
    """The records of one text file of every feed: its key and ``columns`` as text, bound by header name.

    The file may lie in a folder of its own and start with a byte-order mark.
    Text stays exact; empty fields and missing columns are null, a missing
    file has no records.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, feed_path, feed in zip(batch["archive_id"], batch["feed_path"], batch["feed"]):
                for records in _file_records(zipfile.ZipFile(io.BytesIO(feed)), file, columns):
                    yield pd.DataFrame([(archive_id, feed_path, *r) for r in records], columns=[*FEED_KEY, *columns])

    schema = ", ".join(["archive_id long", "feed_path string", *[f"{c} string" for c in columns]])
    return feeds.where("error is null").select(*FEED_KEY, "feed").mapInPandas(parse, schema)


# The columns of the timetable files and their types.
FILE_COLUMNS = {
    "stop_times": {"trip_id": "string", "arrival_time": "string", "departure_time": "string", "stop_id": "string",
                   "stop_sequence": "int"},
    "trips": {"route_id": "string", "service_id": "string", "trip_id": "string", "trip_headsign": "string",
              "direction_id": "int", "shape_id": "string"},
    "routes": {"route_id": "string", "agency_id": "string", "route_short_name": "string", "route_long_name": "string",
               "route_type": "int"},
    "stops": {"stop_id": "string", "stop_name": "string", "stop_lat": "double", "stop_lon": "double"},
    "calendar": {"service_id": "string", **dict.fromkeys(
        ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"), "int"
    ), "start_date": "string", "end_date": "string"},
    "shapes": {"shape_id": "string", "shape_pt_lat": "double", "shape_pt_lon": "double", "shape_pt_sequence": "int"},
}


def timetable_records(feeds: DataFrame) -> DataFrame:
    """The records of all timetable files of every readable feed, each feed being opened once.

    ``file`` names the table and ``fields`` holds the record's text in the
    order of ``FILE_COLUMNS``.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, feed_path, feed in zip(batch["archive_id"], batch["feed_path"], batch["feed"]):
                content = zipfile.ZipFile(io.BytesIO(feed))
                for file, columns in FILE_COLUMNS.items():
                    for records in _file_records(content, f"{file}.txt", list(columns)):
                        yield pd.DataFrame(
                            {"archive_id": archive_id, "feed_path": feed_path, "file": file, "fields": records}
                        )

    return feeds.where("error is null").select(*FEED_KEY, "feed").mapInPandas(
        parse, "archive_id long, feed_path string, file string, fields array<string>"
    )


def typed_table(records: DataFrame, file: str) -> DataFrame:
    """One table of :func:`timetable_records`, keyed by ``feed_id``; values that do not fit their type are null."""
    columns = [F.get("fields", F.lit(i)).try_cast(kind).alias(c) for i, (c, kind) in enumerate(FILE_COLUMNS[file].items())]
    return records.where(F.col("file") == file).select(F.concat_ws("/", *FEED_KEY).alias("feed_id"), *columns)


def content_digest(feed: zipfile.ZipFile) -> bytes:
    """A 128-bit digest of all records of a feed's text files.

    Each record counts by its file's name and its filled fields by column
    name.  The sum over the records does not depend on their order, on that of
    the columns, or on how the files are written and packed.
    """
    csv.field_size_limit(1 << 30)
    total = 0
    for name in feed.namelist():
        file = name.rsplit("/", 1)[-1]
        if file.endswith(".txt"):
            with io.TextIOWrapper(feed.open(name), "utf-8-sig", "surrogateescape", newline="") as text:
                rows = filter(None, csv.reader(text))
                header = [c.strip() for c in next(rows, [])]
                for row in rows:
                    fields = sorted((c, value) for c, value in zip_longest(header, row, fillvalue="") if value)
                    record = json.dumps([file, fields]).encode()
                    total += int.from_bytes(hashlib.blake2b(record, digest_size=16).digest())
    return (total % (1 << 128)).to_bytes(16)


def feed_contents(feeds: DataFrame) -> DataFrame:
    """Every readable feed's key and year with the digest of what it holds."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [content_digest(zipfile.ZipFile(io.BytesIO(feed))) for feed in batch["feed"]]
            yield batch.drop(columns="feed").assign(content=found)

    return feeds.where("error is null").select(*FEED_KEY, "year", "feed").mapInPandas(
        digest, "archive_id long, feed_path string, year int, content binary"
    )


def feed_copies(contents: DataFrame) -> DataFrame:
    """Every feed with the number of feeds of equal ``content`` and the first of them by year, archive and path."""
    groups = contents.groupBy("content").agg(
        F.count("*").alias("copies"), F.min(F.struct("year", *FEED_KEY)).alias("first")
    )
    is_first = (F.col("archive_id") == F.col("first.archive_id")) & (F.col("feed_path") == F.col("first.feed_path"))
    return contents.join(groups, "content").select(
        *FEED_KEY, "year", "copies", F.col("first.archive_id").alias("first_archive_id"),
        F.col("first.feed_path").alias("first_feed_path"), (~is_first).alias("is_repeat"),
    )


def operator_stops(feeds: DataFrame) -> DataFrame:
    """The distinct stops (operator, year, stop_id, stop_name, x, y) of the readable feeds, projected to metres.

    A feed's operator is its file name.  Positions are null where a
    coordinate is missing or no number.
    """
    stops = feed_records(feeds, "stops.txt", ["stop_id", "stop_name", "stop_lat", "stop_lon"])
    lat, lon = F.col("stop_lat").try_cast("double"), F.col("stop_lon").try_cast("double")
    located = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    operator = F.regexp_replace(F.substring_index("feed_path", "/", -1), r"(?i)\.zip\z", "")
    distinct = stops.where("stop_id is not null").join(feeds.select("archive_id", "year").distinct(), "archive_id").select(
        operator.alias("operator"), "year", "stop_id", "stop_name", F.when(located, lat).alias("lat"),
        F.when(located, lon).alias("lon"),
    ).distinct()
    x, y = UTM10N.forward(F.col("lon"), F.col("lat"))
    return distinct.select("operator", "year", "stop_id", "stop_name", x.alias("x"), y.alias("y"))


def bundled_visits(feeds: DataFrame) -> DataFrame:
    """Every visit of the readable feeds with its trip and stop; nulls where either is missing."""
    visits = feed_records(
        feeds, "stop_times.txt", ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"]
    )
    trips = feed_records(feeds, "trips.txt", ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id"])
    stops = feed_records(feeds, "stops.txt", ["stop_id", "stop_name", "stop_lat", "stop_lon"])

    def number(name: str, kind: str) -> Column:
        return F.col(name).try_cast(kind).alias(name)

    return visits.join(trips, [*FEED_KEY, "trip_id"], "left").join(stops, [*FEED_KEY, "stop_id"], "left").select(
        *FEED_KEY, "trip_id", "route_id", "service_id", "trip_headsign", number("direction_id", "int"),
        "stop_id", "stop_name", number("stop_lat", "double"), number("stop_lon", "double"),
        number("stop_sequence", "int"), service_seconds("arrival_time").alias("arrival_s"),
        service_seconds("departure_time").alias("departure_s"),
    )
