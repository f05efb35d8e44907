"""Removing every byte of long passages that occur more than once in a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents, store
from headway.session import checkpoint_root

WINDOW_BYTES = 400
ANCHOR_BYTES = 64
PART_WINDOWS = 32
_SEGMENT = 1 << 18
_PLACE_BITS = np.uint64((1 << 19) - 1)
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype="uint64")
_POWERS = np.multiply.accumulate(np.full(2 * _SEGMENT, _BASE, dtype="uint64"))
_INVERSES = np.multiply.accumulate(np.full(2 * _SEGMENT, pow(_BASE, -1, 1 << 64), dtype="uint64"))


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A rolling hash of the ``ANCHOR_BYTES`` bytes from every position."""
    sums = np.cumsum(_LETTERS[text] * _POWERS[: len(text)])
    found = sums[ANCHOR_BYTES - 1 :].copy()
    found[1:] -= sums[:-ANCHOR_BYTES]
    found *= _INVERSES[: len(found)]
    found ^= found >> np.uint64(29)
    return found * np.uint64(0xBF58476D1CE4E5B9)


def window_runs(text: bytes, window: int = WINDOW_BYTES) -> list[tuple[int, int, int, int, int]]:
    """Group the suffixes of a text by the first digit of their sort key.

    A window's first digit is the anchor in it with the least hash, which
    depends on the window's bytes alone: equal windows anywhere have equal
    anchors at the same place.  Neighbouring suffixes mostly share theirs and
    form a run.  Returns ``first``, ``count``, ``place`` (of the anchor after
    ``first``), ``anchor`` (its hash) and ``whole``, a hash of the run's bytes
    and that place.
    """
    runs, grams = [], window - ANCHOR_BYTES + 1
    for at in range(0, max(0, len(text) - window + 1), _SEGMENT):
        part = text[at : at + _SEGMENT + window - 1]
        hashes = _anchor_hashes(np.frombuffer(part, dtype="uint8"))
        keys = (hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype="uint64")
        padded = np.full(-(-len(keys) // grams) * grams, np.iinfo("uint64").max, dtype="uint64")
        padded[: len(keys)] = keys
        rows = padded.reshape(-1, grams)
        before = np.minimum.accumulate(rows, axis=1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - window + 1
        places = (np.minimum(after[:windows], before[grams - 1 : grams - 1 + windows]) & _PLACE_BITS).astype("int64")
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        lasts = np.concatenate([firsts[1:], [windows]])
        picked = places[firsts]
        for a, b, p, h in zip(firsts.tolist(), lasts.tolist(), picked.tolist(), hashes[picked].view("int64").tolist()):
            whole = xxhash.xxh3_64_intdigest(part[a : b + window - 1], p - a)
            runs.append((at + a, b - a, p - a, h, whole - (1 << 63)))
    return runs


def run_parts(text: bytes, first: int, count: int, place: int, window: int) -> Iterator[tuple[int, int, bytes, int]]:
    """Split a run where the distance to its anchor is a multiple of ``PART_WINDOWS``.

    Yields ``first``, ``count``, the 128-bit hash of all bytes of the part, by
    which parts count as equal, and a short hash of the bytes that all windows
    of a full part share, which only rules parts out.
    """
    anchor, at = first + place, first
    while at < first + count:
        near = anchor - at
        last = anchor - near // PART_WINDOWS * PART_WINDOWS  # the full part's last window
        stop = min(first + count, last + 1)
        core = xxhash.xxh3_64_intdigest(text[last : last - PART_WINDOWS + 1 + window], near // PART_WINDOWS)
        yield at, stop - at, xxhash.xxh3_128_digest(text[at : stop - 1 + window], near), core - (1 << 63)
        at = stop


def _per_text(texts: DataFrame, rows: DataFrame, name: str, how: str = "inner") -> DataFrame:
    """``texts`` with the array ``name`` of each text's ``rows``; the texts themselves are not moved."""
    values = [c for c in rows.columns if c != "no"]
    return texts.join(rows.groupBy("no").agg(F.collect_list(F.struct(*values)).alias(name)), "no", how)


def _rows_of(df: DataFrame, column: str, make, schema: str) -> DataFrame:
    """Rows ``(no, *row)`` of ``make(utf8, item)`` for every item of an array column, or of ``make(utf8)``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = batch[column] if column else [[None]] * len(batch)
            yield pd.DataFrame(
                [(no, *row) for no, utf8, some in zip(batch["no"], batch["utf8"], items)
                 for item in some for row in (make(utf8, item) if column else make(utf8))],
                columns=names,
            )

    return df.mapInPandas(run, schema)


def repeated_spans(texts: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``no``, ``start``, ``end`` of byte ranges of which every ``window`` bytes also start elsewhere.

    Suffixes are told apart digit by digit, most significant first, and only
    through ``window`` bytes: first by anchor, then whole runs of neighbours
    at a time, then parts of the runs that are left, then single windows.
    Suffixes alone in their group leave; groups are counted, never gathered,
    so a passage shared by any number of texts costs one row per run.
    """
    long_texts = texts.where(F.octet_length("utf8") >= window)
    runs = store(_rows_of(
        long_texts.select("no", "utf8"), "", lambda t: window_runs(t, window),
        "no long, first long, count long, place int, anchor long, whole long",
    ), "window-runs")
    kinds = store(runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("no", "first", "count", "place")).alias("one")
    ), "run-kinds")
    whole = runs.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])

    # One run of each kind speaks for it where an anchor has several kinds.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    open_runs = kinds.join(several, "anchor").select("one.*", (F.col("n") == 1).alias("undecided"))
    parts = store(_rows_of(
        _per_text(long_texts.select("no", "utf8"), open_runs, "runs"), "runs",
        lambda t, r: ((*p, r["undecided"]) for p in run_parts(t, r["first"], r["count"], r["place"], window)),
        "no long, first long, count long, bytes binary, core long, undecided boolean",
    ), "run-parts")

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)

    # Parts whose shared bytes are found nowhere else hold no repeated window.
    alike = store(parts.join(repeated(parts, "core"), "core").drop("core"), "run-parts")
    equal_parts = alike.where("undecided").join(repeated(alike, "bytes"), "bytes")
    # One of several equal parts still speaks for them: its windows may lie in parts cut elsewhere.
    mixed = alike.groupBy("bytes").agg(
        F.count("*").alias("n"), F.min(F.struct("no", "first", "count", "undecided")).alias("one")
    ).select("one.no", "one.first", "one.count", (F.col("one.undecided") & (F.col("n") == 1)).alias("undecided"))
    windows = store(_rows_of(
        _per_text(long_texts.select("no", "utf8"), mixed, "parts"), "parts",
        lambda t, r: ((a, xxhash.xxh3_128_digest(t[a : a + window]), r["undecided"])
                      for a in range(r["first"], r["first"] + r["count"])),
        "no long, first long, bytes binary, undecided boolean",
    ), "single-windows")
    single = windows.where("undecided").join(repeated(windows, "bytes"), "bytes").withColumn("count", F.lit(1))

    found = [df.select("no", "first", "count") for df in (whole, equal_parts, single)]
    return found[0].union(found[1]).union(found[2]).select(
        "no", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + window).alias("end")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Every document without the bytes covered by a ``window``-byte string that also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept`` (the bytes left).  Copies, overlaps and repeats
    within one text count; all are judged on the texts as given, so every copy
    goes.  Null texts are empty, repeated rows are texts of their own, and
    other columns play no part.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    # Texts move once, into buckets by number; later steps bring their rows to them.
    docs.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("utf8"),
        F.monotonically_increasing_id().alias("no"),
    ).repartition(buckets, "no").write.bucketBy(buckets, "no").option(
        "path", f"{checkpoint_root(spark)}/{name}"
    ).option("compression", "zstd").saveAsTable(name)
    texts = spark.table(name)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, utf8, spans in zip(batch["doc_id"], batch["utf8"], batch["spans"]):
                kept, at, removed, stretches = [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                    if start > at or not stretches:
                        kept.append(utf8[at:start])
                        stretches += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                rows.append((doc_id, len(utf8), removed, stretches, b"".join([*kept, utf8[at:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _per_text(texts, repeated_spans(texts, window).distinct(), "spans", "left").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in repeated passages, with what is left and its checksum.

    Passages are cut by bytes, so ``text`` may start or end within a
    character, which is then replaced; the checksum is that of the exact bytes.
    """
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
