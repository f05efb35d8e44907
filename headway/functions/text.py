"""Text clean-up and key building as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.config import NULL_WORDS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def null_if_sentinel(col: Column | str, words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Trimmed text, with empty text and missing-value words (any case) as null."""
    t = strip_blanks(col)
    return F.when(~F.lower(t).isin(*words), t)


def is_loop(headsign: Column | str) -> Column:
    """True when the headsign contains ``loop`` in any case; null gives false."""
    return F.coalesce(F.lower(_c(headsign)).contains("loop"), F.lit(False))


def dash_key(*parts: Column | str) -> Column:
    """Parts joined by ``-``, with a missing part written ``NA``."""
    return F.concat_ws("-", *[F.coalesce(_c(p).cast("string"), F.lit("NA")) for p in parts])


def direction_name(direction_id: Column | str) -> Column:
    """``Outbound`` for direction 0, ``Inbound`` for 1, null otherwise."""
    d = _c(direction_id)
    return F.when(d == 0, F.lit("Outbound")).when(d == 1, F.lit("Inbound"))


def feed_agency(feed_id: Column | str) -> Column:
    """The operator code a feed id starts with, upper-cased (``ac_2016...`` gives ``AC``)."""
    return F.upper(F.substring_index(_c(feed_id), "_", 1))


def strip_zip(filename: Column | str) -> Column:
    """A file name without a final ``.zip``."""
    return F.regexp_replace(_c(filename), r"\.zip$", "")
