"""Service-time text to integer seconds and back, as column expressions.

GTFS writes times as ``H:MM:SS`` or ``HH:MM:SS`` where the hour may pass 24
for trips running after midnight.  Everything here stays JVM-side so it
fuses into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_HOUR = 47
BLANKS = " \t\r\n"
DAY_SECONDS = 86400
_TIME = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _strip(col: Column) -> Column:
    return F.trim(col, F.lit(BLANKS))


def service_seconds(col: Column | str, max_hour: int = MAX_HOUR) -> Column:
    """Unwrapped seconds of a time text, or null when it is blank or malformed.

    Leading and trailing blanks are ignored; the text must be ``H:MM:SS`` or
    ``HH:MM:SS`` with digits only, minutes and seconds below 60 and the hour
    at most ``max_hour``.  One pattern checks the whole shape, which keeps the
    generated code small enough to be compiled: archives hold billions of times.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = _strip(c)
    hour = F.substring_index(t, ":", 1).try_cast("int")
    minute = F.substring(t, -5, 2).try_cast("int")
    second = F.substring(t, -2, 2).try_cast("int")
    return F.when(t.rlike(_TIME) & (hour <= max_hour), hour * 3600 + minute * 60 + second).cast("int")


def is_blank_time(col: Column | str) -> Column:
    """True when a time text is null or empty after trimming blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (_strip(c) == "")


def wrap_day(seconds: Column) -> Column:
    """Fold service seconds onto the clock (25:10:00 becomes 01:10:00)."""
    return F.pmod(seconds, F.lit(DAY_SECONDS)).cast("int")


def _two_digits(number: Column) -> Column:
    text = number.cast("string")
    return F.when((number >= 0) & (number < 10), F.concat(F.lit("0"), text)).otherwise(text)


def clock_text(seconds: Column) -> Column:
    """Zero-padded ``HH:MM:SS`` of a second count, null for null."""
    hour = F.floor(seconds / 3600)
    minute = F.floor(F.pmod(seconds, F.lit(3600)) / 60)
    return F.concat(
        _two_digits(hour), F.lit(":"), _two_digits(minute), F.lit(":"), _two_digits(F.pmod(seconds, F.lit(60)))
    )


def gtfs_date(col: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date; unreadable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    t = _strip(c)
    return F.when(
        (F.length(t) == 8) & (F.translate(t, "0123456789", "") == ""), F.try_to_date(t, "yyyyMMdd")
    )


def with_parsed_times(df, columns: dict[str, Column], keep: list[str]):
    """Select ``keep`` plus the given parsed time columns, each computed once per row.

    A filter on a parsed time is pushed below the projection that defines
    it, and the optimizer then copies the whole parse into every
    comparison of the filter.  Passing the parsed values through a
    one-row generator keeps later filters on the finished values, so the
    text is parsed exactly once.
    """
    parsed = df.select(*keep, *[c.alias(name) for name, c in columns.items()])
    return parsed.select(*keep, F.inline(F.array(F.struct(*columns))))
