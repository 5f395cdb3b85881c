"""Wall-clock time parsing for reading times.

Unit and server times are local wall-clock text with no zone.  Two layouts
are accepted, ``YYYY-MM-DD HH:MM:SS`` and ``DD/MM/YYYY HH:MM:SS``; anything
else, including impossible dates, reads as NULL.  The result is a
``timestamp_ntz``, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from avlflow.functions.text import col_of

ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
DMY_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

# Offset of the feed's local wall-clock time from UTC, in seconds (UTC-3).
LOCAL_UTC_OFFSET_S = -3 * 3600

# Text cast to timestamp_ntz, so no session time zone takes part.
EPOCH_NTZ_TEXT = "1970-01-01 00:00:00"


def _num(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def parse_wallclock(c: Column | str) -> Column:
    """Read reading-time text as ``timestamp_ntz``; NULL when unreadable.

    Both layouts are fixed-width, so once the layout is recognised the parts
    are cut by position; impossible dates give NULL.
    """
    c = col_of(c)
    iso = c.rlike(ISO_PATTERN)
    dmy = c.rlike(DMY_PATTERN)
    year = F.when(iso, _num(c, 1, 4)).when(dmy, _num(c, 7, 4))
    month = F.when(iso, _num(c, 6, 2)).when(dmy, _num(c, 4, 2))
    day = F.when(iso, _num(c, 9, 2)).when(dmy, _num(c, 1, 2))
    return F.try_make_timestamp_ntz(year, month, day, _num(c, 12, 2), _num(c, 15, 2), _num(c, 18, 2))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (``timestamp_ntz`` values)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def ntz_epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock value, read as UTC."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ_TEXT).cast("timestamp_ntz"), col_of(c))


def hour_of(c: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, keeping the type."""
    return F.date_trunc("hour", col_of(c)).cast("timestamp_ntz")


def as_instant(c: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` as a ``timestamp`` with the same digits read as UTC.

    Event-time watermarks need a ``timestamp``; the mapping keeps order and
    differences, so delays and window boundaries are unchanged.
    """
    return F.timestamp_seconds(ntz_epoch_seconds(c))


def from_instant(c: Column | str) -> Column:
    """The inverse of ``as_instant``: back to wall-clock ``timestamp_ntz``."""
    return F.lit(EPOCH_NTZ_TEXT).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(col_of(c)))
