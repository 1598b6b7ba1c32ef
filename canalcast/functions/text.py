"""Text, date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as form fields carry it: spaces, tabs, line breaks, the
# byte-order mark and every other Unicode white-space character.
_OUTER_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Wall-clock part of an ISO timestamp; any UTC offset after it is ignored.
_WALL_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove outer white space of any kind; inner text is unchanged."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def blank_to_null(c) -> Column:
    """Empty text becomes null."""
    c = _col(c)
    return F.when(c != "", c)


def parse_iso_date(text) -> Column:
    """A DATE for a valid YYYY-MM-DD text (no other layout), else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd")))


def iso_date_text(c) -> Column:
    """A date as YYYY-MM-DD text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def wall_clock_timestamp(text) -> Column:
    """The local wall-clock time written in an ISO timestamp, without zone.

    '2026-03-01T00:15:00.000+01:00' gives 2026-03-01 00:15:00 in any session
    time zone, so no reading moves to another day across offsets or clock
    changes. Text that is not a timestamp gives null.
    """
    return F.regexp_extract(_col(text), _WALL_CLOCK, 1).try_cast("timestamp_ntz")  # no match is "", which casts to null


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
