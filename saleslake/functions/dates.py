"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar's month abbreviations, January to December; a month's number
# is its position in this list.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def month_to_int(month: Column | str) -> Column:
    """1..12 for exactly ``JAN``..``DEC``; null for anything else.

    Matching is exact: no trimming or case folding, so ``'Jan'`` and
    ``' DEC'`` give null, as does a null month.
    """
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), F.col(month) if isinstance(month, str) else month)


def month_abbreviation(day: Column | str) -> Column:
    """Three-letter upper-case month of a date or timestamp (``JAN``)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.upper(F.date_format(day, "MMM"))


def to_calendar_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(wall_clock: Column | str) -> Column:
    """A ``timestamp_ntz`` wall-clock time read as UTC, as a ``timestamp`` instant.

    Built from the wall-clock fields, so it does not depend on the session
    time zone (arithmetic that converts through the session zone would
    shift times near daylight-saving changes).  Streaming watermarks need
    instants; reading the wall clock as UTC keeps every interval exact.
    """
    c = _col(wall_clock)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def wall_clock_micros(wall_clock: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock time."""
    return F.unix_micros(utc_instant(wall_clock))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock times), negative if ``end`` is earlier."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def utc_wall_clock(instant: Column | str) -> Column:
    """The inverse of :func:`utc_instant`: a ``timestamp`` instant as UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
