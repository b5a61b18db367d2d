"""Date-time expressions for source strings and stored timestamps.

Source systems deliver date-times as text in exactly ``yyyy-MM-dd HH:mm:ss``.
Parsing is strict and never raises: anything in another layout, an impossible
date or time, an empty string or NULL becomes NULL. Results are
``timestamp_ntz`` (wall-clock values), so no session time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# One strict layout: four-digit year, then two-digit month, day, hour, minute
# and second. \A and \z anchor the whole string (a trailing newline fails).
WALLCLOCK_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bad_wallclock(c: Column | str) -> Column:
    """True for a non-NULL string that is not a valid strict wall-clock time."""
    return _col(c).isNotNull() & parse_wallclock(c).isNull()


def parse_wallclock(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; NULL if malformed.

    One regular-expression match checks the layout; the fields then sit at
    fixed positions, and ``try_make_timestamp_ntz`` rejects impossible dates
    and times (such as February 30 or hour 24) with NULL.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    return F.when(
        s.rlike(WALLCLOCK_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp's wall-clock value.

    Built from the calendar date rather than ``date_format`` so that a
    ``timestamp_ntz`` value never passes through the session time zone.
    """
    d = F.to_date(_col(c))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp's wall-clock value."""
    return F.to_date(_col(c))


def midnight(day: dt.date | str) -> Column:
    """``timestamp_ntz`` literal for midnight at the start of a date."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def wallclock_literal(value: dt.datetime | str) -> Column:
    """``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wallclock_text_at_or_after(c: Column | str, day: dt.date) -> Column:
    """A necessary condition for ``parse_wallclock(c) >= midnight(day)`` written
    on the raw string, so Parquet can skip row groups by min/max statistics.

    Well-formed values sort as text in time order, so any value at or after
    the day starts with a date string not below ``yyyy-MM-dd``.
    """
    return _col(c) >= F.lit(day.isoformat())
