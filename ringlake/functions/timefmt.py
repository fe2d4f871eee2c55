"""Local days, local clock times and instants from ISO strings with offsets.

Parsing ``2024-01-01T23:30:00-08:00`` to an instant moves it to the next UTC
day, so the local day and the local clock time are always read from the text
as written and never converted between zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def strict_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; null for any other form or an impossible date."""
    # a cast is several times faster than a pattern, but takes shorter forms and spaces too
    return F.when(text.rlike(ISO_DATE_PATTERN) & (F.length(text) == 10), text.try_cast("date"))


def local_day(timestamp_text: Column) -> Column:
    """The wall-clock date of a local ISO timestamp: its first ten characters."""
    return strict_date(F.substring(timestamp_text, 1, 10))


def local_clock(timestamp_text: Column) -> Column:
    """The wall-clock time ``HH:MM:SS`` of a local ISO timestamp (characters 12-19)."""
    return F.substring(timestamp_text, 12, 8)


def instant(timestamp_text: Column) -> Column:
    """The instant an ISO timestamp with offset denotes; null when it does not parse."""
    return F.try_to_timestamp(timestamp_text)
