"""Snapshot file names and request parameters.

A pull is saved as ``<start>_to_<end>.json``; the date range of a pull exists
only in that name.  The next pull starts on the previous pull's end date, so
consecutive pulls overlap by one day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve collections a pull requests, in request order.
COLLECTIONS = [
    "daily_sleep", "daily_activity", "daily_readiness", "daily_resilience",
    "daily_stress", "daily_spo2", "heartrate", "rest_mode_period", "sleep",
    "sleep_time", "vO2_max", "workout",
]

# Collections whose records are keyed by subject and day.
DAILY_COLLECTIONS = [
    "daily_sleep", "daily_activity", "daily_readiness", "daily_resilience",
    "daily_stress", "daily_spo2", "sleep_time",
]

# Collections whose records are keyed by their own id (several per day).
ID_KEYED_COLLECTIONS = ["workout", "vO2_max", "rest_mode_period"]

SNAPSHOT_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})_to_(\d{4}-\d{2}-\d{2})\.json$"


def parse_snapshot_name(name: Column) -> Column:
    """Struct(start, end) of dates for an exact ``YYYY-MM-DD_to_YYYY-MM-DD.json``.

    Both fields are null when the name has any other form (spaces, suffixes,
    copies such as ``... (1).json``) or either date is not a calendar date.
    Start after end still parses.
    """
    start = F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1), "yyyy-MM-dd")
    end = F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 2), "yyyy-MM-dd")
    matched = name.rlike(SNAPSHOT_NAME_PATTERN) & start.isNotNull() & end.isNotNull()
    return F.when(matched, F.struct(start.alias("start"), end.alias("end")))


def build_snapshot_name(start: Column, end: Column) -> Column:
    """The canonical file name of a pull covering ``start`` .. ``end``."""
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("_to_"),
                    F.date_format(end, "yyyy-MM-dd"), F.lit(".json"))


def request_bounds(collection: Column, start: Column, as_of: str, offset: str = "-08:00") -> Column:
    """Request parameters of the next pull as a struct of ISO strings.

    Every collection gets ``start_date`` and ``end_date``; heart rate instead
    needs datetimes, from local midnight of the start date to the as-of
    instant, both written with the fixed ``offset``.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of))
    start_date = F.date_format(start, "yyyy-MM-dd")
    is_hr = collection == F.lit("heartrate")
    return F.struct(
        start_date.alias("start_date"),
        F.date_format(as_of_ts, "yyyy-MM-dd").alias("end_date"),
        F.when(is_hr, F.concat(start_date, F.lit("T00:00:00" + offset))).alias("start_datetime"),
        F.when(is_hr, F.concat(F.date_format(as_of_ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset)))
        .alias("end_datetime"),
    )
