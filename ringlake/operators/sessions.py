"""Sleep-session derivations and their reduction to days.

Sessions are grouped by (subject_id, day), so every reduction is one
aggregation with map-side partial aggregation; the main sleep and the naps are
conditional aggregates of the same pass, not separate joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.functions import local_clock

# Session columns the sleep study does not use.
UNUSED_SESSION_COLUMNS = [
    "efficiency", "period", "score", "segment_state", "sleep_midpoint", "sleep_phase_5_min",
    "movement_30_sec", "timezone", "bedtime_end_delta", "midpoint_at_delta",
    "heart_rate_5_min", "hrv_5_min",
]

# Measures taken from the day's main sleep (its longest long_sleep session).
MAIN_SLEEP_MEASURES = ["average_breath", "average_heart_rate", "average_hrv", "latency",
                       "lowest_heart_rate", "bedtime_start_delta"]

STAGE_TOTALS = ["deep_sleep_duration", "light_sleep_duration", "rem_sleep_duration",
                "total_sleep_duration", "awake_time", "time_in_bed", "restless_periods"]

NAP_FROM, NAP_TO = "09:00:00", "18:00:00"


def prune(df: DataFrame, names: Sequence[str] = UNUSED_SESSION_COLUMNS) -> DataFrame:
    """Drop the listed columns where present; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def is_nap(type_col: Column, start_text: Column,
           from_clock: str = NAP_FROM, to_clock: str = NAP_TO) -> Column:
    """A session that is not a long sleep and starts, in local wall-clock time as
    written, at or after ``from_clock`` and before ``to_clock``."""
    clock = local_clock(start_text)
    return (type_col != "long_sleep") & (clock >= from_clock) & (clock < to_clock)


def with_awake_time(sessions: DataFrame) -> DataFrame:
    """``derived_awake = time_in_bed - total_sleep_duration`` and whether the stored
    ``awake_time`` disagrees (null when either side is null)."""
    derived = F.col("time_in_bed") - F.col("total_sleep_duration")
    return sessions.withColumn("derived_awake", derived) \
        .withColumn("mismatch", F.col("derived_awake") != F.col("awake_time"))


def with_total_sleep(sessions: DataFrame) -> DataFrame:
    """``derived_total = light + rem + deep`` and whether the stored total disagrees."""
    derived = (F.col("light_sleep_duration") + F.col("rem_sleep_duration")
               + F.col("deep_sleep_duration"))
    return sessions.withColumn("derived_total", derived) \
        .withColumn("mismatch", F.col("derived_total") != F.col("total_sleep_duration"))


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Per (subject_id, day): session count and bigint sums of the stage durations."""
    return sessions.groupBy("subject_id", "day").agg(
        F.count("*").alias("n_sessions"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in STAGE_TOTALS])


def main_sleep(sessions: DataFrame) -> DataFrame:
    """Per (subject_id, day) with any session: the measures of its main sleep.

    The main sleep is the ``long_sleep`` session with the greatest total sleep,
    ties to the greatest id; days without one get nulls.
    """
    long = F.col("type") == "long_sleep"
    ranked = F.struct("total_sleep_duration", "id", *MAIN_SLEEP_MEASURES)
    agg = sessions.groupBy("subject_id", "day").agg(
        F.max(F.when(long, ranked)).alias("_main"),
        F.count(F.when(long, 1)).alias("n_long"))
    return agg.select("subject_id", "day", F.col("_main.id").alias("main_session_id"), "n_long",
                      *[F.col(f"_main.{m}").alias(m) for m in MAIN_SLEEP_MEASURES])


def nap_features(sessions: DataFrame) -> DataFrame:
    """Per (subject_id, day) with any session: nap flag, nap count and nap durations."""
    nap = is_nap(F.col("type"), F.col("bedtime_start"))

    def nap_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(nap, F.col(c).cast("bigint"))), F.lit(0).cast("bigint"))

    return sessions.groupBy("subject_id", "day").agg(
        F.coalesce(F.max(nap), F.lit(False)).alias("had_nap"),
        F.count(F.when(nap, 1)).alias("n_naps"),
        nap_sum("deep_sleep_duration").alias("nap_deep"),
        nap_sum("light_sleep_duration").alias("nap_light"),
        nap_sum("rem_sleep_duration").alias("nap_rem"),
        nap_sum("total_sleep_duration").alias("nap_total"))
