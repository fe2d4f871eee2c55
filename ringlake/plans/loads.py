"""Loading the landed collections into reconciled, typed tables.

Every loader follows one rule (see ``ringlake.operators.reconcile``): usable
packets of successful requests are candidates; per key the earliest final
candidate wins, else the latest provisional one unless a later successful
request covering its day removes it.  Only the typed fields a table needs are
carried through the shuffle, never the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.functions import as_double, as_int, instant, local_day, object_map
from ringlake.operators.keys import with_ids
from ringlake.operators.reconcile import pick_current, reconcile
from ringlake.sources.landing import read_landed

# Contributor names of the three daily scores, in payload (alphabetical) order.
SLEEP_CONTRIBUTORS = ["deep_sleep", "efficiency", "latency", "rem_sleep", "restfulness",
                      "timing", "total_sleep"]
ACTIVITY_CONTRIBUTORS = ["meet_daily_targets", "move_every_hour", "recovery_time",
                         "stay_active", "training_frequency", "training_volume"]
READINESS_CONTRIBUTORS = ["activity_balance", "body_temperature", "hrv_balance",
                          "previous_day_activity", "previous_night", "recovery_index",
                          "resting_heart_rate", "sleep_balance"]

CONTRIBUTORS = {
    "daily_sleep": SLEEP_CONTRIBUTORS,
    "daily_activity": ACTIVITY_CONTRIBUTORS,
    "daily_readiness": READINESS_CONTRIBUTORS,
}

# Heart-rate values outside this range (and nulls) are impossible readings.
BPM_MIN, BPM_MAX = 20, 250


def _f(name: str) -> Column:
    return F.col(f"f.{name}")


def _int_fields(*names: str) -> list[Column]:
    return [as_int(_f(n)).alias(n) for n in names]


def typed_fields(collection: str) -> list[Column]:
    """Typed payload columns of a collection (beyond id, day and pending)."""
    if collection == "daily_sleep":
        return [as_int(_f("score")).alias("score"),
                instant(_f("timestamp")).alias("timestamp"),
                _f("contributors").alias("contributors")]
    if collection == "daily_activity":
        return _int_fields("score", "active_calories", "steps", "equivalent_walking_distance",
                           "high_activity_time", "medium_activity_time", "low_activity_time",
                           "sedentary_time") + [_f("contributors").alias("contributors")]
    if collection == "daily_readiness":
        return [as_int(_f("score")).alias("score"),
                as_double(_f("temperature_deviation")).alias("temperature_deviation"),
                as_double(_f("temperature_trend_deviation")).alias("temperature_trend_deviation"),
                _f("contributors").alias("contributors")]
    if collection == "daily_spo2":
        return [as_double(F.get_json_object(_f("spo2_percentage"), "$.average")).alias("spo2_average"),
                as_int(_f("breathing_disturbance_index")).alias("breathing_disturbance_index")]
    if collection == "daily_stress":
        return _int_fields("stress_high", "recovery_high") + [_f("day_summary").alias("day_summary")]
    if collection == "daily_resilience":
        contrib = _f("contributors")
        return [_f("level").alias("level")] + [
            as_double(F.get_json_object(contrib, f"$.{n}")).alias(n)
            for n in ("sleep_recovery", "daytime_recovery", "stress")]
    if collection == "sleep_time":
        ob = _f("optimal_bedtime")
        return [_f("recommendation").alias("recommendation"), _f("status").alias("status"),
                as_int(F.get_json_object(ob, "$.start_offset")).alias("optimal_bedtime_start"),
                as_int(F.get_json_object(ob, "$.end_offset")).alias("optimal_bedtime_end")]
    if collection == "vO2_max":
        return [as_double(_f("vo2_max")).alias("vo2_max")]
    if collection == "workout":
        label = F.regexp_replace(_f("label"), r"(?U)^\s+|\s+$", "")
        return [_f("activity").alias("activity"), _f("intensity").alias("intensity"),
                _f("source").alias("source"),
                F.when(label != "", label).alias("label"),
                instant(_f("start_datetime")).alias("start_datetime"),
                instant(_f("end_datetime")).alias("end_datetime"),
                as_double(_f("calories")).alias("calories"),
                as_double(_f("distance")).alias("distance")]
    if collection == "rest_mode_period":
        return [F.col("day").alias("start_day"),
                F.try_to_date(_f("end_day"), "yyyy-MM-dd").alias("end_day"),
                F.coalesce(F.json_array_length(_f("episodes")), F.lit(0)).alias("n_episodes")]
    raise ValueError(f"no typed fields for collection {collection!r}")


def field_names(collection: str) -> list[str]:
    """Names of ``typed_fields(collection)``, in order."""
    return list(_FIELD_NAMES[collection])


# Output names of typed_fields, per collection.
_FIELD_NAMES = {
    "daily_sleep": ["score", "timestamp", "contributors"],
    "daily_activity": ["score", "active_calories", "steps", "equivalent_walking_distance",
                       "high_activity_time", "medium_activity_time", "low_activity_time",
                       "sedentary_time", "contributors"],
    "daily_readiness": ["score", "temperature_deviation", "temperature_trend_deviation",
                        "contributors"],
    "daily_spo2": ["spo2_average", "breathing_disturbance_index"],
    "daily_stress": ["stress_high", "recovery_high", "day_summary"],
    "daily_resilience": ["level", "sleep_recovery", "daytime_recovery", "stress"],
    "sleep_time": ["recommendation", "status", "optimal_bedtime_start", "optimal_bedtime_end"],
    "vO2_max": ["vo2_max"],
    "workout": ["activity", "intensity", "source", "label", "start_datetime", "end_datetime",
                "calories", "distance"],
    "rest_mode_period": ["start_day", "end_day", "n_episodes"],
}


def _candidates(landing, collection: str, fields: list[Column]) -> DataFrame:
    return (landing.candidates.filter(F.col("collection") == collection)
            .select("subject_id", "collection", "day", "pulled_at", "request_id", "pos",
                    "pending", F.col("record_id").alias("id"), *fields))


def _with_contributors(df: DataFrame, collection: str) -> DataFrame:
    names = CONTRIBUTORS.get(collection)
    if not names:
        return df
    contrib = object_map(F.col("contributors"))
    return df.select("*", contrib.alias("contrib"),
                     *[as_int(contrib[n]).alias(n) for n in names])


def reconciled_daily(landing, collection: str) -> DataFrame:
    """One current record per (subject_id, day) of a day-keyed collection.

    Columns: subject_id, collection, day, id, the typed fields, pending, the
    request order of the kept packet, and for the three scores the raw
    ``contributors`` text, its map ``contrib`` and one column per contributor.
    """
    fields = typed_fields(collection)
    names = field_names(collection)
    cands = _candidates(landing, collection, fields)
    current = reconcile(cands, ["subject_id", "collection", "day"], ["id", *names, "pending"],
                        landing.cover)
    return _with_contributors(current, collection)


def reconciled_by_id(landing, collection: str) -> DataFrame:
    """One current record per (subject_id, lower-cased id) of an id-keyed collection.

    vO2_max estimates are day records and reconcile per day; workouts per id
    with the covering-request rule; rest-mode periods per id by delivery order
    alone, since a period is not tied to the days a pull covers.
    """
    if collection == "vO2_max":
        return reconciled_daily(landing, collection)
    fields = typed_fields(collection)
    names = field_names(collection)
    cands = _candidates(landing, collection, fields)
    cover = landing.cover if collection == "workout" else None
    current = reconcile(cands, ["subject_id", "collection", "id"], ["day", *names, "pending"], cover)
    if collection == "rest_mode_period":
        current = current.withColumn("open", F.col("end_day").isNull())
    return current


def reconciled_periods(landing) -> DataFrame:
    """Sleep sessions reconciled per (subject_id, lower-cased id), with every delivered column."""
    ok = landing.requests.filter("ok").select("request_id", "pulled_at")
    periods = landing.table("sleep_periods").filter(F.col("day").isNotNull())
    cands = (periods.join(ok, "request_id")
             .withColumn("id", F.lower("id"))
             .withColumn("collection", F.lit("sleep")))
    carry = [c for c in periods.columns if c not in ("subject_id", "id", "request_id")]
    return reconcile(cands, ["subject_id", "collection", "id"], carry, landing.cover,
                     order=("pulled_at", "request_id"))


def reconciled_sessions(landing) -> DataFrame:
    """``reconciled_periods`` with ``bedtime_start_ts``/``bedtime_end_ts`` instants and
    ``daily_sleep_id`` (the reconciled sleep day of the same subject and day, else null)."""
    current = reconciled_periods(landing)
    days = landing.daily_sleep.select("subject_id", "day", F.col("id").alias("daily_sleep_id"))
    return (current.join(days, ["subject_id", "day"], "left")
            .withColumn("bedtime_start_ts", instant(F.col("bedtime_start")))
            .withColumn("bedtime_end_ts", instant(F.col("bedtime_end"))))


def heartrate_candidates(landing, prefilter: Column | None = None) -> DataFrame:
    """Heart-rate rows of successful requests with their instant and local day.

    ``prefilter`` is a predicate on the raw columns, applied to the scan.
    """
    ok = landing.requests.filter("ok").select("request_id", "pulled_at")
    # the join leaves only rows of the requests that count, so they need no other selection
    raw = read_landed(landing.spark, landing.folder, "heartrate")
    if prefilter is not None:
        raw = raw.filter(prefilter)
    # a generator's result is filtered as it is, where a column's text would be parsed again for the filter
    read = raw.select("subject_id", "request_id", "source", "bpm", "pending", "timestamp", F.inline(F.array(F.struct(
        instant(F.col("timestamp")).alias("ts"), local_day(F.col("timestamp")).alias("local_day")))))
    return read.join(ok, "request_id").select("subject_id", "request_id", "pulled_at", "source", "bpm", "pending",
                                              "timestamp", "ts", "local_day")


def bad_bpm(bpm: Column) -> Column:
    return bpm.isNull() | (bpm < BPM_MIN) | (bpm > BPM_MAX)


def reconciled_heartrate(landing) -> DataFrame:
    """One sample per (subject_id, ts, source); see ``reconciled_heartrate_from``."""
    return reconciled_heartrate_from(landing)


def reconciled_heartrate_from(landing, prefilter: Column | None = None) -> DataFrame:
    """One sample per (subject_id, ts, source), without ids.

    The earliest final row by (pulled_at, request_id) wins, else the latest
    pending one; remaining ties take the greatest bpm.  Impossible readings are
    rejected first.  The key includes the instant, so even a device holding a
    large share of all samples spreads evenly over the shuffle.
    """
    cands = (heartrate_candidates(landing, prefilter)
             .filter(~bad_bpm(F.col("bpm")) & F.col("ts").isNotNull())
             .withColumn("neg_bpm", -F.col("bpm")))
    is_pending = F.col("pending")
    final = F.min(F.when(~is_pending, F.struct("pulled_at", "request_id", "neg_bpm", "bpm",
                                               "local_day", "pending")))
    pend = F.max(F.when(is_pending, F.struct("pulled_at", "request_id", "bpm", "local_day",
                                             "pending")))
    agg = landing.spread(cands, "heartrate", "subject_id", "ts", "source").groupBy("subject_id", "ts", "source").agg(final.alias("_f"), pend.alias("_p"))
    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"_f.{c}"), F.col(f"_p.{c}")).alias(c)

    return agg.select("subject_id", "ts", pick("local_day"), "source", pick("bpm"), pick("pending"))


def heartrate_with_ids(landing, start: int = 0) -> DataFrame:
    """Reconciled samples with dense ``sample_id`` values ``start + 1 ..``."""
    return with_ids(landing.heartrate, ["subject_id", "ts", "source"], start=start,
                    id_col="sample_id", partitions=landing.tasks("heartrate"))


__all__ = ["reconciled_daily", "reconciled_by_id", "reconciled_sessions",
           "reconciled_heartrate", "heartrate_candidates", "heartrate_with_ids",
           "typed_fields", "pick_current", "CONTRIBUTORS", "bad_bpm"]
