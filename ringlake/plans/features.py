"""Day-level jobs: session reductions, heart-rate summaries, joins and the feature table.

Every table here is keyed by (subject_id, day) or by ids, and every input is a
reconciled table from ``ringlake.plans.loads``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions import local_clock
from ringlake.operators import joins
from ringlake.operators import sessions as ss
from ringlake.operators.stats import long_form
from ringlake.plans import loads
from ringlake.plans.context import Landing

FEATURE_COLUMNS = [
    "subject_id", "day", "score", "deep_sleep_duration", "light_sleep_duration",
    "rem_sleep_duration", "total_sleep_duration", "awake_time", "time_in_bed", "average_breath",
    "average_hrv", "latency", "bedtime_start_delta", "had_nap", "temperature_deviation",
    "active_calories", "low_activity_time", "medium_activity_time", "high_activity_time",
    "sedentary_time", "spo2_average",
]

ACTIVITY_FEATURES = ["active_calories", "low_activity_time", "medium_activity_time",
                     "high_activity_time", "sedentary_time"]


# ---- sessions -------------------------------------------------------------------------------

def daily_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and day: number of sessions and summed stage durations, naps included."""
    return ss.daily_totals(Landing(spark, folder).unlinked_sessions)


def main_sleep_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and day: six vital measures of the day's main (longest long) sleep."""
    return ss.main_sleep(Landing(spark, folder).unlinked_sessions)


def daily_nap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and day: nap flag, nap count and nap time per sleep stage."""
    return ss.nap_features(Landing(spark, folder).unlinked_sessions)


def nap_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Nap sessions: not long sleeps, starting between 09:00 and 18:00 local time."""
    sessions = Landing(spark, folder).unlinked_sessions
    return (sessions.filter(ss.is_nap(F.col("type"), F.col("bedtime_start")))
            .select("subject_id", "id", "day", "type",
                    F.substring(local_clock(F.col("bedtime_start")), 1, 2).cast("int")
                    .alias("local_start_hour"),
                    "total_sleep_duration"))


def awake_time(spark: SparkSession, folder: str) -> DataFrame:
    """Awake time per session derived as time in bed minus total sleep, with a mismatch flag."""
    out = ss.with_awake_time(Landing(spark, folder).unlinked_sessions)
    return out.select("subject_id", "id", "derived_awake", "awake_time", "mismatch")


def total_sleep_time(spark: SparkSession, folder: str) -> DataFrame:
    """Total sleep per session derived as light + REM + deep, with a mismatch flag."""
    out = ss.with_total_sleep(Landing(spark, folder).unlinked_sessions)
    return out.select("subject_id", "id", "derived_total", "total_sleep_duration", "mismatch")


PRUNED_COLUMNS = ["subject_id", "id", "day", "type", "total_sleep_duration", "deep_sleep_duration",
                  "light_sleep_duration", "rem_sleep_duration", "awake_time", "time_in_bed",
                  "latency", "restless_periods", "lowest_heart_rate", "average_heart_rate",
                  "average_hrv", "average_breath", "bedtime_start_delta"]


def prune_features(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled sessions without the columns the sleep study does not use."""
    pruned = ss.prune(Landing(spark, folder).unlinked_sessions)
    return pruned.select(*PRUNED_COLUMNS)


# ---- heart rate ------------------------------------------------------------------------------

def heartrate_trend(spark: SparkSession, folder: str, every: str = "1 hour") -> DataFrame:
    """Per subject, source and UTC time bucket: sample count and min/max/mean bpm."""
    hr = Landing(spark, folder).heartrate
    return (hr.groupBy("subject_id", "source", F.window("ts", every).start.alias("bucket_start"))
            .agg(F.count("*").alias("n"), F.min("bpm").alias("min_bpm"),
                 F.max("bpm").alias("max_bpm"), F.avg("bpm").alias("mean_bpm")))


def heartrate_daily_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and local day: sample count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a day of a continuously streaming device costs no more memory
    than any other; accuracy 10000 keeps the rank error far below 1% of n.
    """
    hr = Landing(spark, folder).heartrate
    q = F.percentile_approx("bpm", [0.5, 0.9], 10000)
    return (hr.groupBy("subject_id", "local_day")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("subject_id", "local_day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def active_subjects_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: exact sample count and approximate count of distinct subjects."""
    hr = Landing(spark, folder).heartrate
    return (hr.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n_samples"),
                 F.approx_count_distinct("subject_id", 0.01).alias("n_subjects")))


def interval_links(land: Landing, samples: DataFrame | None = None) -> DataFrame:
    """Samples (by default the reconciled ones) with the long sleep session and the workout
    containing them."""
    sessions = (land.sleep_sessions.filter(F.col("type") == "long_sleep")
                .select("subject_id", "id", F.col("bedtime_start_ts").alias("bedtime_start"),
                        F.col("bedtime_end_ts").alias("bedtime_end"), "daily_sleep_id"))
    activity = land.daily_activity.select("subject_id", "day",
                                          F.col("id").alias("daily_activity_id"))
    workouts = (land.workouts.select("subject_id", "id", "day", "start_datetime", "end_datetime")
                .join(activity, ["subject_id", "day"], "left"))
    return joins.attribute_samples(land.heartrate if samples is None else samples, sessions, workouts)


LINK_RESULT = ["subject_id", "ts", "source", "bpm", "session_id", "daily_sleep_id", "n_sessions", "workout_id",
               "daily_activity_id"]


def heartrate_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its containing long sleep session and workout (and their days);
    the heart-rate table is written with these links."""
    from ringlake.plans.load_jobs import load_heartrate
    return load_heartrate(spark, folder, linked=True).select(*LINK_RESULT)


def parent_summary(links: DataFrame, sleep: DataFrame, activity: DataFrame) -> DataFrame:
    """Per (subject_id, kind, parent_id): the parent's day and score and a bpm summary."""
    pairs = F.array(F.struct(F.lit("sleep").alias("kind"), F.col("daily_sleep_id").alias("parent_id")),
                    F.struct(F.lit("activity").alias("kind"),
                             F.col("daily_activity_id").alias("parent_id")))
    exploded = links.select("subject_id", "bpm", F.inline(pairs)).filter(F.col("parent_id").isNotNull())
    summary = exploded.groupBy("subject_id", "kind", "parent_id").agg(
        F.count("bpm").alias("n_samples"), F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"), F.avg("bpm").alias("mean_bpm"))
    parents = (sleep.select("subject_id", F.lit("sleep").alias("kind"),
                            F.col("id").alias("parent_id"), "day", "score")
               .unionByName(activity.select("subject_id", F.lit("activity").alias("kind"),
                                            F.col("id").alias("parent_id"), "day", "score")))
    return (summary.join(parents, ["subject_id", "kind", "parent_id"], "left")
            .select("subject_id", "kind", "parent_id", "day", "score", "n_samples", "min_bpm",
                    "max_bpm", "mean_bpm"))


def heartrate_parent_join(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed samples summarized per linked sleep day and activity day."""
    land = Landing(spark, folder)
    return parent_summary(interval_links(land), land.daily_sleep, land.daily_activity)


# ---- daily joins -----------------------------------------------------------------------------

def _contributor_rows(kind: str, daily: DataFrame, names: list[str]) -> DataFrame:
    child = (daily.filter(F.col("contrib").isNotNull())
             .select(F.col("id").alias("_fk"),
                     F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                       F.array(*[F.col(n) for n in names])).alias("_m")))
    per_parent = child.groupBy("_fk").agg(F.count("*").alias("n_children"),
                                          F.first("_m").alias("_map"))
    return (daily.drop("contributors").join(per_parent, daily.id == per_parent._fk, "left")
            .withColumnRenamed("_map", "contributors")
            .select(F.lit(kind).alias("kind"), "subject_id", "day", "id", "score", "pending",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "contributors"))


def contributors_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily summary rejoined one to one with its contributor row as a map."""
    land = Landing(spark, folder)
    return (_contributor_rows("sleep", land.daily_sleep, loads.SLEEP_CONTRIBUTORS)
            .unionByName(_contributor_rows("activity", land.daily_activity,
                                           loads.ACTIVITY_CONTRIBUTORS))
            .unionByName(_contributor_rows("readiness", land.daily_readiness,
                                           loads.READINESS_CONTRIBUTORS)))


def sessions_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each sleep day with a summary of the sessions linked to it."""
    land = Landing(spark, folder)
    per_day = (land.sleep_sessions.filter(F.col("daily_sleep_id").isNotNull())
               .groupBy("subject_id", "daily_sleep_id")
               .agg(F.count("*").alias("n_sessions"),
                    F.count(F.when(F.col("type") == "long_sleep", 1)).alias("n_long"),
                    F.sum(F.col("total_sleep_duration").cast("bigint")).alias("total_sleep_sum"),
                    F.min("bedtime_start_ts").alias("first_bedtime_start")))
    days = land.daily_sleep.select("subject_id", "day", "id", "score")
    joined = days.join(per_day, (days.subject_id == per_day.subject_id)
                       & (days.id == per_day.daily_sleep_id), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(days.subject_id, "day", "id", "score",
                         F.coalesce("n_sessions", zero).alias("n_sessions"),
                         F.coalesce("n_long", zero).alias("n_long"),
                         F.coalesce("total_sleep_sum", zero).alias("total_sleep_sum"),
                         "first_bedtime_start")


def readiness_sleep_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each readiness day with the night before it, which carries the same day label."""
    land = Landing(spark, folder)
    sleep = land.daily_sleep.select("subject_id", "day", F.col("id").alias("sleep_id"),
                                    F.col("score").alias("sleep_score"), "total_sleep")
    ready = land.daily_readiness.select("subject_id", "day", F.col("id").alias("readiness_id"),
                                        F.col("score").alias("readiness_score"), "previous_night",
                                        "temperature_deviation")
    return ready.join(sleep, ["subject_id", "day"], "left").select(
        "subject_id", "day", "readiness_id", "readiness_score", "previous_night",
        "temperature_deviation", "sleep_id", "sleep_score", "total_sleep")


def previous_day_activity(land: Landing, lag_days: int = 1) -> DataFrame:
    act = land.daily_activity.select(
        "subject_id", "day", F.col("id").alias("activity_id"), "active_calories", "steps",
        "high_activity_time", "medium_activity_time", "low_activity_time", "sedentary_time")
    sleep = land.daily_sleep.select("subject_id", "day", "score")
    out = joins.with_previous(sleep, act, lag_days, "activity_day")
    return out.withColumn("activity_day", F.date_sub("day", lag_days))


def previous_day_activity_join(spark: SparkSession, folder: str, lag_days: int = 1) -> DataFrame:
    """Each sleep day's score with the activity of the calendar day before."""
    return previous_day_activity(Landing(spark, folder), lag_days).select(
        "subject_id", "day", "score", "activity_day", "activity_id", "active_calories", "steps",
        "high_activity_time", "medium_activity_time", "low_activity_time", "sedentary_time")


def previous_day_score_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Each sleep day with the score of the calendar day before and the change."""
    sleep = Landing(spark, folder).daily_sleep.select("subject_id", "day", "score")
    prev = sleep.select("subject_id", F.date_add("day", 1).alias("day"),
                        F.col("score").alias("prev_score"))
    return (sleep.join(prev, ["subject_id", "day"], "left")
            .withColumn("delta", F.col("score") - F.col("prev_score")))


def recommendation_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each sleep day with the bedtime recommendation of the same day, if any."""
    land = Landing(spark, folder)
    best = (land.sleep_time.groupBy("subject_id", "day")
            .agg(F.max(F.struct("id", "recommendation", "status", "optimal_bedtime_start",
                                "optimal_bedtime_end")).alias("_r")))
    sleep = land.daily_sleep.select("subject_id", "day", "score")
    return sleep.join(best, ["subject_id", "day"], "left").select(
        "subject_id", "day", "score", F.col("_r.id").alias("recommendation_id"),
        F.col("_r.recommendation").alias("recommendation"), F.col("_r.status").alias("status"),
        F.col("_r.optimal_bedtime_start").alias("optimal_bedtime_start"),
        F.col("_r.optimal_bedtime_end").alias("optimal_bedtime_end"))


def feature_frame(land: Landing) -> DataFrame:
    """The day-level feature table: one row per reconciled sleep day."""
    sessions = land.sleep_sessions
    totals = ss.daily_totals(sessions).drop("n_sessions", "restless_periods")
    main = ss.main_sleep(sessions).select("subject_id", "day", "average_breath", "average_hrv",
                                          "latency", "bedtime_start_delta")
    naps = ss.nap_features(sessions).select("subject_id", "day", "had_nap")
    ready = land.daily_readiness.select("subject_id", "day", "temperature_deviation")
    act = (land.daily_activity.select("subject_id", F.date_add("day", 1).alias("day"),
                                      *ACTIVITY_FEATURES))
    spo2 = land.daily_spo2.select("subject_id", "day", "spo2_average")
    out = land.daily_sleep.select("subject_id", "day", "score")
    for side in (totals, main, naps, ready, act, spo2):
        out = out.join(side, ["subject_id", "day"], "left")
    return out.select(*FEATURE_COLUMNS)


def daily_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sleep study's day-level features beside the sleep-score target, written as
    a new version of the feature table."""
    from ringlake.session import warehouse_dir
    from ringlake.sources.tables import write_and_read
    return write_and_read(feature_frame(Landing(spark, folder)), warehouse_dir(spark),
                          "daily_features")


def current_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard query: each subject's latest sleep, readiness and activity day,
    provisional days included."""
    land = Landing(spark, folder)
    parts = [(k, getattr(land, t)) for k, t in
             (("sleep", "daily_sleep"), ("readiness", "daily_readiness"),
              ("activity", "daily_activity"))]
    rows = None
    for kind, df in parts:
        latest = (df.groupBy("subject_id")
                  .agg(F.max(F.struct("day", "id", "score", "pending")).alias("_l"))
                  .select("subject_id", F.lit(kind).alias("kind"), F.col("_l.day").alias("day"),
                          F.col("_l.id").alias("id"), F.col("_l.score").alias("score"),
                          F.col("_l.pending").alias("pending")))
        rows = latest if rows is None else rows.unionByName(latest)
    return rows


def rest_mode_day_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each sleep day flagged when it lies inside one of the subject's rest-mode periods.

    Periods are expanded to their days (an open period up to the subject's
    last sleep day), so the test is an equi-join on (subject_id, day).
    """
    land = Landing(spark, folder)
    sleep = land.daily_sleep.select("subject_id", "day", "score")
    last_day = sleep.groupBy("subject_id").agg(F.max("day").alias("_last"))
    periods = land.rest_mode_periods.select("subject_id", "id", "start_day", "end_day")
    until = F.coalesce("end_day", "_last")
    spans = (periods.join(last_day, "subject_id")
             .filter(until >= F.col("start_day"))
             .select("subject_id", "id", "start_day",
                     F.explode(F.sequence("start_day", until)).alias("day")))
    best = spans.groupBy("subject_id", "day").agg(F.max(F.struct("start_day", "id")).alias("_p"))
    return sleep.join(best, ["subject_id", "day"], "left").select(
        "subject_id", "day", "score", F.col("_p").isNotNull().alias("in_rest_mode"),
        F.col("_p.id").alias("period_id"))


def workout_day_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity day with its workout count and total workout seconds."""
    land = Landing(spark, folder)
    seconds = F.unix_seconds("end_datetime") - F.unix_seconds("start_datetime")
    per_day = land.workouts.groupBy("subject_id", "day").agg(
        F.count("*").alias("n_workouts"), F.sum(seconds).alias("workout_seconds"))
    act = land.daily_activity.select("subject_id", "day", F.col("id").alias("activity_id"))
    zero = F.lit(0).cast("bigint")
    return act.join(per_day, ["subject_id", "day"], "left").select(
        "subject_id", "day", "activity_id",
        (F.coalesce("n_workouts", zero) > 0).alias("had_workout"),
        F.coalesce("n_workouts", zero).alias("n_workouts"),
        F.coalesce("workout_seconds", zero).cast("bigint").alias("workout_seconds"))


def subject_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per subject and day present in any of five daily tables.

    The tables are stacked and grouped once instead of chaining four full
    outer joins, so the whole combination costs a single shuffle.
    """
    land = Landing(spark, folder)
    null = {"sleep_score": "int", "readiness_score": "int", "activity_score": "int",
            "steps": "int", "spo2_average": "double", "day_summary": "string"}

    def part(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        cols = [values.get(n, F.lit(None).cast(t)).alias(n) for n, t in null.items()]
        return df.select("subject_id", "day", *cols, "pending")

    stacked = (part(land.daily_sleep, {"sleep_score": F.col("score")})
               .unionByName(part(land.daily_readiness, {"readiness_score": F.col("score")}))
               .unionByName(part(land.daily_activity, {"activity_score": F.col("score"),
                                                       "steps": F.col("steps")}))
               .unionByName(part(land.daily_spo2, {"spo2_average": F.col("spo2_average")}))
               .unionByName(part(land.daily_stress, {"day_summary": F.col("day_summary")})))
    return stacked.groupBy("subject_id", "day").agg(
        *[F.max(n).alias(n) for n in null],
        F.coalesce(F.max("pending"), F.lit(False)).alias("any_pending"),
        F.count("*").cast("int").alias("n_sources"))


# ---- trends ----------------------------------------------------------------------------------

def rolling_means(scores: DataFrame, days: int = 7) -> DataFrame:
    """``scores`` (subject_id, kind, day, score, ...) with the number and mean of each subject's scores in
    the ``days`` calendar days up to each row's, and the change of the mean from the days before those.

    Days without a record count as days without a score, so the windows go by date, not by row.
    """
    by_date = Window.partitionBy("subject_id", "kind").orderBy(F.unix_date("day"))
    week, before = by_date.rangeBetween(1 - days, 0), by_date.rangeBetween(1 - 2 * days, -days)
    mean = F.avg("score").over(week)
    return scores.select("*", F.count("score").over(week).alias("n_scores"), mean.alias("mean_score"),
                         (mean - F.avg("score").over(before)).alias("change"))


def score_rolling_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means of each subject's sleep, readiness and activity scores, provisional ones included."""
    land = Landing(spark, folder)
    scores = [getattr(land, f"daily_{kind}").select("subject_id", F.lit(kind).alias("kind"), "day", "score", "pending")
              for kind in ("sleep", "readiness", "activity")]
    return rolling_means(reduce(DataFrame.unionByName, scores))


def deviations(measures: DataFrame, least: int = 14) -> DataFrame:
    """How many standard deviations each value of ``measures`` (subject_id, day, measure, value) lies from
    the mean of the subject's earlier ones; unknown until there are ``least`` of them."""
    earlier = Window.partitionBy("subject_id", "measure").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    known = measures.where(value.isNotNull()).select(
        "*", F.count("*").over(earlier).alias("n_baseline"), F.avg(value).over(earlier).alias("_mean"),
        # equal values may leave a rounded deviation above zero
        F.when(F.min(value).over(earlier) < F.max(value).over(earlier), F.stddev_samp(value).over(earlier)).alias("_spread"))
    enough = F.col("n_baseline") >= least
    return known.select("subject_id", "day", "measure", "value", "n_baseline", F.when(enough, F.col("_mean")).alias("baseline_mean"),
                        F.when(enough, (value - F.col("_mean")) / F.col("_spread")).alias("deviation"))


def vital_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Each night's vital measures against the subject's own baseline."""
    vitals = ss.main_sleep(Landing(spark, folder).unlinked_sessions)
    return deviations(long_form(vitals, ss.MAIN_SLEEP_MEASURES, ["subject_id", "day"], "measure"))
