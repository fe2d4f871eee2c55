"""Load jobs: one reconciled, typed table (and its child tables) per collection.

Every job writes a new version of its tables under the warehouse folder, puts
unusable packets of its collection into a quarantine table with their reason,
and returns the loaded rows read back.  A rerun on the same input writes an
identical version, so it changes nothing a reader sees; a crashed run leaves
an incomplete version that readers ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions import instant
from ringlake.operators.keys import with_ids
from ringlake.plans import loads
from ringlake.plans.context import Landing
from ringlake.sources.tables import read_latest, write_and_read, write_version

DAILY_SLEEP_COLUMNS = ["subject_id", "day", "id", "score", "timestamp", "pending",
                       *loads.SLEEP_CONTRIBUTORS]
DAILY_ACTIVITY_COLUMNS = ["subject_id", "day", "id", "score", "active_calories", "steps",
                          "equivalent_walking_distance", "high_activity_time",
                          "medium_activity_time", "low_activity_time", "sedentary_time",
                          "pending", *loads.ACTIVITY_CONTRIBUTORS]
DAILY_READINESS_COLUMNS = ["subject_id", "day", "id", "score", "temperature_deviation",
                           "temperature_trend_deviation", "pending",
                           *loads.READINESS_CONTRIBUTORS]
SPO2_COLUMNS = ["subject_id", "day", "id", "spo2_average", "breathing_disturbance_index", "pending"]
STRESS_COLUMNS = ["subject_id", "day", "id", "stress_high", "recovery_high", "day_summary", "pending"]
RESILIENCE_COLUMNS = ["subject_id", "day", "id", "level", "sleep_recovery", "daytime_recovery",
                      "stress", "pending"]
VO2_COLUMNS = ["subject_id", "day", "id", "vo2_max", "pending"]
WORKOUT_COLUMNS = ["subject_id", "id", "day", "activity", "intensity", "source", "label",
                   "start_datetime", "end_datetime", "calories", "distance", "pending"]
REST_MODE_COLUMNS = ["subject_id", "id", "start_day", "end_day", "open", "n_episodes", "pending"]
RECOMMENDATION_COLUMNS = ["subject_id", "day", "id", "recommendation", "status",
                          "optimal_bedtime_start", "optimal_bedtime_end", "pending"]
SESSION_COLUMNS = ["subject_id", "id", "day", "type", "bedtime_start", "bedtime_end",
                   "daily_sleep_id", "total_sleep_duration", "deep_sleep_duration",
                   "rem_sleep_duration", "light_sleep_duration", "awake_time",
                   "lowest_heart_rate", "pending"]
HEARTRATE_COLUMNS = ["sample_id", "subject_id", "ts", "local_day", "source", "bpm", "pending"]
# Filled when samples are attributed to sessions and workouts; null before.
LINK_TYPES = {"session_id": "string", "daily_sleep_id": "string", "n_sessions": "int",
              "workout_id": "string", "daily_activity_id": "string"}
SAMPLE_KEY = ["subject_id", "ts", "source"]

# Parent table, child table and foreign-key column of the three daily scores.
SCORE_TABLES = {
    "daily_sleep": ("daily_sleep", "sleep_contributors", "sleep_id"),
    "daily_activity": ("daily_activity", "activity_contributors", "activity_id"),
    "daily_readiness": ("daily_readiness", "readiness_contributors", "readiness_id"),
}


def rejected_packets(land: Landing, collection: str) -> DataFrame:
    """The unusable packets of a collection with their reason."""
    return (land.scanned.filter((F.col("collection") == collection) & F.col("reason").isNotNull())
            .select("request_id", "pos", "subject_id", "collection", "reason", "payload")
            .dropDuplicates(["request_id", "pos"]))


def quarantine(land: Landing, collection: str, root: str) -> None:
    write_version(rejected_packets(land, collection), root, f"quarantine/{collection}")


def contributor_table(rows: DataFrame, collection: str) -> DataFrame:
    """One row per parent that has a contributors object, keyed by the parent's id."""
    return rows.filter(F.col("contrib").isNotNull()).select(
        F.col("id").alias(SCORE_TABLES[collection][2]), "subject_id", "day", *loads.CONTRIBUTORS[collection])


def _score_load(spark: SparkSession, folder: str, collection: str, columns: list[str],
                land: Landing | None = None) -> DataFrame:
    land = land or Landing(spark, folder, materialize=True)
    root = land.root
    rows = getattr(land, collection)
    parent_name, child_name, fk = SCORE_TABLES[collection]
    contributors = loads.CONTRIBUTORS[collection]
    parent_cols = [c for c in columns if c not in contributors]
    parent = write_and_read(rows.select(*parent_cols), root, parent_name)
    child = write_and_read(contributor_table(rows, collection), root, child_name)
    quarantine(land, collection, root)
    return parent.join(child.drop(fk), ["subject_id", "day"], "left").select(*columns)


def load_daily_sleep(spark: SparkSession, folder: str, land: Landing | None = None) -> DataFrame:
    """Reconciled sleep days with their seven contributor scores."""
    return _score_load(spark, folder, "daily_sleep", DAILY_SLEEP_COLUMNS, land)


def load_daily_activity(spark: SparkSession, folder: str, land: Landing | None = None) -> DataFrame:
    """Reconciled activity days with their six contributor scores."""
    return _score_load(spark, folder, "daily_activity", DAILY_ACTIVITY_COLUMNS, land)


def load_daily_readiness(spark: SparkSession, folder: str, land: Landing | None = None) -> DataFrame:
    """Reconciled readiness days with their eight contributor scores."""
    return _score_load(spark, folder, "daily_readiness", DAILY_READINESS_COLUMNS, land)


def _simple_load(spark: SparkSession, folder: str, attr: str, collection: str, table: str,
                 columns: list[str], land: Landing | None = None) -> DataFrame:
    land = land or Landing(spark, folder)
    root = land.root
    out = write_and_read(getattr(land, attr).select(*columns), root, table)
    quarantine(land, collection, root)
    return out


def load_daily_spo2(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled daily SpO2 averages and breathing disturbance indexes."""
    return _simple_load(spark, folder, "daily_spo2", "daily_spo2", "daily_spo2", SPO2_COLUMNS)


def load_daily_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled daily stress and recovery seconds with the day's summary."""
    return _simple_load(spark, folder, "daily_stress", "daily_stress", "daily_stress", STRESS_COLUMNS)


def load_daily_resilience(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled daily resilience levels with their three contributors."""
    return _simple_load(spark, folder, "daily_resilience", "daily_resilience", "daily_resilience",
                        RESILIENCE_COLUMNS)


def load_vo2_max(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled VO2 max estimates, one per subject and day."""
    return _simple_load(spark, folder, "vo2_max", "vO2_max", "vo2_max", VO2_COLUMNS)


def load_workouts(spark: SparkSession, folder: str, land: Landing | None = None) -> DataFrame:
    """Reconciled workouts (several per day), keyed by workout id, labels trimmed."""
    return _simple_load(spark, folder, "workouts", "workout", "workouts", WORKOUT_COLUMNS, land)


def load_rest_mode_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled rest-mode periods, keyed by period id; open while end_day is null."""
    return _simple_load(spark, folder, "rest_mode_periods", "rest_mode_period",
                        "rest_mode_periods", REST_MODE_COLUMNS)


def load_sleep_recommendations(spark: SparkSession, folder: str,
                               land: Landing | None = None) -> DataFrame:
    """Reconciled bedtime recommendations, one per subject and day."""
    return _simple_load(spark, folder, "sleep_time", "sleep_time", "sleep_time_recommendations",
                        RECOMMENDATION_COLUMNS, land)


def sessions_frame(land: Landing) -> DataFrame:
    """Reconciled sessions in the loaded shape (instants for the bedtimes)."""
    return (land.sleep_sessions
            .withColumn("bedtime_start", F.col("bedtime_start_ts"))
            .withColumn("bedtime_end", F.col("bedtime_end_ts"))
            .select(*SESSION_COLUMNS))


def rejected_sessions(land: Landing) -> DataFrame:
    """Delivered sleep sessions that count for no day."""
    ok = land.requests.filter("ok").select("request_id")
    return (land.table("sleep_periods").filter(F.col("day").isNull()).join(ok, "request_id")
            .withColumn("reason", F.lit("no_day")))


def load_sleep_sessions(spark: SparkSession, folder: str, land: Landing | None = None) -> DataFrame:
    """Reconciled sleep sessions linked to their reconciled sleep day."""
    land = land or Landing(spark, folder)
    write_version(rejected_sessions(land), land.root, "quarantine/sleep")
    return write_and_read(sessions_frame(land), land.root, "sleep_sessions")


def heartrate_rejects(land: Landing) -> DataFrame:
    """Heart-rate rows of successful requests rejected before reconciliation."""
    cands = loads.heartrate_candidates(land, loads.bad_bpm(F.col("bpm")) | instant(F.col("timestamp")).isNull())
    reason = (F.when(loads.bad_bpm(F.col("bpm")), F.lit("bad_bpm"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    return cands.select("subject_id", "request_id", "timestamp", "source", "bpm", "pending",
                        reason.alias("reason")).filter(F.col("reason").isNotNull())


def numbered_samples(land: Landing, start: int, stored: DataFrame | None) -> DataFrame:
    """Reconciled samples with ``sample_id``: the stored one where the sample has one already,
    else the next free number above ``start``, in order of UTC date, subject and time."""
    samples = land.heartrate.withColumn("_utc_day", F.to_date("ts"))
    order, tasks = ["_utc_day", *SAMPLE_KEY], land.tasks("heartrate")
    if stored is None:
        return with_ids(samples, order, start, "sample_id", tasks)
    known = stored.select("sample_id", *SAMPLE_KEY)
    return samples.join(known, SAMPLE_KEY).unionByName(
        with_ids(samples.join(known, SAMPLE_KEY, "left_anti"), order, start, "sample_id", tasks))


def load_heartrate(spark: SparkSession, folder: str, land: Landing | None = None, linked: bool = False,
                   incremental: bool = False) -> DataFrame:
    """Reconciled heart-rate samples with surrogate ids, written partitioned by local day.

    A full load numbers the samples from 1.  An incremental one keeps the ids of
    stored samples and numbers new ones above the largest id ever given.  With
    ``linked``, samples are attributed to the sessions and workouts around them.
    """
    from ringlake.plans.checks import last_sample_id, record_max_id
    from ringlake.plans.features import interval_links
    land = land or Landing(spark, folder)
    root = land.root
    stored = read_latest(spark, root, "heartrate") if incremental else None
    if stored is not None and stored.isEmpty():
        stored = None
    samples = numbered_samples(land, last_sample_id(spark, root) if incremental else 0, stored)
    if linked:
        samples = interval_links(land, samples)
    else:
        samples = samples.withColumns({c: F.lit(None).cast(t) for c, t in LINK_TYPES.items()})
    if linked or stored is not None:
        # A join has mixed the days, and every task would write a file for nearly every day.
        # Ranges of days would need their bounds first, for which the join would run twice.
        samples = samples.hint("rebalance", F.col("local_day"))
    out = write_and_read(samples.select(*HEARTRATE_COLUMNS, *LINK_TYPES), root, "heartrate", partition_by=["local_day"])
    write_version(heartrate_rejects(land), root, "quarantine/heartrate")
    record_max_id(out, root, "heartrate", "sample_id")
    return out if linked else out.select(*HEARTRATE_COLUMNS)
