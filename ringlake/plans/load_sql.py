"""DuckDB statements of the load jobs (``ringlake.plans.load_jobs``), for tests.

Each constant states one loaded table over views named after the landed
tables, using the same reconciliation rule as ``landing_sql``.
"""

from ringlake.plans.landing_sql import CANDIDATES_CTE, REQUESTS_CTE, SCAN_CTE, reconcile_cte


def _int(expr: str) -> str:
    # JSON numbers as integers, fractions truncated toward zero.
    return f"CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"


def _dbl(expr: str) -> str:
    return f"TRY_CAST({expr} AS DOUBLE)"


def _contrib(names: list[str]) -> str:
    return ", ".join(_int(f"payload->'contributors'->>'{n}'") + f" AS {n}" for n in names)


def _daily(collection: str, select: str) -> str:
    return f"""
WITH {REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE},
{reconcile_cte("k", f"(SELECT * FROM cand WHERE collection = '{collection}')", "subject_id, collection, day")}
SELECT {select} FROM k
"""


def _typed(name: str, collection: str, select: str) -> str:
    return f"""{reconcile_cte(name + "_k", f"(SELECT * FROM cand WHERE collection = '{collection}')", "subject_id, collection, day")},
{name} AS (SELECT {select} FROM {name}_k)"""


DAILY_SLEEP_SELECT = f"""
  subject_id, day, record_id AS id, {_int("payload->>'score'")} AS score,
  TRY_CAST(payload->>'timestamp' AS TIMESTAMPTZ) AS timestamp, pending,
  {_contrib(["deep_sleep", "efficiency", "latency", "rem_sleep", "restfulness", "timing", "total_sleep"])}"""

DAILY_ACTIVITY_SELECT = f"""
  subject_id, day, record_id AS id,
  {", ".join(_int(f"payload->>'{n}'") + f" AS {n}" for n in ["score", "active_calories", "steps", "equivalent_walking_distance", "high_activity_time", "medium_activity_time", "low_activity_time", "sedentary_time"])},
  pending,
  {_contrib(["meet_daily_targets", "move_every_hour", "recovery_time", "stay_active", "training_frequency", "training_volume"])}"""

DAILY_READINESS_SELECT = f"""
  subject_id, day, record_id AS id, {_int("payload->>'score'")} AS score,
  {_dbl("payload->>'temperature_deviation'")} AS temperature_deviation,
  {_dbl("payload->>'temperature_trend_deviation'")} AS temperature_trend_deviation, pending,
  {_contrib(["activity_balance", "body_temperature", "hrv_balance", "previous_day_activity", "previous_night", "recovery_index", "resting_heart_rate", "sleep_balance"])}"""

DAILY_SPO2_SELECT = f"""
  subject_id, day, record_id AS id, {_dbl("payload->'spo2_percentage'->>'average'")} AS spo2_average,
  {_int("payload->>'breathing_disturbance_index'")} AS breathing_disturbance_index, pending"""

DAILY_STRESS_SELECT = f"""
  subject_id, day, record_id AS id, {_int("payload->>'stress_high'")} AS stress_high,
  {_int("payload->>'recovery_high'")} AS recovery_high, payload->>'day_summary' AS day_summary, pending"""

DAILY_RESILIENCE_SELECT = f"""
  subject_id, day, record_id AS id, payload->>'level' AS level,
  {_dbl("payload->'contributors'->>'sleep_recovery'")} AS sleep_recovery,
  {_dbl("payload->'contributors'->>'daytime_recovery'")} AS daytime_recovery,
  {_dbl("payload->'contributors'->>'stress'")} AS stress, pending"""

VO2_MAX_SELECT = f"""
  subject_id, day, record_id AS id, {_dbl("payload->>'vo2_max'")} AS vo2_max, pending"""

SLEEP_RECOMMENDATIONS_SELECT = f"""
  subject_id, day, record_id AS id, payload->>'recommendation' AS recommendation,
  payload->>'status' AS status,
  {_int("payload->'optimal_bedtime'->>'start_offset'")} AS optimal_bedtime_start,
  {_int("payload->'optimal_bedtime'->>'end_offset'")} AS optimal_bedtime_end, pending"""


DAILY_SLEEP_SQL = _daily("daily_sleep", DAILY_SLEEP_SELECT)
DAILY_ACTIVITY_SQL = _daily("daily_activity", DAILY_ACTIVITY_SELECT)
DAILY_READINESS_SQL = _daily("daily_readiness", DAILY_READINESS_SELECT)
DAILY_SPO2_SQL = _daily("daily_spo2", DAILY_SPO2_SELECT)
DAILY_STRESS_SQL = _daily("daily_stress", DAILY_STRESS_SELECT)
DAILY_RESILIENCE_SQL = _daily("daily_resilience", DAILY_RESILIENCE_SELECT)
VO2_MAX_SQL = _daily("vO2_max", VO2_MAX_SELECT)
SLEEP_RECOMMENDATIONS_SQL = _daily("sleep_time", SLEEP_RECOMMENDATIONS_SELECT)

WORKOUT_SELECT = f"""
  subject_id, record_id AS id, day, payload->>'activity' AS activity,
  payload->>'intensity' AS intensity, payload->>'source' AS source,
  nullif(regexp_replace(payload->>'label', '^\\s+|\\s+$', '', 'g'), '') AS label,
  TRY_CAST(payload->>'start_datetime' AS TIMESTAMPTZ) AS start_datetime,
  TRY_CAST(payload->>'end_datetime' AS TIMESTAMPTZ) AS end_datetime,
  {_dbl("payload->>'calories'")} AS calories, {_dbl("payload->>'distance'")} AS distance, pending"""

WORKOUTS_SQL = f"""
WITH {REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE},
{reconcile_cte("k", "(SELECT * FROM cand WHERE collection = 'workout')", "subject_id, collection, record_id")}
SELECT {WORKOUT_SELECT} FROM k
"""

REST_MODE_PERIODS_SQL = f"""
WITH {REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE},
{reconcile_cte("k", "(SELECT * FROM cand WHERE collection = 'rest_mode_period')", "subject_id, collection, record_id", cover=False)}
SELECT subject_id, record_id AS id, day AS start_day,
  try_strptime(payload->>'end_day', '%Y-%m-%d')::DATE AS end_day,
  payload->>'end_day' IS NULL AS open,
  coalesce(CAST(json_array_length(payload->'episodes') AS INTEGER), 0) AS n_episodes, pending
FROM k
"""

# Sessions: reconciled per (subject, lower-cased id), linked to the reconciled sleep day.
SESSIONS_CTE = f"""
{reconcile_cte("ds", "(SELECT * FROM cand WHERE collection = 'daily_sleep')", "subject_id, collection, day")},
sp AS (
  SELECT p.* REPLACE (lower(p.id) AS id), 'sleep' AS collection, r.pulled_at, 0 AS pos
  FROM sleep_periods p JOIN reqs r USING (request_id) WHERE r.ok AND p.day IS NOT NULL
),
{reconcile_cte("ss", "sp", "subject_id, id", order="pulled_at, request_id", order_desc="pulled_at DESC, request_id DESC", cover_collection="'sleep'")},
sessions AS (
  SELECT ss.*, ds.record_id AS daily_sleep_id,
         TRY_CAST(ss.bedtime_start AS TIMESTAMPTZ) AS start_ts,
         TRY_CAST(ss.bedtime_end AS TIMESTAMPTZ) AS end_ts
  FROM ss LEFT JOIN ds ON ss.subject_id = ds.subject_id AND ss.day = ds.day
)"""

SLEEP_SESSIONS_SQL = f"""
WITH {REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE}, {SESSIONS_CTE}
SELECT subject_id, id, day, type, start_ts AS bedtime_start, end_ts AS bedtime_end, daily_sleep_id,
  total_sleep_duration, deep_sleep_duration, rem_sleep_duration, light_sleep_duration, awake_time,
  lowest_heart_rate, pending
FROM sessions
"""

# Heart-rate samples reconciled per (subject, instant, source).
HEARTRATE_CTE = r"""
hc AS (
  SELECT h.subject_id, h.request_id, h.source, h.bpm, h.pending, h.timestamp, r.pulled_at,
         TRY_CAST(h.timestamp AS TIMESTAMPTZ) AS ts
  FROM heartrate h JOIN reqs r USING (request_id)
  WHERE r.ok AND h.bpm BETWEEN 20 AND 250
),
hr AS (
  SELECT *, bool_or(NOT pending) OVER (PARTITION BY subject_id, ts, source) AS has_final,
    row_number() OVER (PARTITION BY subject_id, ts, source, pending
                       ORDER BY pulled_at, request_id, bpm DESC) AS rn_asc,
    row_number() OVER (PARTITION BY subject_id, ts, source, pending
                       ORDER BY pulled_at DESC, request_id DESC, bpm DESC) AS rn_desc
  FROM hc WHERE ts IS NOT NULL
),
samples AS (
  SELECT subject_id, ts, source, bpm, pending,
         try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d')::DATE AS local_day
  FROM hr
  WHERE (has_final AND NOT pending AND rn_asc = 1) OR (NOT has_final AND pending AND rn_desc = 1)
)"""

HEARTRATE_SQL = f"""
WITH {REQUESTS_CTE}, {HEARTRATE_CTE}
SELECT row_number() OVER (ORDER BY CAST(ts AS DATE), subject_id, ts, source) AS sample_id, subject_id, ts, local_day,
       source, bpm, pending
FROM samples
"""


# Every loaded table as a CTE: typed daily tables, workouts, rest-mode periods,
# sessions (all delivered columns) and reconciled heart-rate samples.
LOADED_CTES = f"""{REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE},
{_typed("sleep_t", "daily_sleep", DAILY_SLEEP_SELECT + ", payload->'contributors' AS contributors_json")},
{_typed("activity_t", "daily_activity", DAILY_ACTIVITY_SELECT + ", payload->'contributors' AS contributors_json")},
{_typed("readiness_t", "daily_readiness", DAILY_READINESS_SELECT + ", payload->'contributors' AS contributors_json")},
{_typed("spo2_t", "daily_spo2", DAILY_SPO2_SELECT)},
{_typed("stress_t", "daily_stress", DAILY_STRESS_SELECT)},
{_typed("reco_t", "sleep_time", SLEEP_RECOMMENDATIONS_SELECT)},
{reconcile_cte("wk", "(SELECT * FROM cand WHERE collection = 'workout')", "subject_id, collection, record_id")},
workout_t AS (SELECT {WORKOUT_SELECT} FROM wk),
{reconcile_cte("rm", "(SELECT * FROM cand WHERE collection = 'rest_mode_period')", "subject_id, collection, record_id", cover=False)},
rest_t AS (SELECT subject_id, record_id AS id, day AS start_day,
                  try_strptime(payload->>'end_day', '%Y-%m-%d')::DATE AS end_day FROM rm),
{SESSIONS_CTE},
{HEARTRATE_CTE}"""
