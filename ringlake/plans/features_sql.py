"""DuckDB statements of the day-level jobs (``ringlake.plans.features``), for tests."""

from ringlake.plans.load_sql import LOADED_CTES

_NAP = ("(type <> 'long_sleep' AND substr(bedtime_start, 12, 8) >= '09:00:00' "
        "AND substr(bedtime_start, 12, 8) < '18:00:00')")

DAILY_SESSION_TOTALS_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, day, count(*) AS n_sessions,
  sum(deep_sleep_duration)::BIGINT AS deep_sleep_duration,
  sum(light_sleep_duration)::BIGINT AS light_sleep_duration,
  sum(rem_sleep_duration)::BIGINT AS rem_sleep_duration,
  sum(total_sleep_duration)::BIGINT AS total_sleep_duration,
  sum(awake_time)::BIGINT AS awake_time, sum(time_in_bed)::BIGINT AS time_in_bed,
  sum(restless_periods)::BIGINT AS restless_periods
FROM sessions GROUP BY subject_id, day
"""

MAIN_SLEEP_CTE = """
main AS (
  SELECT subject_id, day, id, average_breath, average_heart_rate, average_hrv, latency,
         lowest_heart_rate, bedtime_start_delta,
         row_number() OVER (PARTITION BY subject_id, day ORDER BY total_sleep_duration DESC, id DESC) AS rn
  FROM sessions WHERE type = 'long_sleep'
),
vitals AS (
  SELECT d.subject_id, d.day, m.id AS main_session_id,
         (SELECT count(*) FROM sessions x WHERE x.subject_id = d.subject_id AND x.day = d.day
            AND x.type = 'long_sleep') AS n_long,
         m.average_breath, m.average_heart_rate, m.average_hrv, m.latency, m.lowest_heart_rate,
         m.bedtime_start_delta
  FROM (SELECT DISTINCT subject_id, day FROM sessions) d
  LEFT JOIN main m ON m.subject_id = d.subject_id AND m.day = d.day AND m.rn = 1
)"""

MAIN_SLEEP_VITALS_SQL = f"""
WITH {LOADED_CTES}, {MAIN_SLEEP_CTE}
SELECT * FROM vitals
"""

NAPS_CTE = f"""
naps AS (
  SELECT subject_id, day, bool_or({_NAP}) AS had_nap,
    count(*) FILTER (WHERE {_NAP}) AS n_naps,
    coalesce(sum(deep_sleep_duration) FILTER (WHERE {_NAP}), 0)::BIGINT AS nap_deep,
    coalesce(sum(light_sleep_duration) FILTER (WHERE {_NAP}), 0)::BIGINT AS nap_light,
    coalesce(sum(rem_sleep_duration) FILTER (WHERE {_NAP}), 0)::BIGINT AS nap_rem,
    coalesce(sum(total_sleep_duration) FILTER (WHERE {_NAP}), 0)::BIGINT AS nap_total
  FROM sessions GROUP BY subject_id, day
)"""

DAILY_NAP_FEATURES_SQL = f"""
WITH {LOADED_CTES}, {NAPS_CTE}
SELECT * FROM naps
"""

NAP_FILTER_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, id, day, type, CAST(substr(bedtime_start, 12, 2) AS INTEGER) AS local_start_hour,
       total_sleep_duration
FROM sessions WHERE {_NAP}
"""

AWAKE_TIME_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, id, time_in_bed - total_sleep_duration AS derived_awake, awake_time,
       (time_in_bed - total_sleep_duration) <> awake_time AS mismatch
FROM sessions
"""

TOTAL_SLEEP_TIME_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, id, light_sleep_duration + rem_sleep_duration + deep_sleep_duration AS derived_total,
       total_sleep_duration,
       (light_sleep_duration + rem_sleep_duration + deep_sleep_duration) <> total_sleep_duration AS mismatch
FROM sessions
"""

PRUNE_FEATURES_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, id, day, type, total_sleep_duration, deep_sleep_duration, light_sleep_duration,
  rem_sleep_duration, awake_time, time_in_bed, latency, restless_periods, lowest_heart_rate,
  average_heart_rate, average_hrv, average_breath, bedtime_start_delta
FROM sessions
"""

HEARTRATE_TREND_SQL = f"""
WITH {LOADED_CTES}
SELECT subject_id, source, date_trunc('hour', ts AT TIME ZONE 'UTC') AS bucket_start, count(*) AS n,
       min(bpm) AS min_bpm, max(bpm) AS max_bpm, avg(bpm) AS mean_bpm
FROM samples GROUP BY ALL
"""

SESSIONS_JOIN_SQL = f"""
WITH {LOADED_CTES}
SELECT d.subject_id, d.day, d.id, d.score,
  count(s.id) AS n_sessions, count(s.id) FILTER (WHERE s.type = 'long_sleep') AS n_long,
  coalesce(sum(s.total_sleep_duration), 0)::BIGINT AS total_sleep_sum, min(s.start_ts) AS first_bedtime_start
FROM sleep_t d LEFT JOIN sessions s ON s.subject_id = d.subject_id AND s.daily_sleep_id = d.id
GROUP BY d.subject_id, d.day, d.id, d.score
"""

READINESS_SLEEP_JOIN_SQL = f"""
WITH {LOADED_CTES}
SELECT r.subject_id, r.day, r.id AS readiness_id, r.score AS readiness_score, r.previous_night,
       r.temperature_deviation, s.id AS sleep_id, s.score AS sleep_score, s.total_sleep
FROM readiness_t r LEFT JOIN sleep_t s ON s.subject_id = r.subject_id AND s.day = r.day
"""

PREVIOUS_DAY_ACTIVITY_JOIN_SQL = f"""
WITH {LOADED_CTES}
SELECT s.subject_id, s.day, s.score, s.day - 1 AS activity_day, a.id AS activity_id, a.active_calories,
       a.steps, a.high_activity_time, a.medium_activity_time, a.low_activity_time, a.sedentary_time
FROM sleep_t s LEFT JOIN activity_t a ON a.subject_id = s.subject_id AND a.day = s.day - 1
"""

PREVIOUS_DAY_SCORE_FEATURE_SQL = f"""
WITH {LOADED_CTES}
SELECT s.subject_id, s.day, s.score, p.score AS prev_score, s.score - p.score AS delta
FROM sleep_t s LEFT JOIN sleep_t p ON p.subject_id = s.subject_id AND p.day = s.day - 1
"""

RECOMMENDATION_JOIN_SQL = f"""
WITH {LOADED_CTES},
best AS (SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY id DESC) AS rn FROM reco_t)
SELECT s.subject_id, s.day, s.score, b.id AS recommendation_id, b.recommendation, b.status,
       b.optimal_bedtime_start, b.optimal_bedtime_end
FROM sleep_t s LEFT JOIN best b ON b.subject_id = s.subject_id AND b.day = s.day AND b.rn = 1
"""

FEATURES_CTE = f"""
{MAIN_SLEEP_CTE}, {NAPS_CTE},
totals AS (
  SELECT subject_id, day, sum(deep_sleep_duration)::BIGINT AS deep_sleep_duration,
    sum(light_sleep_duration)::BIGINT AS light_sleep_duration,
    sum(rem_sleep_duration)::BIGINT AS rem_sleep_duration,
    sum(total_sleep_duration)::BIGINT AS total_sleep_duration,
    sum(awake_time)::BIGINT AS awake_time, sum(time_in_bed)::BIGINT AS time_in_bed
  FROM sessions GROUP BY subject_id, day
),
features AS (
  SELECT s.subject_id, s.day, s.score, t.deep_sleep_duration, t.light_sleep_duration,
    t.rem_sleep_duration, t.total_sleep_duration, t.awake_time, t.time_in_bed, v.average_breath,
    v.average_hrv, v.latency, v.bedtime_start_delta, n.had_nap, r.temperature_deviation,
    a.active_calories, a.low_activity_time, a.medium_activity_time, a.high_activity_time,
    a.sedentary_time, o.spo2_average
  FROM sleep_t s
  LEFT JOIN totals t ON t.subject_id = s.subject_id AND t.day = s.day
  LEFT JOIN vitals v ON v.subject_id = s.subject_id AND v.day = s.day
  LEFT JOIN naps n ON n.subject_id = s.subject_id AND n.day = s.day
  LEFT JOIN readiness_t r ON r.subject_id = s.subject_id AND r.day = s.day
  LEFT JOIN activity_t a ON a.subject_id = s.subject_id AND a.day = s.day - 1
  LEFT JOIN spo2_t o ON o.subject_id = s.subject_id AND o.day = s.day
)"""

DAILY_FEATURE_TABLE_SQL = f"""
WITH {LOADED_CTES}, {FEATURES_CTE}
SELECT * FROM features
"""

CURRENT_METRICS_SQL = f"""
WITH {LOADED_CTES},
allk AS (
  SELECT subject_id, 'sleep' AS kind, day, id, score, pending FROM sleep_t
  UNION ALL SELECT subject_id, 'readiness', day, id, score, pending FROM readiness_t
  UNION ALL SELECT subject_id, 'activity', day, id, score, pending FROM activity_t
),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id, kind ORDER BY day DESC) AS rn FROM allk)
SELECT subject_id, kind, day, id, score, pending FROM r WHERE rn = 1
"""

WORKOUT_DAY_FLAG_SQL = f"""
WITH {LOADED_CTES},
w AS (SELECT subject_id, day, count(*) AS n,
             sum(epoch(end_datetime) - epoch(start_datetime))::BIGINT AS secs
      FROM workout_t GROUP BY subject_id, day)
SELECT a.subject_id, a.day, a.id AS activity_id, coalesce(w.n, 0) > 0 AS had_workout,
       coalesce(w.n, 0) AS n_workouts, coalesce(w.secs, 0)::BIGINT AS workout_seconds
FROM activity_t a LEFT JOIN w ON w.subject_id = a.subject_id AND w.day = a.day
"""

SUBJECT_DAILY_OVERVIEW_SQL = f"""
WITH {LOADED_CTES},
keys AS (
  SELECT subject_id, day FROM sleep_t UNION SELECT subject_id, day FROM readiness_t
  UNION SELECT subject_id, day FROM activity_t UNION SELECT subject_id, day FROM spo2_t
  UNION SELECT subject_id, day FROM stress_t
)
SELECT k.subject_id, k.day, s.score AS sleep_score, r.score AS readiness_score,
  a.score AS activity_score, a.steps, o.spo2_average, t.day_summary,
  coalesce(s.pending, false) OR coalesce(r.pending, false) OR coalesce(a.pending, false)
    OR coalesce(o.pending, false) OR coalesce(t.pending, false) AS any_pending,
  CAST((s.id IS NOT NULL OR s.day IS NOT NULL)::INT + (r.day IS NOT NULL)::INT
       + (a.day IS NOT NULL)::INT + (o.day IS NOT NULL)::INT + (t.day IS NOT NULL)::INT AS INTEGER)
    AS n_sources
FROM keys k
LEFT JOIN sleep_t s ON s.subject_id = k.subject_id AND s.day = k.day
LEFT JOIN readiness_t r ON r.subject_id = k.subject_id AND r.day = k.day
LEFT JOIN activity_t a ON a.subject_id = k.subject_id AND a.day = k.day
LEFT JOIN spo2_t o ON o.subject_id = k.subject_id AND o.day = k.day
LEFT JOIN stress_t t ON t.subject_id = k.subject_id AND t.day = k.day
"""

LINKS_CTE = """
act_ids AS (SELECT subject_id, day, id AS daily_activity_id FROM activity_t),
iv AS (
  SELECT subject_id, 'sleep' AS kind, start_ts AS i_start, end_ts AS i_end, id AS i_id,
         daily_sleep_id AS i_parent
  FROM sessions WHERE type = 'long_sleep'
  UNION ALL
  SELECT w.subject_id, 'workout', w.start_datetime, w.end_datetime, w.id, a.daily_activity_id
  FROM workout_t w LEFT JOIN act_ids a ON a.subject_id = w.subject_id AND a.day = w.day
),
hits AS (
  SELECT s.subject_id, s.ts, s.source, iv.kind, iv.i_id, iv.i_parent,
         row_number() OVER (PARTITION BY s.subject_id, s.ts, s.source, iv.kind
                            ORDER BY iv.i_start DESC, iv.i_id DESC) AS rn,
         count(*) OVER (PARTITION BY s.subject_id, s.ts, s.source, iv.kind) AS cnt
  FROM samples s JOIN iv ON iv.subject_id = s.subject_id AND iv.i_start <= s.ts AND s.ts < iv.i_end
),
links AS (
  SELECT s.subject_id, s.ts, s.source, s.bpm, hs.i_id AS session_id, hs.i_parent AS daily_sleep_id,
         CAST(coalesce(hs.cnt, 0) AS INTEGER) AS n_sessions, hw.i_id AS workout_id,
         hw.i_parent AS daily_activity_id
  FROM samples s
  LEFT JOIN hits hs ON hs.subject_id = s.subject_id AND hs.ts = s.ts AND hs.source = s.source
                   AND hs.kind = 'sleep' AND hs.rn = 1
  LEFT JOIN hits hw ON hw.subject_id = s.subject_id AND hw.ts = s.ts AND hw.source = s.source
                   AND hw.kind = 'workout' AND hw.rn = 1
)"""

HEARTRATE_INTERVAL_JOIN_SQL = f"""
WITH {LOADED_CTES}, {LINKS_CTE}
SELECT * FROM links
"""

HEARTRATE_PARENT_JOIN_SQL = f"""
WITH {LOADED_CTES}, {LINKS_CTE},
pairs AS (
  SELECT subject_id, 'sleep' AS kind, daily_sleep_id AS parent_id, bpm FROM links WHERE daily_sleep_id IS NOT NULL
  UNION ALL
  SELECT subject_id, 'activity', daily_activity_id, bpm FROM links WHERE daily_activity_id IS NOT NULL
),
summary AS (
  SELECT subject_id, kind, parent_id, count(bpm) AS n_samples, min(bpm) AS min_bpm,
         max(bpm) AS max_bpm, avg(bpm) AS mean_bpm
  FROM pairs GROUP BY ALL
),
parents AS (
  SELECT subject_id, 'sleep' AS kind, id AS parent_id, day, score FROM sleep_t
  UNION ALL SELECT subject_id, 'activity', id, day, score FROM activity_t
)
SELECT s.subject_id, s.kind, s.parent_id, p.day, p.score, s.n_samples, s.min_bpm, s.max_bpm, s.mean_bpm
FROM summary s LEFT JOIN parents p USING (subject_id, kind, parent_id)
"""

REST_MODE_DAY_FLAGS_SQL = f"""
WITH {LOADED_CTES},
hits AS (
  SELECT s.subject_id, s.day, r.id,
         row_number() OVER (PARTITION BY s.subject_id, s.day ORDER BY r.start_day DESC, r.id DESC) AS rn
  FROM sleep_t s JOIN rest_t r ON r.subject_id = s.subject_id AND r.start_day <= s.day
                                AND (r.end_day IS NULL OR s.day <= r.end_day)
)
SELECT s.subject_id, s.day, s.score, h.id IS NOT NULL AS in_rest_mode, h.id AS period_id
FROM sleep_t s LEFT JOIN hits h ON h.subject_id = s.subject_id AND h.day = s.day AND h.rn = 1
"""

SCORE_ROLLING_TREND_SQL = f"""
WITH {LOADED_CTES},
s AS (
  SELECT subject_id, 'sleep' AS kind, day, score, pending FROM sleep_t
  UNION ALL SELECT subject_id, 'readiness', day, score, pending FROM readiness_t
  UNION ALL SELECT subject_id, 'activity', day, score, pending FROM activity_t
)
SELECT a.subject_id, a.kind, a.day, a.score, a.pending,
       count(b.score) FILTER (b.day > a.day - 7) AS n_scores,
       avg(b.score) FILTER (b.day > a.day - 7) AS mean_score,
       avg(b.score) FILTER (b.day > a.day - 7) - avg(b.score) FILTER (b.day <= a.day - 7) AS change
FROM s a JOIN s b ON b.subject_id = a.subject_id AND b.kind = a.kind AND b.day BETWEEN a.day - 13 AND a.day
GROUP BY ALL
"""

VITAL_DEVIATIONS_SQL = f"""
WITH {LOADED_CTES}, {MAIN_SLEEP_CTE},
m AS (
  SELECT subject_id, day, measure, value::DOUBLE AS value
  FROM (SELECT subject_id, day, average_breath::DOUBLE AS average_breath, average_heart_rate::DOUBLE AS average_heart_rate,
               average_hrv::DOUBLE AS average_hrv, latency::DOUBLE AS latency, lowest_heart_rate::DOUBLE AS lowest_heart_rate,
               bedtime_start_delta::DOUBLE AS bedtime_start_delta FROM vitals)
  UNPIVOT (value FOR measure IN (average_breath, average_heart_rate, average_hrv, latency, lowest_heart_rate, bedtime_start_delta))
)
SELECT a.subject_id, a.day, a.measure, a.value, count(b.value) AS n_baseline,
       CASE WHEN count(b.value) >= 14 THEN avg(b.value) END AS baseline_mean,
       CASE WHEN count(b.value) >= 14 AND min(b.value) < max(b.value)
            THEN (a.value - avg(b.value)) / stddev_samp(b.value) END AS deviation
FROM m a LEFT JOIN m b ON b.subject_id = a.subject_id AND b.measure = a.measure AND b.day < a.day
GROUP BY a.subject_id, a.day, a.measure, a.value
"""
