"""DuckDB formulations of the landing rules, used by the tests as independent checks.

They state the same rules as the Spark jobs with window functions and
``EXISTS`` range tests instead of ordered-struct aggregation and day
expansion, over views named after the landed tables.
"""

# Requests with their parsed range and success flag.
REQUESTS_CTE = r"""
req AS (
  SELECT request_id, subject_id, collection, file_name, pulled_at, http_status,
         CASE WHEN regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}_to_\d{4}-\d{2}-\d{2}\.json')
              THEN try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE END AS s0,
         CASE WHEN regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}_to_\d{4}-\d{2}-\d{2}\.json')
              THEN try_strptime(substr(file_name, 15, 10), '%Y-%m-%d')::DATE END AS e0,
         coalesce(http_status = 200, false) AS ok
  FROM pulls
),
reqs AS (
  SELECT *, CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN s0 END AS pull_start,
            CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN e0 END AS pull_end,
            s0 IS NOT NULL AND e0 IS NOT NULL AS name_ok
  FROM req
)"""

# Distinct packets, parsed: keys, raw texts, day, pending and reason.
SCAN_CTE = r"""
pk AS (
  SELECT DISTINCT request_id, pos, subject_id, collection, payload FROM packets
),
pj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN json_keys(payload) END AS keys
  FROM pk
),
pt AS (
  SELECT *, keys IS NOT NULL AS parsed,
         coalesce(list_contains(keys, 'day'), false) AS has_day_key,
         CASE WHEN keys IS NOT NULL THEN payload->>'day' END AS day_text,
         CASE WHEN keys IS NOT NULL THEN payload->>'timestamp' END AS ts_text,
         CASE WHEN keys IS NOT NULL THEN payload->>'start_day' END AS start_text,
         CASE WHEN keys IS NOT NULL THEN lower(payload->>'id') END AS record_id,
         CASE WHEN keys IS NOT NULL THEN coalesce(payload->>'pending' = 'true', false) END AS pending
  FROM pj
),
ps AS (
  SELECT *,
    CASE WHEN NOT parsed THEN NULL
         WHEN collection = 'rest_mode_period' THEN
              CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(start_text, '%Y-%m-%d')::DATE END
         WHEN has_day_key THEN
              CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(day_text, '%Y-%m-%d')::DATE END
         ELSE CASE WHEN regexp_full_match(substr(ts_text, 1, 10), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(substr(ts_text, 1, 10), '%Y-%m-%d')::DATE END
    END AS day
  FROM pt
),
scan AS (
  SELECT *, CASE WHEN NOT parsed THEN 'bad_json' WHEN day IS NULL THEN 'no_day' END AS reason
  FROM ps
)"""

# Usable packets of successful requests, with the request's pulled_at.
CANDIDATES_CTE = r"""
cand AS (
  SELECT s.*, r.pulled_at FROM scan s JOIN reqs r USING (request_id)
  WHERE r.ok AND s.reason IS NULL
)"""


def reconcile_cte(name: str, source: str, key: str, order: str = "pulled_at, request_id, pos",
                  order_desc: str = "pulled_at DESC, request_id DESC, pos DESC",
                  cover_collection: str = "k.collection", cover: bool = True) -> str:
    """CTE ``name``: the kept candidate per ``key`` of ``source`` under the overlap rule."""
    covered = f"""
      AND NOT (NOT has_final AND EXISTS (
        SELECT 1 FROM reqs r WHERE r.ok AND r.name_ok AND r.subject_id = k.subject_id
          AND r.collection = {cover_collection} AND k.day BETWEEN r.pull_start AND r.pull_end
          AND (r.pulled_at > k.pulled_at OR (r.pulled_at = k.pulled_at AND r.request_id > k.request_id))))
    """ if cover else ""
    return f"""
{name}_ranked AS (
  SELECT *, bool_or(NOT pending) OVER (PARTITION BY {key}) AS has_final,
         row_number() OVER (PARTITION BY {key}, pending ORDER BY {order}) AS rn_asc,
         row_number() OVER (PARTITION BY {key}, pending ORDER BY {order_desc}) AS rn_desc
  FROM {source}
),
{name} AS (
  SELECT * FROM {name}_ranked k
  WHERE ((has_final AND NOT pending AND rn_asc = 1) OR (NOT has_final AND pending AND rn_desc = 1))
  {covered}
)"""


OVERLAP_DEDUP_SQL = f"""
WITH {REQUESTS_CTE}, {SCAN_CTE}, {CANDIDATES_CTE},
{reconcile_cte("daily", "(SELECT * FROM cand WHERE collection IN ('daily_sleep','daily_activity','daily_readiness','daily_resilience','daily_stress','daily_spo2','sleep_time'))", "subject_id, collection, day")},
{reconcile_cte("byid", "(SELECT * FROM cand WHERE collection IN ('workout','vO2_max','rest_mode_period'))", "subject_id, collection, record_id")}
SELECT subject_id, collection, day, record_id, request_id, pos, pending, payload FROM daily
UNION ALL
SELECT subject_id, collection, day, record_id, request_id, pos, pending, payload FROM byid
"""

# Day by day: every lost day, then the runs of consecutive ones.
REFETCH_PLAN_SQL = f"""
WITH {REQUESTS_CTE},
r AS (SELECT * FROM reqs WHERE name_ok),
wanted AS (
  SELECT DISTINCT subject_id, collection, unnest(generate_series(pull_start, pull_end, INTERVAL 1 DAY))::DATE AS day
  FROM r WHERE NOT ok
),
lost AS (
  SELECT subject_id, collection, day,
         day - row_number() OVER (PARTITION BY subject_id, collection ORDER BY day)::INT AS run
  FROM wanted w
  WHERE day < (SELECT max(pull_end) FROM r WHERE ok AND r.subject_id = w.subject_id AND r.collection = w.collection)
    AND NOT EXISTS (SELECT 1 FROM r WHERE ok AND r.subject_id = w.subject_id AND r.collection = w.collection
                    AND pull_start <= day AND day < pull_end)
),
runs AS (
  SELECT subject_id, collection, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS n_days
  FROM lost GROUP BY subject_id, collection, run
)
SELECT *, (SELECT count(*) FROM r WHERE NOT ok AND r.subject_id = runs.subject_id AND r.collection = runs.collection
           AND pull_start <= end_date AND pull_end >= start_date AND pull_start <= pull_end) AS n_failed
FROM runs
"""
