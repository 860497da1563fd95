-- unit_report_sessions: DuckDB SQL stating the exact result; tables are views under their own names.
WITH once AS (SELECT DISTINCT record_id, unit_id, acq_time, event_type FROM unit_readings WHERE acq_time IS NOT NULL),
gaps AS (
  SELECT *, acq_time - lag(acq_time) OVER (PARTITION BY unit_id ORDER BY acq_time, record_id) AS gap FROM once
),
numbered AS (
  SELECT *, count(*) FILTER (gap >= 3600) OVER (PARTITION BY unit_id ORDER BY acq_time, record_id) AS session FROM gaps
)
SELECT unit_id, min(acq_time) AS started_at, max(acq_time) AS ended_at, count(*) AS n_readings,
       count(*) FILTER (event_type IN ('warning', 'error')) AS n_alerts
FROM numbered GROUP BY unit_id, session
