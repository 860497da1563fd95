-- reading_history_features: DuckDB SQL stating the exact result; tables are views under their own names.
WITH once AS (SELECT DISTINCT * FROM unit_readings WHERE acq_time IS NOT NULL),
labelled AS (
  SELECT record_id, unit_id, acq_time,
         CASE WHEN trunc(fail_time)::BIGINT <= acq_time + 86400 THEN component ELSE 'all_good' END AS failure_class
  FROM once
  WHERE component IN ('label1', 'label3', 'label6') AND failed = 1 AND trunc(fail_time)::BIGINT >= acq_time
)
SELECT l.record_id, l.unit_id, l.failure_class, count(*) AS n_readings,
       count(*) FILTER (h.event_type IN ('warning', 'error')) AS n_alerts,
       avg(h.reading) FILTER (h.reading <> -1) AS mean_reading
FROM labelled l JOIN once h ON h.unit_id = l.unit_id AND h.acq_time BETWEEN l.acq_time - 86400 AND l.acq_time
GROUP BY ALL
