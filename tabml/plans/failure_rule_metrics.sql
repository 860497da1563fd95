-- failure_rule_metrics: DuckDB SQL stating the exact result; tables are views under their own names.
WITH training AS (
  SELECT record_id, failed, acq_time, coalesce(event_type, 'empty') AS event_type,
         coalesce(channel, 'empty') AS channel, component, fail_time, coalesce(reading, 0) AS reading, unit_id,
         CASE WHEN trunc(fail_time)::BIGINT <= acq_time + 86400 THEN component ELSE 'all_good' END AS failure_class
  FROM unit_readings
  WHERE component IN ('label1', 'label3', 'label6') AND failed = 1 AND trunc(fail_time)::BIGINT >= acq_time
),
rsided AS (
  SELECT *, ('0x' || substr(md5('0:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM training
),
rule AS (
  SELECT failure_class,
         CASE WHEN event_type IN ('warning', 'error') THEN component ELSE 'all_good' END AS predicted
  FROM rsided WHERE u >= 0.9
),
n AS (SELECT count(*) AS n FROM rule),
per_class AS (
  SELECT c.failure_class AS c,
         count(*) AS n_c,
         count(*) FILTER (WHERE predicted = failure_class) AS tp,
         (SELECT count(*) FROM rule r2 WHERE r2.predicted = c.failure_class) AS n_pred
  FROM rule c GROUP BY c.failure_class
),
scores AS (
  SELECT n_c,
         CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS pr,
         tp / n_c AS rc
  FROM per_class
)
SELECT (SELECT n FROM n)::BIGINT AS n,
       CASE WHEN (SELECT n FROM n) = 0 THEN NULL ELSE (SELECT count(*) FILTER (WHERE predicted = failure_class) FROM rule) / (SELECT n FROM n) END AS accuracy,
       CASE WHEN (SELECT n FROM n) = 0 THEN NULL ELSE sum(n_c * pr) / (SELECT n FROM n) END AS weighted_precision,
       CASE WHEN (SELECT n FROM n) = 0 THEN NULL ELSE sum(n_c * rc) / (SELECT n FROM n) END AS weighted_recall,
       CASE WHEN (SELECT n FROM n) = 0 THEN NULL
            ELSE sum(n_c * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END) / (SELECT n FROM n) END AS weighted_f1
FROM scores
