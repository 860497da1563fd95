-- unit_survival_curve: DuckDB SQL stating the exact result; tables are views under their own names.
WITH units AS (
  SELECT unit_id, min(acq_time) AS start, max(acq_time) AS last,
         min(fail_time) FILTER (failed = 1 AND NOT isnan(fail_time)) AS failure
  FROM unit_readings GROUP BY unit_id HAVING min(acq_time) IS NOT NULL
),
lives AS (
  SELECT floor((coalesce(failure, last) - start) / 86400)::INT AS age, failure IS NOT NULL AS failed
  FROM units WHERE failure IS NULL OR failure >= start
),
ages AS (
  SELECT f.age AS age_days, (SELECT count(*) FROM lives l WHERE l.age >= f.age) AS n_at_risk, count(*) AS n_failed
  FROM lives f WHERE f.failed GROUP BY f.age
)
SELECT a.age_days, a.n_at_risk, a.n_failed,
       (SELECT product(1 - b.n_failed / b.n_at_risk) FROM ages b WHERE b.age_days <= a.age_days) AS survival
FROM ages a
