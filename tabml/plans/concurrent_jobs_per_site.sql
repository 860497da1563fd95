-- concurrent_jobs_per_site: DuckDB SQL stating the exact result; tables are views under their own names.
WITH dated AS (
  SELECT job_ref, site_code,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(start_date AS DATE) END AS first_day,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(end_date AS DATE) END AS last_day
  FROM job_records
),
jobs AS (
  SELECT DISTINCT job_ref, site_code, first_day,
         coalesce(last_day, (SELECT greatest(max(first_day), max(last_day)) FROM dated)) AS last_day
  FROM dated
),
days AS (
  SELECT site_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
  FROM jobs WHERE site_code IS NOT NULL AND first_day <= last_day
)
SELECT site_code, day, count(*) AS n_jobs FROM days GROUP BY site_code, day
