-- job_duration_cube: DuckDB SQL stating the exact result; tables are views under their own names.
WITH long AS (UNPIVOT (SELECT c1, c2, c3 FROM job_records) ON c1, c2, c3 INTO NAME c VALUE v),
counts AS (SELECT c, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
merged AS (SELECT c, v, first_value(v) OVER (PARTITION BY c, lower(trim(v)) ORDER BY n DESC, v) AS m FROM counts),
jobs AS (
  SELECT DISTINCT job_ref, tool_days, m1.m AS district, m2.m AS shift, m3.m AS job_type
  FROM job_records
  LEFT JOIN merged m1 ON m1.c = 'c1' AND m1.v = c1
  LEFT JOIN merged m2 ON m2.c = 'c2' AND m2.v = c2
  LEFT JOIN merged m3 ON m3.c = 'c3' AND m3.v = c3
)
SELECT district, shift, job_type, grouping(district) = 0 AS by_district, grouping(shift) = 0 AS by_shift,
       grouping(job_type) = 0 AS by_job_type, count(*) AS n_jobs, count(tool_days) AS n_done,
       sum(tool_days)::BIGINT AS total_days, avg(tool_days) AS mean_days
FROM jobs GROUP BY CUBE (district, shift, job_type)
