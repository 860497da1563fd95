-- encode_jobs_indexed: DuckDB SQL stating the exact result; tables are views under their own names.
WITH usable AS (
  SELECT * FROM job_records
  WHERE tool_days IS NOT NULL
    AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL
    AND x1 IS NOT NULL AND NOT isnan(x1) AND x2 IS NOT NULL AND NOT isnan(x2)
    AND x3 IS NOT NULL AND NOT isnan(x3) AND x4 IS NOT NULL AND NOT isnan(x4)
),
long AS (
  UNPIVOT (SELECT c1, c2, c3, c4, c5 FROM usable) ON c1, c2, c3, c4, c5 INTO NAME column_name VALUE value
),
vocab AS (
  SELECT column_name, value, n_rows,
         (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1)::INTEGER AS idx
  FROM (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
)
SELECT u.job_ref, u.tool_days,
       [v1.idx::DOUBLE, v2.idx::DOUBLE, v3.idx::DOUBLE, v4.idx::DOUBLE, v5.idx::DOUBLE,
        u.x1::DOUBLE, u.x2::DOUBLE, u.x3::DOUBLE, u.x4::DOUBLE] AS features
FROM usable u
JOIN vocab v1 ON v1.column_name = 'c1' AND v1.value = u.c1
JOIN vocab v2 ON v2.column_name = 'c2' AND v2.value = u.c2
JOIN vocab v3 ON v3.column_name = 'c3' AND v3.value = u.c3
JOIN vocab v4 ON v4.column_name = 'c4' AND v4.value = u.c4
JOIN vocab v5 ON v5.column_name = 'c5' AND v5.value = u.c5
