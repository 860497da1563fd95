-- job_split_counts: DuckDB SQL stating the exact result; tables are views under their own names.
WITH usable AS (
  SELECT * FROM job_records
  WHERE tool_days IS NOT NULL
    AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL
    AND x1 IS NOT NULL AND NOT isnan(x1) AND x2 IS NOT NULL AND NOT isnan(x2)
    AND x3 IS NOT NULL AND NOT isnan(x3) AND x4 IS NOT NULL AND NOT isnan(x4)
),
sided AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('0:' || job_ref), 1, 8))::BIGINT / 4294967296.0 < 0.8
                 THEN 'train' ELSE 'test' END AS side
  FROM usable
),
sides(side) AS (VALUES ('train'), ('test'))
SELECT s.side,
       count(u.job_ref)::BIGINT AS n_rows,
       count(DISTINCT u.job_ref)::BIGINT AS n_jobs,
       (count(u.job_ref) FILTER (WHERE u.tool_days = 0))::BIGINT AS n_zero_label
FROM sides s LEFT JOIN sided u ON s.side = u.side
GROUP BY s.side
