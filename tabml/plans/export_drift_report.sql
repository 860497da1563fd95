-- export_drift_report: DuckDB SQL stating the exact result; tables are views under their own names.
WITH header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1),
body AS (SELECT file_name, line_no, string_split(value, ',') AS f FROM job_lines, header WHERE value <> h),
parsed AS (
  SELECT file_name, line_no,
         f[1] AS job_ref,
         f[2] AS c1,
         f[3] AS c2,
         f[4] AS c3,
         f[5] AS c4,
         f[6] AS c5,
         f[7] AS site_code,
         CASE WHEN regexp_full_match(f[8], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[8]) AS INTEGER) END AS tool_days,
         CASE WHEN regexp_full_match(f[9], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[9]) AS INTEGER) END AS crew_size,
         CASE WHEN regexp_full_match(f[10], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[10]) AS FLOAT) END AS x1,
         CASE WHEN regexp_full_match(f[11], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[11]) AS FLOAT) END AS x2,
         CASE WHEN regexp_full_match(f[12], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[12]) AS FLOAT) END AS x3,
         CASE WHEN regexp_full_match(f[13], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[13]) AS FLOAT) END AS x4,
         f[14] AS start_date,
         f[15] AS end_date,
         f[16] AS supervisor,
         f[17] AS status,
         f[18] AS remarks
  FROM body WHERE len(f) = 18
),
jobs AS (
  SELECT true AS old, c1, c2, c3, c4, c5, x1, x2, x3, x4, tool_days FROM job_records
  UNION ALL
  SELECT false AS old, c1, c2, c3, c4, c5, x1, x2, x3, x4, tool_days FROM parsed
),
texts AS (
  SELECT column_name, value, count(*) FILTER (old) AS r, count(*) FILTER (NOT old) AS e
  FROM (UNPIVOT (SELECT old, c1, c2, c3, c4, c5 FROM jobs) ON c1, c2, c3, c4, c5 INTO NAME column_name VALUE value)
  WHERE value <> '' GROUP BY ALL
),
numbers AS (
  SELECT column_name, value, count(*) FILTER (old) AS r, count(*) FILTER (NOT old) AS e
  FROM (UNPIVOT (SELECT old, x1::DOUBLE AS x1, x2::DOUBLE AS x2, x3::DOUBLE AS x3, x4::DOUBLE AS x4, tool_days::DOUBLE AS tool_days FROM jobs)
        ON x1, x2, x3, x4, tool_days INTO NAME column_name VALUE value)
  WHERE NOT isnan(value) GROUP BY ALL
),
running AS (
  SELECT column_name, sum(r) OVER up_to AS r, sum(e) OVER up_to AS e,
         sum(r) OVER (PARTITION BY column_name) AS n, sum(e) OVER (PARTITION BY column_name) AS m
  FROM numbers WINDOW up_to AS (PARTITION BY column_name ORDER BY value)
),
totals AS (SELECT column_name, sum(r) AS n, sum(e) AS m FROM texts GROUP BY column_name)
SELECT column_name, n::BIGINT AS n_records, m::BIGINT AS n_export,
       CASE WHEN n > 0 AND m > 0 THEN sum(abs(r / n - e / m)) / 2 END AS distance
FROM texts JOIN totals USING (column_name) GROUP BY column_name, n, m
UNION ALL
SELECT column_name, n::BIGINT, m::BIGINT, CASE WHEN n > 0 AND m > 0 THEN max(abs(r / n - e / m)) END FROM running GROUP BY column_name, n, m
