-- job_export_cardinality: DuckDB SQL stating the exact result; tables are views under their own names.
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
rows AS (SELECT * FROM parsed WHERE tool_days IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL)
SELECT 'c1' AS column_name, count(*)::BIGINT AS distinct_values, max(n)::BIGINT AS max_count FROM (SELECT c1, count(*) AS n FROM rows GROUP BY c1)
UNION ALL
SELECT 'c2' AS column_name, count(*)::BIGINT AS distinct_values, max(n)::BIGINT AS max_count FROM (SELECT c2, count(*) AS n FROM rows GROUP BY c2)
UNION ALL
SELECT 'c3' AS column_name, count(*)::BIGINT AS distinct_values, max(n)::BIGINT AS max_count FROM (SELECT c3, count(*) AS n FROM rows GROUP BY c3)
UNION ALL
SELECT 'c4' AS column_name, count(*)::BIGINT AS distinct_values, max(n)::BIGINT AS max_count FROM (SELECT c4, count(*) AS n FROM rows GROUP BY c4)
UNION ALL
SELECT 'c5' AS column_name, count(*)::BIGINT AS distinct_values, max(n)::BIGINT AS max_count FROM (SELECT c5, count(*) AS n FROM rows GROUP BY c5)
