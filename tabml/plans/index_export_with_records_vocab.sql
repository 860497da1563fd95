-- index_export_with_records_vocab: DuckDB SQL stating the exact result; tables are views under their own names.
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
),
header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1),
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
)
SELECT file_name, line_no,
       coalesce((SELECT idx FROM vocab v WHERE v.column_name = 'c1' AND v.value = p.c1), (SELECT count(*) FROM vocab v WHERE v.column_name = 'c1'))::INTEGER AS idx_c1,
       coalesce((SELECT idx FROM vocab v WHERE v.column_name = 'c2' AND v.value = p.c2), (SELECT count(*) FROM vocab v WHERE v.column_name = 'c2'))::INTEGER AS idx_c2,
       coalesce((SELECT idx FROM vocab v WHERE v.column_name = 'c3' AND v.value = p.c3), (SELECT count(*) FROM vocab v WHERE v.column_name = 'c3'))::INTEGER AS idx_c3,
       coalesce((SELECT idx FROM vocab v WHERE v.column_name = 'c4' AND v.value = p.c4), (SELECT count(*) FROM vocab v WHERE v.column_name = 'c4'))::INTEGER AS idx_c4,
       coalesce((SELECT idx FROM vocab v WHERE v.column_name = 'c5' AND v.value = p.c5), (SELECT count(*) FROM vocab v WHERE v.column_name = 'c5'))::INTEGER AS idx_c5
FROM parsed p
