-- validate_job_lines: DuckDB SQL stating the exact result; tables are views under their own names.
WITH header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1),
l AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM job_lines),
r AS (
  SELECT file_name, line_no, len(f)::INTEGER AS n_fields,
         CASE WHEN value = h THEN 'header'
              WHEN len(f) <> 18 THEN 'field_count'
              WHEN (CASE WHEN regexp_full_match(f[8], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[8]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[9], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[9]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[10], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[10]) AS FLOAT) END) IS NULL OR (CASE WHEN regexp_full_match(f[11], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[11]) AS FLOAT) END) IS NULL OR (CASE WHEN regexp_full_match(f[12], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[12]) AS FLOAT) END) IS NULL OR (CASE WHEN regexp_full_match(f[13], '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(f[13]) AS FLOAT) END) IS NULL THEN 'bad_number' END AS reason
  FROM l, header
)
SELECT file_name, line_no, reason, n_fields FROM r WHERE reason IS NOT NULL
