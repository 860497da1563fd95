-- tokenize_remarks: DuckDB SQL stating the exact result; tables are views under their own names.
WITH t AS (
  SELECT job_ref, list_filter(regexp_split_to_array(lower(remarks), '\s+'), lambda x: x <> '') AS toks
  FROM job_records WHERE remarks IS NOT NULL
)
SELECT job_ref, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t
