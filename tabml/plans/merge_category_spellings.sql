-- merge_category_spellings: DuckDB SQL stating the exact result; tables are views under their own names.
WITH long AS (
  UNPIVOT (SELECT c1, c2, c3, c4, c5 FROM job_records) ON c1, c2, c3, c4, c5 INTO NAME column_name VALUE value
),
counts AS (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n_rows,
       first_value(value) OVER (PARTITION BY column_name, lower(trim(value)) ORDER BY n_rows DESC, value) AS merged_value
FROM counts
