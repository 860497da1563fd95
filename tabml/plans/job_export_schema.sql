-- job_export_schema: DuckDB SQL stating the exact result; tables are views under their own names.
WITH header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1),
fields AS (SELECT unnest(string_split(h, ',')) AS name, generate_subscripts(string_split(h, ','), 1) - 1 AS position FROM header)
SELECT position::INTEGER AS position, name,
       CASE WHEN position IN (7, 8) THEN 'int' WHEN position BETWEEN 9 AND 12 THEN 'float' ELSE 'string' END AS data_type,
       true AS nullable
FROM fields
