-- category_cardinality: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT 'c1' AS column_name, (count(DISTINCT c1) + max(CASE WHEN c1 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, bool_or(c1 IS NULL) AS has_null FROM job_records
UNION ALL
SELECT 'c2' AS column_name, (count(DISTINCT c2) + max(CASE WHEN c2 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, bool_or(c2 IS NULL) AS has_null FROM job_records
UNION ALL
SELECT 'c3' AS column_name, (count(DISTINCT c3) + max(CASE WHEN c3 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, bool_or(c3 IS NULL) AS has_null FROM job_records
UNION ALL
SELECT 'c4' AS column_name, (count(DISTINCT c4) + max(CASE WHEN c4 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, bool_or(c4 IS NULL) AS has_null FROM job_records
UNION ALL
SELECT 'c5' AS column_name, (count(DISTINCT c5) + max(CASE WHEN c5 IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, bool_or(c5 IS NULL) AS has_null FROM job_records
