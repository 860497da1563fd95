-- baseline_error_by_label: DuckDB SQL stating the exact result; tables are views under their own names.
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
means AS (SELECT c3, avg(tool_days) AS m FROM sided WHERE side = 'train' GROUP BY c3),
scored AS (SELECT t.tool_days::DOUBLE AS y, m.m AS p FROM sided t JOIN means m ON t.c3 = m.c3 WHERE t.side = 'test')
SELECT count(*)::BIGINT AS n_test,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN y <> 0 THEN abs(p - y) / y END), 0) / count(*) END AS relative_error
FROM scored
