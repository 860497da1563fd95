-- linear_gd_job_model: DuckDB SQL stating the exact result; tables are views under their own names.
WITH RECURSIVE usable AS (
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
train AS (SELECT * FROM sided WHERE side = 'train'),
m AS (SELECT count(*)::DOUBLE AS n, sum(x1::DOUBLE * x1::DOUBLE) AS a11, sum(x1::DOUBLE * x2::DOUBLE) AS a12, sum(x1::DOUBLE * x3::DOUBLE) AS a13, sum(x1::DOUBLE * x4::DOUBLE) AS a14, sum(x1::DOUBLE * tool_days::DOUBLE) AS b1, sum(x2::DOUBLE * x1::DOUBLE) AS a21, sum(x2::DOUBLE * x2::DOUBLE) AS a22, sum(x2::DOUBLE * x3::DOUBLE) AS a23, sum(x2::DOUBLE * x4::DOUBLE) AS a24, sum(x2::DOUBLE * tool_days::DOUBLE) AS b2, sum(x3::DOUBLE * x1::DOUBLE) AS a31, sum(x3::DOUBLE * x2::DOUBLE) AS a32, sum(x3::DOUBLE * x3::DOUBLE) AS a33, sum(x3::DOUBLE * x4::DOUBLE) AS a34, sum(x3::DOUBLE * tool_days::DOUBLE) AS b3, sum(x4::DOUBLE * x1::DOUBLE) AS a41, sum(x4::DOUBLE * x2::DOUBLE) AS a42, sum(x4::DOUBLE * x3::DOUBLE) AS a43, sum(x4::DOUBLE * x4::DOUBLE) AS a44, sum(x4::DOUBLE * tool_days::DOUBLE) AS b4 FROM train),
gd(step, w1, w2, w3, w4, change, stop) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, false
  UNION ALL
  SELECT step, w1, w2, w3, w4, change,
         step >= 500 OR (step >= 2 AND change < 0.001 * greatest(sqrt(w1*w1 + w2*w2 + w3*w3 + w4*w4), 1.0))
  FROM (
    SELECT step, w1, w2, w3, w4,
           sqrt((w1 - o1)*(w1 - o1) + (w2 - o2)*(w2 - o2) + (w3 - o3)*(w3 - o3) + (w4 - o4)*(w4 - o4)) AS change
    FROM (
      SELECT g.step + 1 AS step, g.w1 AS o1, g.w2 AS o2, g.w3 AS o3, g.w4 AS o4,
             g.w1 - 0.00001 / sqrt(g.step + 1) * (m.a11*g.w1 + m.a12*g.w2 + m.a13*g.w3 + m.a14*g.w4 - m.b1) / m.n AS w1,
             g.w2 - 0.00001 / sqrt(g.step + 1) * (m.a21*g.w1 + m.a22*g.w2 + m.a23*g.w3 + m.a24*g.w4 - m.b2) / m.n AS w2,
             g.w3 - 0.00001 / sqrt(g.step + 1) * (m.a31*g.w1 + m.a32*g.w2 + m.a33*g.w3 + m.a34*g.w4 - m.b3) / m.n AS w3,
             g.w4 - 0.00001 / sqrt(g.step + 1) * (m.a41*g.w1 + m.a42*g.w2 + m.a43*g.w3 + m.a44*g.w4 - m.b4) / m.n AS w4
      FROM gd g, m WHERE NOT g.stop
    )
  )
),
last AS (SELECT * FROM gd WHERE step = (SELECT max(step) FROM gd))
SELECT term, weight, step::INTEGER AS steps
FROM (SELECT 'x1' AS term, w1 AS weight, step FROM last UNION ALL SELECT 'x2', w2, step FROM last
      UNION ALL SELECT 'x3', w3, step FROM last UNION ALL SELECT 'x4', w4, step FROM last)
