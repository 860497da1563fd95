-- tool_days_linear_job: DuckDB SQL stating the exact result; tables are views under their own names.
WITH RECURSIVE header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1),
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
rows AS (
  SELECT *, ('0x' || substr(md5('0:' || job_ref), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS is_train
  FROM parsed WHERE tool_days IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
),
train AS (SELECT * FROM rows WHERE is_train),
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
last AS (SELECT * FROM gd WHERE step = (SELECT max(step) FROM gd)),
scored AS (
  SELECT r.tool_days::DOUBLE AS y,
         l.w1 * r.x1::DOUBLE + l.w2 * r.x2::DOUBLE + l.w3 * r.x3::DOUBLE + l.w4 * r.x4::DOUBLE AS p
  FROM rows r, last l WHERE NOT r.is_train
)
SELECT (SELECT count(*) FROM train)::BIGINT AS n_train,
       count(*)::BIGINT AS n_test,
       (SELECT step FROM last)::INTEGER AS steps,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN y <> 0 THEN abs(p - y) / y END), 0) / count(*) END AS relative_error
FROM scored
