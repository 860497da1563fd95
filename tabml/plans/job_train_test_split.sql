-- job_train_test_split: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT job_ref,
       CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS side, u
FROM (SELECT job_ref, ('0x' || substr(md5('0:' || job_ref), 1, 8))::BIGINT / 4294967296.0 AS u FROM job_records)
