-- failure_class_counts: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT failure_class, count(*)::BIGINT AS n_rows, count(DISTINCT unit_id)::BIGINT AS n_units
FROM (SELECT unit_id, CASE WHEN trunc(fail_time)::BIGINT <= acq_time + 86400 THEN component ELSE 'all_good' END AS failure_class
      FROM unit_readings
      WHERE component IN ('label1', 'label3', 'label6') AND failed = 1 AND trunc(fail_time)::BIGINT >= acq_time)
GROUP BY failure_class
