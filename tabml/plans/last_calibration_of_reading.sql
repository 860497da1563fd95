-- last_calibration_of_reading: DuckDB SQL stating the exact result; tables are views under their own names.
WITH once AS (SELECT DISTINCT record_id, unit_id, acq_time, event_type FROM unit_readings),
latest AS (
  SELECT r.record_id, max({'t': c.acq_time, 'id': c.record_id}) AS c
  FROM once r JOIN once c ON c.unit_id = r.unit_id AND c.acq_time < r.acq_time
  WHERE c.event_type = 'calibration'
  GROUP BY r.record_id
)
SELECT record_id, unit_id, c.id AS calibration_id, acq_time - c.t AS seconds_since
FROM once LEFT JOIN latest USING (record_id)
