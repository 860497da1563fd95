-- pre_failure_readings: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT record_id, failed, acq_time, event_type, channel, component, fail_time, reading, unit_id
FROM unit_readings
WHERE component IN ('label1', 'label3', 'label6') AND failed = 1 AND trunc(fail_time)::BIGINT >= acq_time
