-- fill_reading_nulls: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT coalesce(record_id, 0) AS record_id, coalesce(failed, 0) AS failed, coalesce(acq_time, 0) AS acq_time,
       coalesce(event_type, 'empty') AS event_type, coalesce(channel, 'empty') AS channel,
       coalesce(component, 'empty') AS component, coalesce(fail_time, 0.0) AS fail_time,
       coalesce(reading, 0) AS reading, unit_id
FROM unit_readings
