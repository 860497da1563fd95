-- encode_failure_features: DuckDB SQL stating the exact result; tables are views under their own names.
WITH training AS (
  SELECT record_id, failed, acq_time, coalesce(event_type, 'empty') AS event_type,
         coalesce(channel, 'empty') AS channel, component, fail_time, coalesce(reading, 0) AS reading, unit_id,
         CASE WHEN trunc(fail_time)::BIGINT <= acq_time + 86400 THEN component ELSE 'all_good' END AS failure_class
  FROM unit_readings
  WHERE component IN ('label1', 'label3', 'label6') AND failed = 1 AND trunc(fail_time)::BIGINT >= acq_time
),
flong AS (
  UNPIVOT (SELECT failure_class, event_type, channel, component FROM training)
  ON failure_class, event_type, channel, component INTO NAME column_name VALUE value
),
fvocab AS (
  SELECT column_name, value,
         (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INTEGER AS idx
  FROM (SELECT column_name, value, count(*) AS n FROM flong GROUP BY ALL)
),
fsizes AS (SELECT column_name, count(*) AS k FROM fvocab GROUP BY column_name)
SELECT t.record_id, vl.idx AS label_index,
       list_concat(
         [t.record_id::DOUBLE, t.failed::DOUBLE, t.acq_time::DOUBLE, t.fail_time::DOUBLE, t.reading::DOUBLE],
         list_transform(range((SELECT k FROM fsizes WHERE column_name = 'event_type') - 1), lambda j: CASE WHEN j = ve.idx THEN 1.0 ELSE 0.0 END::DOUBLE),
         list_transform(range((SELECT k FROM fsizes WHERE column_name = 'channel') - 1), lambda j: CASE WHEN j = vc.idx THEN 1.0 ELSE 0.0 END::DOUBLE),
         list_transform(range((SELECT k FROM fsizes WHERE column_name = 'component') - 1), lambda j: CASE WHEN j = vm.idx THEN 1.0 ELSE 0.0 END::DOUBLE)) AS features
FROM training t
JOIN fvocab vl ON vl.column_name = 'failure_class' AND vl.value = t.failure_class
JOIN fvocab ve ON ve.column_name = 'event_type' AND ve.value = t.event_type
JOIN fvocab vc ON vc.column_name = 'channel' AND vc.value = t.channel
JOIN fvocab vm ON vm.column_name = 'component' AND vm.value = t.component
