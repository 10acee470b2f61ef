-- Finished job runs beside the medians of the runs of their model that started strictly earlier.
WITH lines AS (SELECT app_id, line_no, line::JSON AS e FROM event_log WHERE json_valid(line)),
starts AS (
  SELECT app_id, e->>'App Name' AS app_name, (e->>'Timestamp')::BIGINT AS ms FROM lines
  WHERE e->>'Event' = 'SparkListenerApplicationStart' AND e->>'App Name' IS NOT NULL AND e->>'Timestamp' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1),
ends AS (
  SELECT app_id, (e->>'Timestamp')::BIGINT AS ms FROM lines WHERE e->>'Event' = 'SparkListenerApplicationEnd' AND e->>'Timestamp' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1),
reads AS (
  SELECT app_id, sum((e->'Task Metrics'->'Shuffle Read Metrics'->>'Total Records Read')::BIGINT)::BIGINT AS records FROM lines
  WHERE e->>'Event' = 'SparkListenerTaskEnd' GROUP BY app_id),
runs AS (
  SELECT s.app_id, s.app_name, s.ms, n.ms - s.ms AS duration_ms, coalesce(r.records, 0) AS records
  FROM starts s JOIN ends n USING (app_id) LEFT JOIN reads r USING (app_id))
SELECT a.app_id, a.app_name, make_timestamptz(a.ms * 1000) AS started_at, a.duration_ms, a.records, count(b.app_id) AS earlier_runs,
  median(b.duration_ms)::DOUBLE AS usual_ms, median(b.records)::DOUBLE AS usual_records, a.duration_ms >= 1.5 * median(b.duration_ms) AS slower
FROM runs a LEFT JOIN runs b ON a.app_name = b.app_name AND b.ms < a.ms GROUP BY a.app_id, a.app_name, a.ms, a.duration_ms, a.records
