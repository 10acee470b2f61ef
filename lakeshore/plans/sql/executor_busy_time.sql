-- Per logged run and executor: ended tasks, busy milliseconds and the share of the run's task span.
WITH t AS (
  SELECT app_id, line->>'$."Task Info"."Executor ID"' AS executor_id,
         (line->>'$."Task Info"."Launch Time"')::BIGINT AS launch_ms,
         (line->>'$."Task Info"."Finish Time"')::BIGINT AS finish_ms
  FROM event_log
  WHERE json_valid(line) AND line->>'$.Event' = 'SparkListenerTaskEnd'),
k AS (SELECT * FROM t WHERE launch_ms IS NOT NULL AND finish_ms IS NOT NULL),
span AS (SELECT app_id, max(finish_ms) - min(launch_ms) AS span_ms FROM k GROUP BY app_id)
SELECT k.app_id, k.executor_id, count(*)::BIGINT AS tasks, sum(finish_ms - launch_ms)::BIGINT AS busy_ms, s.span_ms,
       CASE WHEN s.span_ms > 0 THEN sum(finish_ms - launch_ms) / s.span_ms END AS busy_share
FROM k JOIN span s ON k.app_id = s.app_id
GROUP BY k.app_id, k.executor_id, s.span_ms
