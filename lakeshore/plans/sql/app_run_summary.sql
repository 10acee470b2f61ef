-- Per logged job run: name, lines, invalid lines, completeness, tasks, failures, run time, spill and stages.
WITH e AS (
  SELECT app_id, line_no, json_valid(line) AS valid,
         CASE WHEN json_valid(line) THEN line END AS j
  FROM event_log),
f AS (
  SELECT app_id, line_no, valid,
         j->>'$.Event' AS event,
         j->>'$."App Name"' AS app_name,
         (j->>'$."Stage ID"')::INTEGER AS stage_id,
         (j->>'$."Stage Attempt ID"')::INTEGER AS stage_attempt_id,
         (j->>'$."Task Info"."Task ID"')::BIGINT AS task_id,
         (j->>'$."Task Info".Failed')::BOOLEAN AS failed,
         j->>'$."Task End Reason".Reason' AS reason,
         coalesce(json_type(j, '$."Task Metrics"') NOT IN ('NULL'), false) AS has_metrics,
         (j->>'$."Task Metrics"."Executor Run Time"')::BIGINT AS run_ms,
         (j->>'$."Task Metrics"."Memory Bytes Spilled"')::BIGINT AS memory_spill,
         (j->>'$."Task Metrics"."Disk Bytes Spilled"')::BIGINT AS disk_spill,
         (j->>'$."Task Metrics"."Shuffle Read Metrics"."Total Records Read"')::BIGINT AS records_read
  FROM e),
t AS (SELECT * FROM f WHERE valid AND event = 'SparkListenerTaskEnd')
SELECT app_id,
       max(app_name) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_lines,
       coalesce(bool_or(event = 'SparkListenerApplicationEnd'), false) AS complete,
       count(*) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd')::BIGINT AS tasks,
       count(*) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd' AND failed)::BIGINT AS failed_tasks,
       coalesce(sum(run_ms) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd'), 0)::BIGINT AS total_run_ms,
       (coalesce(sum(memory_spill) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd'), 0)
        + coalesce(sum(disk_spill) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd'), 0))::BIGINT AS spill_bytes,
       count(DISTINCT stage_id) FILTER (WHERE valid AND event = 'SparkListenerTaskEnd')::BIGINT AS stages
FROM f GROUP BY app_id
