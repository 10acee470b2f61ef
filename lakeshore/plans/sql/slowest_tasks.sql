-- The five longest-running measured tasks of each run.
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
t AS (SELECT * FROM f WHERE valid AND event = 'SparkListenerTaskEnd'),
m AS (SELECT *, sum(run_ms) OVER (PARTITION BY app_id) AS total,
             row_number() OVER (PARTITION BY app_id ORDER BY run_ms DESC NULLS LAST, task_id ASC NULLS LAST) AS rank
      FROM t WHERE has_metrics)
SELECT app_id, rank::INTEGER AS rank, task_id, stage_id, stage_attempt_id, run_ms, records_read,
       CASE WHEN total > 0 THEN run_ms / total END AS run_share
FROM m WHERE rank <= 5
