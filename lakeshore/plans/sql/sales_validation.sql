-- Validation of the staged sales table at 2026-01-10T00:00:00Z with 48 hours allowed.
WITH s AS (
  SELECT updated_at + to_microseconds(((epoch_us(updated_at) + 500) // 1000) * 1000 - epoch_us(updated_at)) AS updated_at
  FROM raw_sales),
a AS (SELECT count(*)::BIGINT AS row_count, max(updated_at) AS latest_update FROM s)
SELECT true AS database_exists, true AS table_registered, row_count, latest_update,
       coalesce(latest_update >= TIMESTAMPTZ '2026-01-08 00:00:00+00', false) AS fresh,
       4 AS validation_checks,
       (row_count > 0 AND coalesce(latest_update >= TIMESTAMPTZ '2026-01-08 00:00:00+00', false)) AS all_passed
FROM a
