-- Newest and oldest change stamp of each raw table at 2026-02-01T00:00:00Z, 48 hours allowed.
SELECT 'raw_orders' AS table_name, count(*)::BIGINT AS rows, max(updated_at) AS newest, min(updated_at) AS oldest, count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2026-02-01 00:00:00+00')::BIGINT AS future_rows, (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max(updated_at))) / 3600000000.0 AS age_hours, (max(updated_at) IS NULL OR max(updated_at) < TIMESTAMPTZ '2026-01-30 00:00:00+00') AS stale FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, count(*)::BIGINT AS rows, max(updated_at) AS newest, min(updated_at) AS oldest, count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2026-02-01 00:00:00+00')::BIGINT AS future_rows, (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max(updated_at))) / 3600000000.0 AS age_hours, (max(updated_at) IS NULL OR max(updated_at) < TIMESTAMPTZ '2026-01-30 00:00:00+00') AS stale FROM raw_customers
UNION ALL
SELECT 'raw_sales' AS table_name, count(*)::BIGINT AS rows, max(updated_at) AS newest, min(updated_at) AS oldest, count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2026-02-01 00:00:00+00')::BIGINT AS future_rows, (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max(updated_at))) / 3600000000.0 AS age_hours, (max(updated_at) IS NULL OR max(updated_at) < TIMESTAMPTZ '2026-01-30 00:00:00+00') AS stale FROM raw_sales
UNION ALL
SELECT 'order_updates' AS table_name, count(*)::BIGINT AS rows, max(loaded_at) AS newest, min(loaded_at) AS oldest, count(*) FILTER (WHERE loaded_at > TIMESTAMPTZ '2026-02-01 00:00:00+00')::BIGINT AS future_rows, (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours, (max(loaded_at) IS NULL OR max(loaded_at) < TIMESTAMPTZ '2026-01-30 00:00:00+00') AS stale FROM order_updates
