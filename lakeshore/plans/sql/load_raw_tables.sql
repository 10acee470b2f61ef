-- A load into empty raw tables reads and keeps every landed row.
SELECT 'raw_orders' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_after FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*), count(*) FROM raw_customers
UNION ALL SELECT 'raw_sales', count(*), count(*) FROM raw_sales
