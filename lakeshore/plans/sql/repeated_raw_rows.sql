-- Rows repeated identically in every column, per raw table.
SELECT 'raw_orders' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups, coalesce(max(n), 0)::BIGINT AS max_copies FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id, customer_id, order_date, status, amount, currency, updated_at)
UNION ALL SELECT 'raw_customers' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups, coalesce(max(n), 0)::BIGINT AS max_copies FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id, customer_name, email, region, created_at, updated_at)
UNION ALL SELECT 'raw_sales' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups, coalesce(max(n), 0)::BIGINT AS max_copies FROM (SELECT count(*) AS n FROM raw_sales GROUP BY sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region, updated_at)
UNION ALL SELECT 'order_updates' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups, coalesce(max(n), 0)::BIGINT AS max_copies FROM (SELECT count(*) AS n FROM order_updates GROUP BY batch_id, loaded_at, order_id, customer_id, order_date, status, amount, currency, updated_at)
