-- Update rows older than the order's newest raw version.
WITH cur AS (SELECT order_id, max(updated_at) AS current_updated_at FROM raw_orders
             WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY order_id)
SELECT u.batch_id, u.loaded_at, u.order_id, u.updated_at, c.current_updated_at,
       ((epoch_us(c.current_updated_at) - epoch_us(u.updated_at)) // 1000000)::BIGINT AS lag_seconds
FROM order_updates u JOIN cur c ON u.order_id = c.order_id
WHERE u.updated_at < c.current_updated_at
