-- Raw orders and update rows together, the update rows keeping batch_id and loaded_at.
SELECT order_id, customer_id, order_date, status, amount, currency, updated_at, NULL::BIGINT AS batch_id, NULL::TIMESTAMPTZ AS loaded_at
FROM raw_orders
UNION ALL
SELECT order_id, customer_id, order_date, status, amount, currency, updated_at, batch_id, loaded_at FROM order_updates
