SELECT batch_id, loaded_at, order_id, customer_id, order_date, status, amount, currency, updated_at
FROM order_updates
WHERE order_id IS NULL
