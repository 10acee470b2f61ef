-- Each order as it stood at 2025-07-01T00:00:00Z.
WITH h AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM raw_orders
  UNION ALL
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM order_updates)
SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC NULLS LAST, amount DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
  FROM h WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND updated_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
WHERE rn = 1
