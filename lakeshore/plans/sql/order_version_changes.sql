-- Orders with two or more versions in the history: first and last status and amount.
WITH h AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM raw_orders
  UNION ALL
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM order_updates),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY status DESC NULLS LAST, amount DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM h WHERE order_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)
SELECT order_id, count(*)::BIGINT AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       arg_min_null(status, updated_at) AS first_status, arg_max_null(status, updated_at) AS last_status,
       arg_min_null(amount, updated_at) AS first_amount, arg_max_null(amount, updated_at) AS last_amount
FROM v GROUP BY order_id HAVING count(*) >= 2
