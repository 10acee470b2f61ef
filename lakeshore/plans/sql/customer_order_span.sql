-- Per customer: current orders and first/last order date.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, count(*)::BIGINT AS order_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, (max(order_date) - min(order_date))::INTEGER AS active_days
FROM lo WHERE customer_id IS NOT NULL GROUP BY customer_id
