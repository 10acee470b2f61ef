-- Ten customers with the greatest amount of current, not cancelled orders.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT (row_number() OVER (ORDER BY total_amount DESC, customer_id ASC))::INTEGER AS rank, customer_id, total_amount, order_count
FROM (SELECT customer_id, sum(amount) AS total_amount, count(*)::BIGINT AS order_count FROM lo
      WHERE customer_id IS NOT NULL AND (CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END IS NULL OR CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END <> 'cancelled')
      GROUP BY customer_id HAVING sum(amount) IS NOT NULL)
ORDER BY total_amount DESC, customer_id ASC LIMIT 10
