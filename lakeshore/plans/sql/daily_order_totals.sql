-- Current orders per order date.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT order_date, count(*)::BIGINT AS order_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'cancelled')::BIGINT AS cancelled_count,
       sum(amount) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'completed') AS completed_amount
FROM lo GROUP BY order_date
