-- Per customer: current orders by normalized status.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END IS NULL OR CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END NOT IN ('completed', 'pending', 'cancelled'))::BIGINT AS other,
       count(*) FILTER (WHERE CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END = 'cancelled') / count(*) AS cancel_rate
FROM lo WHERE customer_id IS NOT NULL GROUP BY customer_id
