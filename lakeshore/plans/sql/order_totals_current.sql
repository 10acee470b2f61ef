-- Orders mart columns over current orders: one version per order, repeats removed.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, count(*)::BIGINT AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*)::INTEGER AS max_order_seq
FROM lo GROUP BY customer_id
