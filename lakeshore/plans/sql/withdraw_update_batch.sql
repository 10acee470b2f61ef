-- What each order goes back to when batch 6 is taken out of the merged orders.
WITH sources AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, order_id, customer_id, order_date, status, amount, currency, updated_at FROM raw_orders
  UNION ALL SELECT batch_id, order_id, customer_id, order_date, status, amount, currency, updated_at FROM order_updates),
chain AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC NULLS LAST) AS back FROM (
    SELECT * FROM sources WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1))
SELECT t.order_id, CASE WHEN b.order_id IS NULL THEN 'removed' ELSE 'restored' END AS action, t.status AS withdrawn_status, t.amount AS withdrawn_amount,
  b.customer_id, b.order_date, b.status, b.amount, b.currency, b.updated_at
FROM chain t LEFT JOIN chain b ON t.order_id = b.order_id AND b.back = 2
WHERE t.back = 1 AND t.batch_id = 6
