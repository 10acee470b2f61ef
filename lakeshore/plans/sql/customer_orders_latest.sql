-- Current orders left-joined to current customers.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1), lc AS (
  SELECT customer_id, customer_name, email, region, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT lo.order_id, lo.customer_id, lc.customer_name, lc.email AS customer_email, lc.region AS customer_region,
       lo.order_date, lo.status, lo.amount, lo.currency, lo.updated_at
FROM lo LEFT JOIN lc ON lo.customer_id = lc.customer_id
