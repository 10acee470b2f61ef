-- Current orders with the customer version that held at each order's own change stamp.
WITH orders AS (
  SELECT * FROM raw_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1),
versions AS (
  SELECT * FROM raw_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY customer_name DESC NULLS LAST, email DESC NULLS LAST,
    region DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT o.*, v.customer_name, v.email AS customer_email, v.region AS customer_region, v.updated_at AS customer_since
FROM orders o LEFT JOIN versions v ON o.customer_id = v.customer_id AND v.updated_at <= o.updated_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.updated_at DESC NULLS LAST) = 1
