-- Current customers with no order row.
WITH lc AS (
  SELECT customer_id, customer_name, email, region, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, customer_name, region, created_at FROM lc
WHERE customer_id NOT IN (SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL)
