-- Sales whose normalized region differs from the customer's latest normalized region.
WITH lc AS (
  SELECT customer_id, customer_name, email, region, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT s.sale_id, s.customer_id, upper(trim(s.region)) AS sale_region, upper(trim(lc.region)) AS customer_region
FROM raw_sales s JOIN lc ON s.customer_id = lc.customer_id
WHERE upper(trim(s.region)) IS NOT NULL AND upper(trim(lc.region)) IS NOT NULL
  AND upper(trim(s.region)) <> upper(trim(lc.region))
