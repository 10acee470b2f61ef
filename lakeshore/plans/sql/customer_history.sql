-- Every version of every customer with its validity interval and current flag.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST))::INTEGER AS version,
       customer_name, email, region, created_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST) AS valid_to,
       lead(1) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST) IS NULL AS is_current
FROM v
