-- Rows received, set aside, stored, checked and exported per model of a nightly run in which all checks pass.
WITH o AS (SELECT order_id, customer_id FROM raw_orders UNION ALL SELECT order_id, customer_id FROM order_updates),
seqs AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, order_id, customer_id, updated_at, status, amount, order_date, currency FROM raw_orders
  UNION ALL SELECT batch_id, order_id, customer_id, updated_at, status, amount, order_date, currency FROM order_updates),
staged AS (
  SELECT * FROM seqs WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST,
    amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1),
n AS (SELECT (SELECT count(*) FROM staged) AS orders, (SELECT count(DISTINCT customer_id) FROM staged) AS customers)
SELECT 'stg_raw_orders' AS model, count(*) AS received, count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS quarantined, (SELECT orders FROM n) AS row_count,
  3 AS test_count, 3 AS tests_passed, CAST(NULL AS BIGINT) AS exported FROM o
UNION ALL SELECT 'stg_raw_customers', count(*), count(*) FILTER (customer_id IS NULL OR customer_name IS NULL),
  count(DISTINCT customer_id) FILTER (customer_name IS NOT NULL), 3, 3, NULL FROM raw_customers
UNION ALL SELECT 'stg_sales', count(*), count(*) FILTER (sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL),
  count(DISTINCT sale_id) FILTER (product_id IS NOT NULL AND customer_id IS NOT NULL), 4, 4, NULL FROM raw_sales
UNION ALL SELECT 'orders', orders, 0, customers, 2, 2, customers FROM n
UNION ALL SELECT 'customer_orders', orders, 0, orders, 3, 3, orders FROM n
