-- Per model of a full build: status, stored rows, checks run and passed, failed check names.
WITH stg_raw_orders AS (SELECT * FROM raw_orders),
stg_raw_customers AS (SELECT * FROM raw_customers),
stg_sales AS (SELECT * FROM raw_sales),
orders AS (SELECT customer_id, count(*) AS order_count FROM raw_orders GROUP BY customer_id),
customer_orders AS (SELECT o.order_id, o.customer_id FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id),
raw_checks AS (
SELECT 'not_null_stg_raw_orders_order_id' AS check_name, 'stg_raw_orders' AS model, 'order_id' AS column_name, 'not_null' AS check_type, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM stg_raw_orders
UNION ALL SELECT 'not_null_stg_raw_orders_customer_id', 'stg_raw_orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM stg_raw_orders
UNION ALL SELECT 'unique_stg_raw_orders_order_id', 'stg_raw_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM stg_raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'not_null_stg_raw_customers_customer_id', 'stg_raw_customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM stg_raw_customers
UNION ALL SELECT 'not_null_stg_raw_customers_customer_name', 'stg_raw_customers', 'customer_name', 'not_null', count(*) FILTER (WHERE customer_name IS NULL)::BIGINT FROM stg_raw_customers
UNION ALL SELECT 'unique_stg_raw_customers_customer_id', 'stg_raw_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM stg_raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'not_null_stg_sales_sale_id', 'stg_sales', 'sale_id', 'not_null', count(*) FILTER (WHERE sale_id IS NULL)::BIGINT FROM stg_sales
UNION ALL SELECT 'not_null_stg_sales_product_id', 'stg_sales', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL)::BIGINT FROM stg_sales
UNION ALL SELECT 'not_null_stg_sales_customer_id', 'stg_sales', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM stg_sales
UNION ALL SELECT 'unique_stg_sales_sale_id', 'stg_sales', 'sale_id', 'unique', (SELECT count(*) FROM (SELECT sale_id FROM stg_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'not_null_orders_customer_id', 'orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM orders
UNION ALL SELECT 'unique_orders_customer_id', 'orders', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'not_null_customer_orders_order_id', 'customer_orders', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL)::BIGINT FROM customer_orders
UNION ALL SELECT 'not_null_customer_orders_customer_id', 'customer_orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM customer_orders
UNION ALL SELECT 'unique_customer_orders_order_id', 'customer_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))::BIGINT),
report AS (
  SELECT check_name, model, column_name, check_type, failures, failures = 0 AS passed, 'ERROR' AS severity,
         CASE WHEN failures = 0 THEN 'pass'
              WHEN check_type = 'not_null' THEN 'fail: ' || failures || ' rows with NULL ' || column_name
              ELSE 'fail: ' || failures || ' values seen more than once in ' || column_name END AS message
  FROM raw_checks),
per_model AS (
  SELECT model, count(*)::INTEGER AS test_count, (count(*) FILTER (WHERE passed))::INTEGER AS tests_passed,
         string_agg(check_name, '; ' ORDER BY check_name) FILTER (WHERE NOT passed) AS failures
  FROM report GROUP BY model),
counts AS (
  SELECT 'stg_raw_orders' AS model, (SELECT count(*) FROM stg_raw_orders)::BIGINT AS row_count
  UNION ALL SELECT 'stg_raw_customers', (SELECT count(*) FROM stg_raw_customers)
  UNION ALL SELECT 'stg_sales', (SELECT count(*) FROM stg_sales)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM orders)
  UNION ALL SELECT 'customer_orders', (SELECT count(*) FROM customer_orders)),
ok AS (SELECT model, test_count = tests_passed AS ok FROM per_model),
skip AS (
  SELECT 'stg_raw_orders' AS model, false AS skipped
  UNION ALL SELECT 'stg_raw_customers', false
  UNION ALL SELECT 'stg_sales', false
  UNION ALL SELECT 'orders', NOT (SELECT ok FROM ok WHERE model = 'stg_raw_orders')
  UNION ALL SELECT 'customer_orders', NOT ((SELECT ok FROM ok WHERE model = 'stg_raw_orders') AND (SELECT ok FROM ok WHERE model = 'stg_raw_customers')))
SELECT s.model,
       CASE WHEN s.skipped THEN 'skipped' WHEN p.test_count = p.tests_passed THEN 'passed' ELSE 'failed' END AS status,
       CASE WHEN s.skipped THEN NULL ELSE c.row_count END AS row_count,
       CASE WHEN s.skipped THEN NULL ELSE p.test_count END AS test_count,
       CASE WHEN s.skipped THEN NULL ELSE p.tests_passed END AS tests_passed,
       CASE WHEN s.skipped THEN NULL ELSE p.failures END AS failures
FROM skip s JOIN per_model p ON s.model = p.model JOIN counts c ON s.model = c.model
