-- Every non-NULL value breaking one of the five unique checks, with its row count.
WITH stg_raw_orders AS (SELECT * FROM raw_orders),
stg_raw_customers AS (SELECT * FROM raw_customers),
stg_sales AS (SELECT * FROM raw_sales),
orders AS (SELECT customer_id, count(*) AS order_count FROM raw_orders GROUP BY customer_id),
customer_orders AS (SELECT o.order_id, o.customer_id FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id)
SELECT 'stg_raw_orders' AS model, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS occurrences
FROM stg_raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_raw_customers', 'customer_id', customer_id, count(*) FROM stg_raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stg_sales', 'sale_id', sale_id, count(*) FROM stg_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL SELECT 'orders', 'customer_id', customer_id, count(*) FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'customer_orders', 'order_id', order_id, count(*) FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
