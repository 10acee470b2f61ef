-- Per order date: raw order rows, the customer key holding most of them, and its share.
WITH c AS (SELECT order_date, customer_id, count(*)::BIGINT AS n FROM raw_orders GROUP BY order_date, customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY n DESC, customer_id ASC NULLS FIRST) AS k,
             sum(n) OVER (PARTITION BY order_date) AS rows FROM c)
SELECT order_date, rows::BIGINT AS rows, customer_id AS top_customer_id, n AS top_rows, n / rows AS top_share FROM r WHERE k = 1
