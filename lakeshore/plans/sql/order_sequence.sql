-- Each customer's order rows numbered by order_date, amount, order_id, NULLs first.
SELECT order_id, customer_id, order_date, amount,
       (row_number() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, amount ASC NULLS FIRST,
         order_id ASC NULLS FIRST))::INTEGER AS order_seq
FROM raw_orders
