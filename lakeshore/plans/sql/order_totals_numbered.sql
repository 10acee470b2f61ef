-- Per customer over every raw order row: count, sum, mean and the highest sequence number.
SELECT customer_id, count(*)::BIGINT AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       max(seq)::INTEGER AS max_order_seq
FROM (SELECT customer_id, amount, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, amount) AS seq FROM raw_orders)
GROUP BY customer_id
