-- Rows and share per customer key of the raw orders, keys above 5% flagged, ranked by rows.
WITH c AS (SELECT customer_id, count(*)::BIGINT AS rows FROM raw_orders GROUP BY customer_id)
SELECT customer_id, rows, rows / (SELECT count(*) FROM raw_orders) AS share,
       rows / (SELECT count(*) FROM raw_orders) > 0.05 AS is_hot,
       (row_number() OVER (ORDER BY rows DESC, customer_id ASC NULLS FIRST))::INTEGER AS rank
FROM c
