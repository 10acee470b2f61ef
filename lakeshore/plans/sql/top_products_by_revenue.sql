-- Twenty products with the greatest revenue over current sales.
WITH ls AS (
  SELECT sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST,
      total_amount DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      sale_date DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM raw_sales WHERE sale_id IS NOT NULL) WHERE rn = 1)
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id ASC))::INTEGER AS rank, product_id, revenue, units, lines
FROM (SELECT product_id, sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units, count(*)::BIGINT AS lines
      FROM ls WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(total_amount) IS NOT NULL)
ORDER BY revenue DESC, product_id ASC LIMIT 20
