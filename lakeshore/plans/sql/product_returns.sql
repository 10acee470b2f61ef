-- Per product with a return: returned units, refund and return rate.
WITH ls AS (
  SELECT sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST,
      total_amount DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      sale_date DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM raw_sales WHERE sale_id IS NOT NULL) WHERE rn = 1), g AS (
  SELECT product_id, count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_lines,
         coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS returned_units,
         -(sum(total_amount) FILTER (WHERE quantity < 0)) AS refunded,
         coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold_units
  FROM ls WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM g WHERE return_lines > 0
