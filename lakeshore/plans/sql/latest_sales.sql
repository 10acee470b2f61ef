-- Latest raw_sales row per non-NULL sale_id.
WITH ls AS (
  SELECT sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST,
      total_amount DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      sale_date DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM raw_sales WHERE sale_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM ls
