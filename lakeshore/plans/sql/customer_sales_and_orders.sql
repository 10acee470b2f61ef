-- Per customer: current orders and current sales, full outer join.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1), ls AS (
  SELECT sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST,
      total_amount DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      sale_date DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM raw_sales WHERE sale_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT customer_id, count(*)::BIGINT AS order_count, sum(amount) AS order_amount FROM lo WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT customer_id, count(*)::BIGINT AS sales_lines, sum(total_amount) AS sales_amount FROM ls WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.customer_id, s.customer_id) AS customer_id, coalesce(order_count, 0)::BIGINT AS order_count, order_amount,
       coalesce(sales_lines, 0)::BIGINT AS sales_lines, sales_amount
FROM o FULL OUTER JOIN s ON o.customer_id = s.customer_id
