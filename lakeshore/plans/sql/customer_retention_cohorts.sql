-- Customers of each first-order month who order again in later months.
WITH orders AS (
  SELECT * FROM raw_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1),
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_size) AS cohort_size, count(*) AS customers,
  count(*) / any_value(cohort_size) AS retention
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
