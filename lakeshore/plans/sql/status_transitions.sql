-- Consecutive-version status pairs over the history.
WITH h AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM raw_orders
  UNION ALL
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM order_updates),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, updated_at ORDER BY status DESC NULLS LAST, amount DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM h WHERE order_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
n AS (SELECT order_id, updated_at, CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END AS st FROM v),
p AS (SELECT order_id, lag(st) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status, st AS to_status,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS k FROM n)
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT order_id)::BIGINT AS orders
FROM p WHERE k > 1 GROUP BY from_status, to_status
